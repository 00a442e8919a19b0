"""Feature and label tables that are updated incrementally from numbered batches of feed rows.

Each batch is applied at most once, and an interrupted batch can safely be retried.
Batch IDs must increase; the load date, such as 20140101, is a good choice.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.functions.text import is_present
from cohortforge.operators.events import (
    clean_labs,
    clean_medications,
    count_codes,
    count_visits,
    join_counted_diagnoses,
    union_events,
)
from cohortforge.operators.features import FEATURE_AGG_KEY, merge_tallies, tally_events
from cohortforge.operators.phenotype import (
    Evidence,
    aggregate_evidence,
    merge_evidence,
    add_label,
)
from cohortforge.session import run_concurrently
from cohortforge.sources.batch_tables import BucketedTable, MergeFunction, KeyedTable
from cohortforge.sources.feeds import Feeds

FEATURE_AGG_SCHEMA = "family string, patient_id string, feature string, events bigint, total double, value double"


class FeatureTable:
    """Per-family features, stored with the counts and totals needed for incremental updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/features", FEATURE_AGG_SCHEMA, FEATURE_AGG_KEY
        )

    def apply(self, batch_id: int, feeds: Feeds) -> None:
        """Upsert the features affected by a batch."""
        if self.table.accepts(batch_id):
            events = get_incremental_events(feeds, self.table, batch_id)
            if self.table.batches():
                self.table.merge(batch_id, tally_events(events), merge_tallies)
            else:
                self.table.upsert(
                    batch_id, events, tally_events, keys=_select_patient_ids(feeds)
                )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the long-format rows affected by an applied batch, with their ``old_value``, if any.

        If a patient has the same feature name in several families, the maximum value is used.
        """
        key_columns = ["patient_id", "feature"]
        grouped = self.table.changes_with_old(
            batch_id, "value", by=key_columns
        ).groupBy(*key_columns)
        merged = grouped.agg(
            *(
                F.max(column).alias(column)
                for column in ("value", "old_value", "changed")
            )
        )
        return merged.where("changed").drop("changed")

    def compared_with(self, batch_id: int) -> DataFrame:
        """Return the current features, with their ``old_events`` count as of an earlier batch."""
        return (
            self.table.read_with_old("events", batch_id)
            .drop("total")
            .fillna({"old_events": 0})
        )


class LabelTable:
    """Patient labels, stored with the evidence needed for incremental updates."""

    def __init__(self, spark: SparkSession, folder: str, criteria: Criteria = DIABETES):
        self.criteria = criteria
        schema = f"patient_id string, {Evidence.schema()}, label int"
        self.table = KeyedTable(spark, f"{folder}/labels", schema, ["patient_id"])

    def apply(self, batch_id: int, feeds: Feeds) -> None:
        """Upsert the labels of the patients affected by a batch."""
        if self.table.accepts(batch_id):
            events = get_incremental_events(
                feeds, self.table, batch_id, self.criteria.codes
            )
            self.add_evidence(batch_id, aggregate_evidence(events, self.criteria))

    def add_evidence(self, batch_id: int, evidence: DataFrame) -> None:
        """Upsert labels from a batch that is already aggregated to one evidence row per patient."""
        self.table.merge(batch_id, evidence, lambda df: add_label(merge_evidence(df)))

    def labels(self, as_of: int | None = None) -> DataFrame:
        """Return the ``(patient_id, label)`` rows, either current or as of an earlier batch."""
        return self.table.read(as_of).select("patient_id", "label")

    def compared_with(self, batch_id: int) -> DataFrame:
        """Return the current labels, with the ``old_label`` as of an earlier batch and a change ``status``."""
        status = (
            when(col("old_label").isNull(), "new")
            .when(col("old_label") != col("label"), "changed")
            .otherwise("same")
        )
        labels = self.table.read_with_old("label", batch_id)
        return labels.select("patient_id", "label", "old_label", status.alias("status"))


def get_incremental_events(
    feeds: Feeds,
    table: KeyedTable,
    batch_id: int,
    tracked_codes: Collection[str] | None = None,
) -> DataFrame:
    """Return the union of the events that a batch adds to those already applied to a table.

    Codes and encounters can arrive in either order, and encounter IDs can repeat, so both sides of
    the join are persisted. New codes are joined to all visits and earlier codes only to new visits,
    which produces each pair exactly once. Only the buckets of the batch's encounter IDs are read.
    """
    previous_batches = table.batches(as_of=batch_id - 1)

    def update_join_state(
        name: str, df: DataFrame, merge_fn: MergeFunction
    ) -> BucketedTable:
        state_table = BucketedTable(
            feeds.spark,
            f"{table.path}/{name}",
            merge_fn(df).schema.toDDL(),
            by="encounter_id",
        )
        if table.accepts(batch_id):
            state_table.compact(previous_batches)
            state_table.replace(
                batch_id, df, merge_fn, keys=df.where(is_present("encounter_id"))
            )
        return state_table

    visits, codes = run_concurrently(
        feeds.spark,
        lambda: update_join_state("visits", feeds.encounters, count_visits),
        lambda: update_join_state(
            "codes", feeds.encounter_dx, lambda df: count_codes(df, tracked_codes)
        ),
    )
    new_visits = visits.changes(batch_id)
    new_codes = codes.changes(batch_id)
    old_visits, old_codes = run_concurrently(
        feeds.spark,
        lambda: visits.rows(previous_batches, near=new_codes),
        lambda: codes.rows(previous_batches, near=new_visits),
    )
    return union_events(
        diagnoses=join_counted_diagnoses(new_codes, new_visits.union(old_visits)).union(
            join_counted_diagnoses(old_codes, new_visits)
        ),
        medications=clean_medications(feeds.medication_orders),
        labs=clean_labs(feeds.lab_results),
    )


def _select_patient_ids(feeds: Feeds) -> DataFrame:
    """Return the ``patient_id`` of every feed row that has one."""
    patient_feeds = (feeds.encounters, feeds.lab_results, feeds.medication_orders)
    visits, labs, orders = (
        df.where(is_present("member_id")).select("member_id") for df in patient_feeds
    )
    return visits.union(labs).union(orders).toDF("patient_id")
