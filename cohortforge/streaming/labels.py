"""Incremental updates to phenotype labels from streaming events."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.operators.events import (
    DIAGNOSIS,
    clean_codes,
    clean_labs,
    clean_medications,
    clean_visits,
    union_events,
)
from cohortforge.operators.phenotype import Evidence, merge_evidence
from cohortforge.plans.incremental import LabelTable
from cohortforge.sources.batch_tables import BucketedTable
from cohortforge.sources.storage import cached, make_scratch_folder
from cohortforge.streaming.runner import start

# Bucketing the encounters costs about as much as this many full scans.
SCANS_BEFORE_BUCKETING = 4


class LabelStream:
    """Upserts labels for the patients in each micro-batch of codes, lab results and medication orders.

    Evidence is stored in the label table and never expires, so a later event can retract a label.
    The query itself is stateless, which keeps adaptive query execution enabled for the encounter join.
    """

    def __init__(self, spark: SparkSession, folder: str, criteria: Criteria = DIABETES):
        self.folder = folder
        self.table = LabelTable(spark, folder, criteria)

    def start(
        self,
        encounters: DataFrame,
        encounter_dx: DataFrame,
        lab_results: DataFrame,
        medication_orders: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the three streams; ``encounters`` must be a complete, static DataFrame."""
        visits = clean_visits(encounters).select("encounter_id", "patient_id")
        # Codes are keyed by encounter ID until the join to encounters resolves the patient ID.
        codes = clean_codes(encounter_dx).select(
            col("encounter_id").alias("patient_id"),
            lit(None).cast("timestamp").alias("event_ts"),
            "code",
        )
        events = union_events(
            diagnoses=codes,
            medications=clean_medications(medication_orders),
            labs=clean_labs(lab_results),
        )
        evidence = events.select(
            col("patient_id").alias("filed_under"),
            (col("family") == DIAGNOSIS).alias("is_encounter"),
            *Evidence.of_event(self.table.criteria).columns(),
        )
        writer = evidence.writeStream.foreachBatch(
            partial(self._apply, _make_visit_lookup(visits))
        )
        return start(writer, f"{self.folder}/checkpoints/labels", interval)

    def labels(self) -> DataFrame:
        """Return each patient's current label."""
        return self.table.labels()

    def _apply(
        self,
        lookup_visits: Callable[[DataFrame], DataFrame],
        evidence: DataFrame,
        batch_id: int,
    ) -> None:
        merged = evidence.groupBy("filed_under", "is_encounter").agg(
            *Evidence.of_columns().merged().columns()
        )
        with cached(merged):
            patient_evidence = merged.where(~col("is_encounter")).withColumnRenamed(
                "filed_under", "patient_id"
            )
            encounter_evidence = merged.where("is_encounter").withColumnRenamed(
                "filed_under", "encounter_id"
            )
            dx_evidence = encounter_evidence.join(
                lookup_visits(encounter_evidence), "encounter_id"
            ).drop("encounter_id")
            self.table.add_evidence(
                batch_id, merge_evidence(patient_evidence.unionByName(dx_evidence))
            )


def _make_visit_lookup(visits: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a lookup function that returns a superset of the visits matching a batch's encounter IDs.

    The first few calls scan all visits. A longer run writes them to a bucketed table once, and then
    reads only the buckets that each batch needs.
    """
    spark, scan_counter = visits.sparkSession, count()
    bucketed = BucketedTable(
        spark,
        make_scratch_folder(spark, "visits"),
        visits.schema.toDDL(),
        by="encounter_id",
    )

    def lookup_visits(encounters: DataFrame) -> DataFrame:
        scan_index = next(scan_counter)
        if scan_index == SCANS_BEFORE_BUCKETING:
            bucketed.replace(0, visits)
        return (
            visits
            if scan_index < SCANS_BEFORE_BUCKETING
            else bucketed.rows([0], near=encounters)
        )

    return lookup_visits
