"""Streaming aggregations that are upserted into stored tables.

No watermark is set, because late data must always be counted. Rows are partially aggregated within
each task before they reach the state store, so a hot key (patient or day) costs one update per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.operators.diabetes import count_daily_abnormal_results
from cohortforge.operators.events import clean_labs, clean_medications, union_events
from cohortforge.operators.features import FEATURE_AGG_KEY, tally_events
from cohortforge.plans.incremental import FEATURE_AGG_SCHEMA
from cohortforge.sources.batch_tables import KeyedTable
from cohortforge.streaming.runner import start, make_upsert_writer

DAILY_SCHEMA = "result_day date, result_name string, results bigint, abnormal bigint, abnormal_share double"


class FeatureStream:
    """Incrementally maintains each patient's drug counts and mean lab values."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/features", FEATURE_AGG_SCHEMA, FEATURE_AGG_KEY
        )

    def start(
        self,
        lab_results: DataFrame,
        medication_orders: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query that aggregates the lab result and medication order streams."""
        events = union_events(
            medications=clean_medications(medication_orders),
            labs=clean_labs(lab_results),
        )
        return start(
            make_upsert_writer(tally_events(events), self.table),
            f"{self.folder}/checkpoints/features",
            interval,
        )

    def features(self) -> DataFrame:
        """Return the current ``events`` and ``value`` per family, patient and feature."""
        return self.table.read().drop("total")


class AbnormalLabMonitor:
    """Maintains the daily share of abnormal lab results, updating past days when late data arrives."""

    def __init__(self, spark: SparkSession, folder: str, criteria: Criteria = DIABETES):
        self.folder = folder
        self.criteria = criteria
        self.table = KeyedTable(
            spark, f"{folder}/days", DAILY_SCHEMA, ["result_day", "result_name"]
        )

    def start(
        self, lab_results: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that counts lab results per day and test."""
        daily_counts = count_daily_abnormal_results(
            clean_labs(lab_results), self.criteria
        )
        return start(
            make_upsert_writer(daily_counts, self.table),
            f"{self.folder}/checkpoints/days",
            interval,
        )

    def days(self) -> DataFrame:
        """Return the current counts per day and test."""
        return self.table.read()
