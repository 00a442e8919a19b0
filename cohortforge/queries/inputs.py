"""Input loaders shared by multiple queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cohortforge.criteria import DIABETES
from cohortforge.operators.events import count_diagnoses, build_feed_events
from cohortforge.sources.feeds import read_feeds
from cohortforge.sources.tables import read_table

# Queries that compare historical data with later data split the feeds at this arrival time.
CUTOFF = datetime(2014, 1, 1, tzinfo=timezone.utc)


def load_all_events(spark: SparkSession, folder: str, dated: bool = False) -> DataFrame:
    """Load the union of events from all four feeds. Diagnoses have timestamps only if ``dated`` is true."""
    return build_feed_events(read_feeds(spark, folder), dated=dated)


def load_diabetes_events(
    spark: SparkSession, folder: str, dated: bool = False
) -> DataFrame:
    """Load the union of events, distinguishing only the diagnosis codes used by the diabetes criteria."""
    return build_feed_events(read_feeds(spark, folder), DIABETES.codes, dated)


def load_counted_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the diagnosis events, pre-aggregated into counts."""
    return count_diagnoses(
        read_table(spark, folder, "encounters"),
        read_table(spark, folder, "encounter_dx"),
    )
