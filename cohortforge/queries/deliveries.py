"""Queries that show how an incremental load of rows received since a cutoff changes features and labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortforge.plans.incremental import FeatureTable, LabelTable
from cohortforge.queries.features import FAMILY_FEATURES_SQL
from cohortforge.queries.inputs import CUTOFF
from cohortforge.queries.phenotyping import LABELS_SQL
from cohortforge.sources.feeds import Feeds, read_feeds
from cohortforge.sources.storage import make_scratch_folder

# Shadows each feed with a CTE of the same name, filtered to rows received before the cutoff.
EARLY_FEEDS_SQL = "WITH " + ", ".join(
    f"{feed} AS (SELECT * FROM main.{feed} WHERE received_at < TIMESTAMPTZ '{CUTOFF}')"
    for feed in Feeds._fields
)


def merge_feature_increments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write the features as of ``cutoff``, merge in later rows, and return the event counts before and after."""
    table = FeatureTable(spark, output or make_scratch_folder(spark, "features"))
    for batch_id, feeds in enumerate(read_feeds(spark, folder).split_at(cutoff)):
        table.apply(batch_id, feeds)
    return table.compared_with(0)


MERGED_FEATURES_SQL = f"""
SELECT merged.*, coalesce(early.events, 0) AS old_events
FROM ({FAMILY_FEATURES_SQL}) merged
LEFT JOIN ({EARLY_FEEDS_SQL} SELECT * FROM ({FAMILY_FEATURES_SQL})) early USING (family, patient_id, feature)
"""


def refresh_phenotype_labels(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write the labels as of ``cutoff``, upsert from later rows, and return each label with its change status."""
    table = LabelTable(spark, output or make_scratch_folder(spark, "labels"))
    for batch_id, feeds in enumerate(read_feeds(spark, folder).split_at(cutoff)):
        table.apply(batch_id, feeds)
    return table.compared_with(0)


REFRESHED_LABELS_SQL = f"""
SELECT patient_id, fresh.label, early.label AS old_label,
       CASE WHEN early.label IS NULL THEN 'new' WHEN early.label <> fresh.label THEN 'changed' ELSE 'same' END AS status
FROM ({LABELS_SQL}) fresh LEFT JOIN ({EARLY_FEEDS_SQL} SELECT * FROM ({LABELS_SQL})) early USING (patient_id)
"""
