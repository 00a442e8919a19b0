"""Write and read the feature store: features, vocabulary and patient vectors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, size, zeroifnull

from cohortforge.functions.vectors import unpack_sparse_vector
from cohortforge.operators.events import FAMILIES
from cohortforge.operators.features import filter_candidates, tally_events
from cohortforge.operators.vectors import (
    build_vectors,
    build_vocabulary,
    vectors_to_features,
)
from cohortforge.sources.storage import read_completed_table, write_table
from cohortforge.sources.tables import create_small_df


def write_feature_store(
    events: DataFrame,
    output_dir: str,
    candidates: DataFrame | None = None,
    families: Collection[str] = FAMILIES,
) -> DataFrame:
    """Build a feature store from the unioned events and return its summary statistics.

    Writes four tables to ``output_dir``: ``features`` partitioned by family, ``vocabulary``, ``vectors``
    with one sparse vector per patient, and ``feature_report``. Each step reads back the previous step's
    output. If ``candidates`` is given, each of the ``families`` is restricted to its listed names.
    """
    event_aggregates = tally_events(
        events
        if candidates is None
        else filter_candidates(events, candidates, families)
    )
    features = write_table(
        event_aggregates.drop("events", "total"),
        output_dir,
        "features",
        partition_by=["family"],
    )
    vocabulary = write_table(build_vocabulary(features), output_dir, "vocabulary")
    vectors = write_table(build_vectors(features, vocabulary), output_dir, "vectors")
    return write_table(
        _describe_families(features).union(_describe_vectors(vectors)),
        output_dir,
        "feature_report",
    )


def read_feature_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a feature store's vectors as a long-format feature table."""
    return vectors_to_features(
        read_completed_table(spark, input_dir, "vectors"),
        read_completed_table(spark, input_dir, "vocabulary"),
    )


def _describe_families(features: DataFrame) -> DataFrame:
    all_families = create_small_df(
        features.sparkSession, [(family,) for family in FAMILIES], "family string"
    )
    feature_stats = features.groupBy("family", "feature").agg(
        count("*").alias("entries"), F.sum("value").alias("total")
    )
    return (
        feature_stats.unionByName(
            features.select("family", "patient_id").distinct(), allowMissingColumns=True
        )
        .unionByName(all_families, allowMissingColumns=True)
        .groupBy(col("family").alias("dataset"))
        .agg(
            zeroifnull(F.sum("entries")).alias("entries"),
            count("patient_id").alias("patients"),
            count("feature").cast("int").alias("features"),
            zeroifnull(F.sum("total")).alias("value_total"),
        )
    )


def _describe_vectors(vectors: DataFrame) -> DataFrame:
    values = col("parts.values")
    return vectors.select(unpack_sparse_vector("features").alias("parts")).agg(
        lit("vectors").alias("dataset"),
        zeroifnull(F.sum(size(values))).alias("entries"),
        count("*").alias("patients"),
        zeroifnull(F.max("parts.size")).alias("features"),
        zeroifnull(F.sum(aggregate(values, lit(0.0), lambda acc, x: acc + x))).alias(
            "value_total"
        ),
    )
