"""Patient groupings that were made elsewhere: rows of ``(run_id, member_id, cluster_id)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
)

from cohortforge.operators.joins import (
    group_by_patient,
    look_up,
    join_name_lookup,
    salted_join,
)
from cohortforge.sources.storage import materialize

TOP_FEATURE_COUNT = 5


def join_labels(groupings: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row with its member's ``label``, which is null for a member who has none."""
    return look_up(
        groupings,
        labels.withColumnRenamed("patient_id", "member_id"),
        "member_id",
        "left",
    )


def rank_top_features(
    groupings: DataFrame, features: DataFrame, count: int = TOP_FEATURE_COUNT
) -> DataFrame:
    """The features most over-represented in each cluster, by ``place``. Runs jobs when called.

    ``excess`` is the share of the cluster's patients who have the feature, less that share among
    all patients of the run. It is ranked as an exact fraction, and ties go to the first name.
    """
    counts = materialize(_count_patients(groupings, features))
    in_cluster = col("cluster_id").isNotNull()
    has_feature = col("feature").isNotNull()

    def totals(condition, name: str, *key: str) -> DataFrame:
        return counts.where(condition).select(*key, col("patients_with").alias(name))

    # There are few runs, so a join by run would leave each to one task unless its totals are broadcast.
    cells = counts.where(in_cluster & has_feature)
    cells = join_name_lookup(
        cells, totals(~in_cluster & ~has_feature, "run_size", "run_id"), "run_id"
    )
    run_totals = totals(~in_cluster & has_feature, "run_with", "run_id", "feature")
    cluster_sizes = totals(
        in_cluster & ~has_feature, "cluster_size", "run_id", "cluster_id"
    )
    compared = join_name_lookup(cells, run_totals, ["run_id", "feature"]).join(
        cluster_sizes, ["run_id", "cluster_id"]
    )
    patients_with, cluster_size, run_with, run_size = (
        col(column).cast("decimal(18, 0)")
        for column in ("patients_with", "cluster_size", "run_with", "run_size")
    )
    # All excesses of a cluster have the same denominator, so their numerators rank them exactly.
    ranking = Window.partitionBy("run_id", "cluster_id").orderBy(
        desc("numerator"), "feature"
    )
    excess = col("numerator").cast("double") / (cluster_size * run_size).cast("double")
    return (
        compared.withColumn(
            "numerator", patients_with * run_size - run_with * cluster_size
        )
        .withColumn("place", row_number().over(ranking))
        .where(col("place") <= count)
        .select(
            "run_id",
            "cluster_id",
            "place",
            "feature",
            "patients_with",
            excess.alias("excess"),
        )
    )


def _count_patients(groupings: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct patients per run, cluster and feature; a null cluster or feature stands for "any"."""
    members = (
        groupings.where(col("cluster_id").isNotNull())
        .select(
            "run_id",
            col("member_id").alias("patient_id"),
            explode(array("cluster_id", lit(None))).alias("cluster_id"),
        )
        .distinct()
    )
    names = group_by_patient(features).agg(collect_list("feature").alias("names"))
    any_feature = lit(None).cast("string")
    return (
        salted_join(members, names, "patient_id")
        .select(
            "run_id",
            "cluster_id",
            explode(array_append("names", any_feature)).alias("feature"),
        )
        .groupBy("run_id", "cluster_id", "feature")
        .agg(F.count("*").alias("patients_with"))
    )
