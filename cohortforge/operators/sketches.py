"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per group instead of its rows.

A task with too many groups falls back to sort-based aggregation, so the highest-cardinality key comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    trunc,
)

from cohortforge.functions.times import utc_date
from cohortforge.operators.joins import look_up

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_feature_prevalence(events: DataFrame) -> DataFrame:
    """Return exact ``events`` and approximate distinct ``patients`` counts per family and feature."""
    estimates = events.groupBy(col("name").alias("feature"), "family").agg(
        F.sum("copies").alias("events"),
        hll_sketch_estimate(_patient_sketch()).alias("patients"),
    )
    return estimates.select("family", "feature", "events", "patients")


def estimate_patient_counts(events: DataFrame) -> DataFrame:
    """Return exact ``events`` and approximate distinct ``patients`` counts per family and UTC period.

    A period is a month, a year or ``all``, and the family ``any`` covers all three families. Sketches
    are built once per family and month, then unioned to produce the rollups.
    """
    monthly_sketches = events.groupBy(
        "family", trunc(utc_date("event_ts"), "month").alias("month")
    ).agg(F.sum("copies").alias("events"), _patient_sketch().alias("sketch"))
    month = col("month").cast("string")
    periods = array(
        substring_index(month, "-", 2), substring_index(month, "-", 1), lit("all")
    )
    return (
        monthly_sketches.withColumn("family", explode(array("family", lit("any"))))
        .withColumn("period", explode(array_compact(periods)))
        .groupBy("family", "period")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
    )


def estimate_lab_quantiles(labs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the exact count, minimum and maximum, and approximate `QUANTILES`, per label and lab test."""
    approx_quantiles = percentile_approx(
        "value", list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        look_up(labs, labels, "patient_id")
        .groupBy("result_name", "label")
        .agg(
            count("*").alias("results"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
        .select("label", "result_name", "results", "lowest", "highest", *QUANTILES)
    )


def _patient_sketch() -> Column:
    return hll_sketch_agg("patient_id", HLL_LG_CONFIG_K)
