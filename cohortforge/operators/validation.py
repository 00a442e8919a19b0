"""Checking how well the rules and features carry over to another hospital's patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.operators.events import FAMILIES
from cohortforge.operators.phenotype import COHORT_NAMES, label_patients
from cohortforge.sources.storage import materialize


def label_from_features(
    features: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Label the patients of a long feature table, where the events themselves are not to be had.

    A feature does not say which family it is from, so it is tried as each. It has no times, so a
    patient on both kinds of drug is no case, and limits apply to the mean of a test.
    """
    events = features.select(
        explode(array(*map(lit, FAMILIES))).alias("family"),
        "patient_id",
        lit(None).cast("timestamp").alias("event_ts"),
        col("feature").alias("name"),
        "value",
    )
    return label_patients(events, criteria)


def compute_review_agreement(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per cohort, the ``precision`` and ``recall`` of labels against those from chart review.

    Only patients who have a label and whose reviews agree with each other are compared. Those of
    the cohort whose reviews disagree are counted as ``conflicting``.
    """
    verdict = when(F.min("label") == F.max("label"), F.min("label")).alias("verdict")
    verdicts = reviews.groupBy("patient_id").agg(verdict)

    def tally(label: int) -> Column:
        labelled = col("label") == label
        reviewed = col("verdict") == label
        return struct(
            lit(label).alias("label"),
            count_if(labelled & col("verdict").isNotNull()).alias("labelled"),
            count_if(reviewed).alias("reviewed"),
            count_if(labelled & reviewed).alias("agreed"),
            count_if(labelled & col("verdict").isNull()).alias("conflicting"),
        )

    counts = labels.join(verdicts, "patient_id").agg(
        array(*map(tally, COHORT_NAMES)).alias("cohorts")
    )
    return counts.select(inline("cohorts")).withColumns(
        {
            "precision": try_divide("agreed", "labelled"),
            "recall": try_divide("agreed", "reviewed"),
        }
    )


def compute_feature_drift(home: DataFrame, outside: DataFrame) -> DataFrame:
    """Compare two long feature tables that have no feature twice. Runs jobs when called.

    Gives each feature's ``prevalence`` among the patients and its ``mean`` among those who have
    it, for ``home`` and for ``outside``. A model fitted on one says little about the other where
    these differ much.
    """
    is_home = col("is_home")
    both = home.withColumn("is_home", lit(True)).unionByName(
        outside.withColumn("is_home", lit(False))
    )
    stored = materialize(both)
    patients = stored.select("is_home", "patient_id").distinct()
    sizes = patients.agg(
        struct(count_if(is_home).alias("home"), count_if(~is_home).alias("outside"))
    )
    per_feature = stored.groupBy("feature").agg(
        count_if(is_home).alias("home"),
        count_if(~is_home).alias("outside"),
        avg(when(is_home, col("value"))).alias("home_mean"),
        avg(when(~is_home, col("value"))).alias("outside_mean"),
    )
    prevalences = [
        zeroifnull(try_divide(site, f"sizes.{site}")).alias(f"{site}_prevalence")
        for site in ("home", "outside")
    ]
    return per_feature.withColumn("sizes", sizes.scalar()).select(
        "feature", *prevalences, "home_mean", "outside_mean"
    )
