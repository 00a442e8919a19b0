"""Low-cost approximate aggregations for exploring the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import sketches
from cohortforge.queries.inputs import load_all_events
from cohortforge.queries.loading import ALL_EVENTS_SQL, load_labs
from cohortforge.queries.phenotyping import phenotype_labels
from cohortforge.sources.storage import materialize


def approx_feature_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct patient count per code, drug and lab test, to help select candidate features."""
    return sketches.estimate_feature_prevalence(load_all_events(spark, folder))


EXACT_PREVALENCE_SQL = f"""
SELECT family, name AS feature, count(*) AS events, count(DISTINCT patient_id) AS patients
FROM ({ALL_EVENTS_SQL}) GROUP BY ALL
"""


def approx_patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct patient count per month, per year and overall, by event family."""
    return sketches.estimate_patient_counts(load_all_events(spark, folder, dated=True))


EXACT_PATIENT_COUNTS_SQL = f"""
SELECT family, period, count(*) AS events, count(DISTINCT patient_id) AS patients
FROM (SELECT family, patient_id, unnest([strftime(clock, '%Y-%m'), strftime(clock, '%Y'), 'all']) AS period
      FROM (SELECT unnest([family, 'any']) AS family, patient_id, make_timestamp(epoch_us(event_ts)) AS clock
            FROM ({ALL_EVENTS_SQL})))
WHERE period IS NOT NULL GROUP BY ALL
"""


def approx_cohort_lab_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles per lab test and cohort, to check the lab thresholds against the data."""
    return sketches.estimate_lab_quantiles(
        load_labs(spark, folder), materialize(phenotype_labels(spark, folder))
    )
