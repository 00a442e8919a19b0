"""Queries that summarise and export the diabetes cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import cohorts
from cohortforge.operators.events import union_events
from cohortforge.operators.profiles import build_labelled_patients
from cohortforge.plans.cohorts import export_cohorts
from cohortforge.queries.features import PATIENT_FEATURES_SQL
from cohortforge.queries.inputs import (
    load_all_events,
    load_counted_diagnoses,
    load_diabetes_events,
)
from cohortforge.queries.loading import (
    ALL_EVENTS_SQL,
    DIAGNOSIS_EVENTS_SQL,
    MEDICATION_EVENTS_SQL,
    load_medications,
)
from cohortforge.queries.phenotyping import LABELS_SQL, NAMED_LABS_SQL, phenotype_labels
from cohortforge.sources.feeds import read_feeds
from cohortforge.sources.storage import make_scratch_folder


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients in each type 2 diabetes cohort: case, control and other."""
    return cohorts.compute_cohort_sizes(phenotype_labels(spark, folder))


COHORT_SIZES_SQL = f"""
SELECT label, cohort, count(patient_id) AS patients, (sum(count(patient_id)) OVER ())::BIGINT AS all_patients
FROM (VALUES (1, 'case'), (2, 'control'), (3, 'other')) cohorts(label, cohort)
LEFT JOIN ({LABELS_SQL}) USING (label) GROUP BY label, cohort
"""


def patient_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each patient's diagnosis codes and distinct drugs into one row."""
    events = union_events(
        diagnoses=load_counted_diagnoses(spark, folder),
        medications=load_medications(spark, folder),
    )
    return cohorts.build_patient_histories(events)


HISTORIES_SQL = f"""
SELECT patient_id, codes, coalesce(code_count, 0) AS code_count, drugs, coalesce(drug_count, 0) AS drug_count
FROM (SELECT patient_id, string_agg(code, '|' ORDER BY code) AS codes, count(*) AS code_count
      FROM ({DIAGNOSIS_EVENTS_SQL}) GROUP BY patient_id)
FULL JOIN (SELECT patient_id, string_agg(medicine, '|' ORDER BY medicine) AS drugs, count(*) AS drug_count
           FROM (SELECT DISTINCT patient_id, medicine FROM ({MEDICATION_EVENTS_SQL})) GROUP BY patient_id)
USING (patient_id)
"""


def cohort_event_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all case and control events to one folder per cohort and read them back."""
    return export_cohorts(
        read_feeds(spark, folder), output or make_scratch_folder(spark, "extract")
    )


COHORT_EVENTS_SQL = f"""
SELECT if(label = 1, 'case', 'control') AS cohort, family, patient_id, event_ts, name AS event_name, value
FROM ({ALL_EVENTS_SQL}) JOIN ({LABELS_SQL}) USING (patient_id) WHERE label <> 3
"""


def cohort_glucose_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean result of the lab test named ``glucose`` for each cohort."""
    return cohorts.compute_lab_means(
        load_diabetes_events(spark, folder), "glucose"
    ).withColumnRenamed("mean", "mean_glucose")


GLUCOSE_MEANS_SQL = f"""
SELECT label, count(value) AS results, count(DISTINCT patient_id) AS patients, avg(value) AS mean_glucose
FROM (VALUES (1), (2), (3)) cohorts(label)
LEFT JOIN (SELECT * FROM ({NAMED_LABS_SQL}) JOIN ({LABELS_SQL}) USING (patient_id) WHERE name = 'glucose')
USING (label) GROUP BY label
"""


def cohort_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's prevalence and mean value for each cohort."""
    return cohorts.compute_feature_profile(
        build_labelled_patients(load_all_events(spark, folder))
    )


FEATURE_PROFILE_SQL = f"""
SELECT label, feature, count(*) AS patients_with, count(*) / cohort_size AS prevalence, avg(value) AS mean_value
FROM ({PATIENT_FEATURES_SQL})
JOIN (SELECT *, count(*) OVER (PARTITION BY label) AS cohort_size FROM ({LABELS_SQL})) USING (patient_id)
GROUP BY label, feature, cohort_size
"""
