"""Queries that exchange exports with another hospital and validate the rules and features against its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import validation
from cohortforge.operators.features import merge_features
from cohortforge.plans.cohorts import export_patients
from cohortforge.queries.features import PATIENT_FEATURES_SQL, patient_features
from cohortforge.queries.inputs import load_all_events
from cohortforge.queries.outside_files import EXPORTED_FEATURES_SQL, EXPORTED_LABELS_SQL
from cohortforge.queries.phenotyping import (
    EVENT_FLAGS_SQL,
    LABELS_SQL,
    SUBJECT_LABELS_SQL,
)
from cohortforge.sources.exports import (
    DEFAULT_EXPORT_NAMES,
    ExportNames,
    parse_features,
    parse_labels,
    read_export,
)
from cohortforge.sources.storage import make_scratch_folder
from cohortforge.sources.tables import read_table


def export_labels_and_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    names: ExportNames = DEFAULT_EXPORT_NAMES,
) -> DataFrame:
    """Export all labels and features as TSV files, then read them back and join them on patient ID."""
    output = output or make_scratch_folder(spark, "export")
    export_patients(load_all_events(spark, folder), output, names)
    labels, features = (
        parsed.records.drop("file_name") for parsed in read_export(spark, output, names)
    )
    return features.join(labels, "patient_id")


LABELLED_FEATURES_SQL = rf"""
SELECT patient_id, feature, value, label FROM ({PATIENT_FEATURES_SQL}) JOIN ({LABELS_SQL}) USING (patient_id)
WHERE feature <> '' AND isfinite(value) AND NOT regexp_matches(patient_id || feature, '[\t\r\n]')
"""


def chart_review_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision and recall of the diabetes rules against another hospital's chart review."""
    labels = validation.label_from_features(
        parse_features(read_table(spark, folder, "feature_lines")).records
    )
    return validation.compute_review_agreement(
        labels, parse_labels(read_table(spark, folder, "label_lines")).records
    )


REVIEW_AGREEMENT_SQL = f"""
WITH stacked AS (
    SELECT *, NULL::TIMESTAMPTZ AS event_ts, if(family = 'diagnosis', feature, lower(feature)) AS name
    FROM (SELECT *, unnest(['diagnosis', 'medication', 'lab']) AS family FROM ({EXPORTED_FEATURES_SQL}))
), flagged AS (
    SELECT patient_id AS subject, * FROM ({EVENT_FLAGS_SQL})
), compared AS (
    SELECT label AS given, verdict
    FROM ({SUBJECT_LABELS_SQL})
    JOIN (SELECT patient_id, if(count(DISTINCT label) = 1, min(label), NULL) AS verdict FROM ({EXPORTED_LABELS_SQL})
          GROUP BY patient_id) ON subject = patient_id
)
SELECT label, (SELECT count(verdict) FROM compared WHERE given = label) AS labelled,
       (SELECT count(*) FROM compared WHERE verdict = label) AS reviewed,
       (SELECT count(*) FROM compared WHERE given = label AND verdict = label) AS agreed,
       (SELECT count(*) FROM compared WHERE given = label AND verdict IS NULL) AS conflicting,
       (SELECT avg((verdict = label)::INTEGER) FROM compared WHERE given = label) AS "precision",
       (SELECT avg((given = label)::INTEGER) FROM compared WHERE verdict = label) AS recall
FROM (VALUES (1), (2), (3)) cohorts(label)
"""


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature's prevalence and mean between the local feeds and another hospital's export."""
    external_features = merge_features(
        parse_features(read_table(spark, folder, "feature_lines")).records
    )
    return validation.compute_feature_drift(
        patient_features(spark, folder), external_features
    )


FEATURE_DRIFT_SQL = f"""
WITH here AS ({PATIENT_FEATURES_SQL}),
there AS (SELECT patient_id, feature, max(value) AS value FROM ({EXPORTED_FEATURES_SQL}) GROUP BY ALL)
SELECT feature, coalesce(home.share, 0) AS home_prevalence, coalesce(outside.share, 0) AS outside_prevalence,
       home.mean AS home_mean, outside.mean AS outside_mean
FROM (SELECT feature, count(*) / (SELECT count(DISTINCT patient_id) FROM here) AS share, avg(value) AS mean
      FROM here GROUP BY feature) home
FULL JOIN (SELECT feature, count(*) / (SELECT count(DISTINCT patient_id) FROM there) AS share, avg(value) AS mean
           FROM there GROUP BY feature) outside USING (feature)
"""
