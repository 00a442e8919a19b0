"""Queries for patient features, the feature vocabulary and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import feature_audits, features, vectors
from cohortforge.operators.events import union_events
from cohortforge.queries.inputs import load_all_events, load_counted_diagnoses
from cohortforge.queries.loading import (
    ALL_EVENTS_SQL,
    DIAGNOSIS_EVENTS_SQL,
    LAB_EVENTS_SQL,
    MEDICATION_EVENTS_SQL,
    TRIM_PATTERN,
    load_labs,
    load_medications,
)
from cohortforge.queries.outside_files import CANDIDATES_SQL, load_candidates
from cohortforge.sources.feeds import read_feeds
from cohortforge.sources.storage import materialize


def diagnosis_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count diagnoses per patient and code."""
    return features.build_features(
        union_events(diagnoses=load_counted_diagnoses(spark, folder))
    )


DIAGNOSIS_FEATURES_SQL = f"""
SELECT patient_id, code AS feature, count(*)::DOUBLE AS value FROM ({DIAGNOSIS_EVENTS_SQL}) GROUP BY ALL
"""


def medication_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count medication orders per patient and drug."""
    return features.build_features(
        union_events(medications=load_medications(spark, folder))
    )


MEDICATION_FEATURES_SQL = f"""
SELECT patient_id, medicine AS feature, count(*)::DOUBLE AS value FROM ({MEDICATION_EVENTS_SQL}) GROUP BY ALL
"""


def lab_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean result per patient and lab test."""
    return features.build_features(union_events(labs=load_labs(spark, folder)))


LAB_FEATURES_SQL = f"""
SELECT patient_id, result_name AS feature, avg(value) AS value FROM ({LAB_EVENTS_SQL}) GROUP BY patient_id, feature
"""


def patient_features(spark: SparkSession, folder: str) -> DataFrame:
    """Combine code counts, drug counts and lab means into one table with a single feature namespace."""
    return features.build_features(load_all_events(spark, folder))


FAMILY_FEATURES_SQL = f"""
SELECT family, patient_id, name AS feature, count(*) AS events, if(family = 'lab', avg(value), count(*)) AS value
FROM ({ALL_EVENTS_SQL}) GROUP BY family, patient_id, name
"""

PATIENT_FEATURES_SQL = f"""
SELECT patient_id, feature, max(value) AS value FROM ({FAMILY_FEATURES_SQL}) GROUP BY patient_id, feature
"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, feature rows and distinct features per family, to validate a load and size a job."""
    return feature_audits.compute_family_sizes(load_all_events(spark, folder))


FAMILY_SIZES_SQL = f"""
SELECT family, coalesce(sum(events), 0)::BIGINT AS events, count(feature) AS feature_rows,
       count(DISTINCT feature) AS features
FROM (VALUES ('diagnosis'), ('medication'), ('lab')) families(family)
LEFT JOIN ({FAMILY_FEATURES_SQL}) USING (family) GROUP BY family
"""


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined feature table, with each family filtered to its candidate list."""
    return features.build_features(
        load_all_events(spark, folder), load_candidates(spark, folder)
    )


CANDIDATE_FEATURES_SQL = f"""
SELECT patient_id, feature, max(value) AS value
FROM ({FAMILY_FEATURES_SQL}) JOIN ({CANDIDATES_SQL}) ON family = list_name AND feature = entry
GROUP BY patient_id, feature
"""


def candidate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each candidate list entry's exact matches, and near misses that differ only in case or padding."""
    return feature_audits.compute_list_coverage(
        read_feeds(spark, folder), load_candidates(spark, folder)
    )


CANDIDATE_COVERAGE_SQL = f"""
SELECT list_name, entry, count(*) FILTER (name = entry) AS events,
       count(DISTINCT patient_id) FILTER (name = entry) AS patients, count(*) FILTER (name <> entry) AS near_misses
FROM ({CANDIDATES_SQL}) LEFT JOIN ({ALL_EVENTS_SQL}) ON family = list_name
 AND lower(regexp_replace(name, {TRIM_PATTERN}, '', 'g')) = lower(regexp_replace(entry, {TRIM_PATTERN}, '', 'g'))
GROUP BY list_name, entry
"""


def feature_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find feature names shared across families, and count the patients who lose a value in the merge."""
    return feature_audits.find_name_collisions(read_feeds(spark, folder))


NAME_COLLISIONS_SQL = f"""
SELECT feature, count(*) FILTER (family = 'diagnosis') AS diagnosis_patients,
       count(*) FILTER (family = 'medication') AS medication_patients, count(*) FILTER (family = 'lab') AS lab_patients,
       count(DISTINCT patient_id) FILTER (families > 1) AS clashing_patients
FROM (SELECT *, count(*) OVER (PARTITION BY patient_id, feature) AS families FROM ({FAMILY_FEATURES_SQL}))
GROUP BY feature HAVING count(DISTINCT family) > 1
"""


def feature_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct feature name to its index in the feature vectors, assigned in sorted order."""
    return vectors.build_vocabulary(
        load_all_events(spark, folder).withColumnRenamed("name", "feature")
    )


VOCABULARY_SQL = f"""
SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS idx
FROM (SELECT DISTINCT feature FROM ({PATIENT_FEATURES_SQL}))
"""


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build one sparse vector per patient over the shared vocabulary, exploded to one row per entry."""
    features_df = materialize(patient_features(spark, folder))
    return vectors.explode_vectors(
        vectors.build_vectors(features_df, vectors.build_vocabulary(features_df))
    )


VECTOR_ENTRIES_SQL = f"""
SELECT patient_id, idx, value, vector_size
FROM ({PATIENT_FEATURES_SQL})
JOIN (SELECT *, (count(*) OVER ())::INTEGER AS vector_size FROM ({VOCABULARY_SQL})) USING (feature)
"""


def patient_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's row index and entry count in the feature matrix, with rows ordered by patient ID."""
    return vectors.index_patients(patient_features(spark, folder))


PATIENT_ROWS_SQL = f"""
SELECT patient_id, row_number() OVER (ORDER BY patient_id) - 1 AS row_no, count(*)::INTEGER AS entries
FROM ({PATIENT_FEATURES_SQL}) GROUP BY patient_id
"""
