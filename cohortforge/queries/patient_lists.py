"""Queries for reviewing the patient sets at each step of the diabetes rules, and their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortforge.criteria import DIABETES
from cohortforge.functions.text import contains_any, matches_any
from cohortforge.operators import patient_sets
from cohortforge.operators.phenotype import CASE
from cohortforge.queries.inputs import load_counted_diagnoses, load_diabetes_events
from cohortforge.queries.loading import load_labs
from cohortforge.queries.phenotyping import (
    ABNORMAL_LABS_SQL,
    DIABETES_ORDERS_SQL,
    EVIDENCE_SQL,
    LABELS_SQL,
    abnormal_labs,
    diabetes_orders,
    phenotype_labels,
)


def patient_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return all patients who get a label: those with a diagnosis, a medication order or a valid lab result."""
    return patient_sets.union(load_diabetes_events(spark, folder))


ALL_PATIENTS_SQL = f"SELECT patient_id FROM ({EVIDENCE_SQL})"


def case_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with a type 2 code and no type 1 code, whose case status depends on their medications."""
    diagnoses = _load_diabetes_related_diagnoses(spark, folder)
    code = col("code")
    return patient_sets.intersect_patients(
        patient_sets.find_patients_with_any(
            diagnoses, matches_any(code, DIABETES.include_dx)
        ),
        patient_sets.find_patients_with_none(
            diagnoses, matches_any(code, DIABETES.exclude_dx)
        ),
    )


CASE_CANDIDATES_SQL = f"{ALL_PATIENTS_SQL} WHERE t2_dx AND NOT t1_dx"


def glucose_tested(spark: SparkSession, folder: str) -> DataFrame:
    """Return the control candidates: patients with any lab test whose name contains "glucose"."""
    return patient_sets.find_patients_with_any(
        load_labs(spark, folder), contains_any(col("result_name"), DIABETES.screen_lab)
    )


GLUCOSE_TESTED_SQL = f"{ALL_PATIENTS_SQL} WHERE glucose"


def normal_glucose(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with a glucose test and no abnormal glucose or HbA1c results."""
    return patient_sets.difference(
        glucose_tested(spark, folder), patient_sets.union(abnormal_labs(spark, folder))
    )


NORMAL_GLUCOSE_SQL = f"{ALL_PATIENTS_SQL} WHERE glucose AND NOT abnormal"


def control_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients excluded from the control cohort by an abnormal lab result or a diabetes-related code."""
    return patient_sets.union(
        abnormal_labs(spark, folder), _load_diabetes_related_diagnoses(spark, folder)
    )


CONTROL_EXCLUSIONS_SQL = f"{ALL_PATIENTS_SQL} WHERE abnormal OR related_dx"


def case_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return diabetes drug orders for case patients, to review the treatment that supports their label."""
    cases = patient_sets.find_patients_with_label(phenotype_labels(spark, folder), CASE)
    return patient_sets.semi_join_patients(diabetes_orders(spark, folder), cases)


CASE_ORDERS_SQL = f"""
SELECT * FROM ({DIABETES_ORDERS_SQL}) WHERE patient_id IN (SELECT patient_id FROM ({LABELS_SQL}) WHERE label = 1)
"""


def undiagnosed_abnormal_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Return abnormal lab results for patients with no diabetes-related code (possible false negatives)."""
    diagnosed_patients = patient_sets.union(
        _load_diabetes_related_diagnoses(spark, folder)
    )
    return patient_sets.anti_join_patients(
        abnormal_labs(spark, folder), diagnosed_patients
    )


UNDIAGNOSED_ABNORMAL_LABS_SQL = f"""
SELECT * FROM ({ABNORMAL_LABS_SQL}) WHERE patient_id IN ({ALL_PATIENTS_SQL} WHERE NOT related_dx)
"""


def _load_diabetes_related_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return load_counted_diagnoses(spark, folder).where(
        matches_any(col("code"), DIABETES.codes)
    )
