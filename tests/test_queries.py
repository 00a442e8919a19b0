"""Every ready-made query whose result SQL can state, against that SQL."""

from __future__ import annotations

import pytest

from cohortforge.queries import (
    clustering,
    cohorts,
    deliveries,
    features,
    loading,
    outside_files,
    patient_lists,
    phenotyping,
    scoring,
    validation,
)
from cohortforge.session import run_concurrently
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    loading.load_labs: loading.LAB_EVENTS_SQL,
    loading.load_diagnoses: loading.DIAGNOSIS_EVENTS_SQL,
    loading.load_medications: loading.MEDICATION_EVENTS_SQL,
    loading.quarantine_rejects: loading.REJECT_COUNTS_SQL,
    loading.encounter_link_audit: loading.ENCOUNTER_ISSUES_SQL,
    loading.sql_member_activity: loading.MEMBER_ACTIVITY_SQL,
    loading.encounter_only_members: loading.MEMBERS_WITHOUT_EVENTS_SQL,
    loading.lab_unit_audit: loading.LAB_UNITS_SQL,
    outside_files.scan_order_csv: outside_files.ORDER_LINES_SQL,
    outside_files.ingest_order_files: outside_files.ORDER_REPORT_SQL,
    outside_files.infer_csv_types: outside_files.COLUMN_TYPES_SQL,
    outside_files.parse_event_dates: outside_files.ORDER_TIMES_SQL,
    outside_files.load_candidates: outside_files.CANDIDATES_SQL,
    outside_files.load_criteria: outside_files.RULES_SQL,
    outside_files.load_label_tsv: outside_files.EXPORTED_LABELS_SQL,
    outside_files.load_feature_tsv: outside_files.EXPORTED_FEATURES_SQL,
    outside_files.sample_patients: outside_files.SAMPLED_FEATURES_SQL,
    phenotyping.diabetes_diagnoses: phenotyping.DIABETES_DIAGNOSES_SQL,
    phenotyping.diabetes_orders: phenotyping.DIABETES_ORDERS_SQL,
    phenotyping.abnormal_labs: phenotyping.ABNORMAL_LABS_SQL,
    phenotyping.below_limit_patients: phenotyping.BELOW_LIMIT_PATIENTS_SQL,
    phenotyping.any_diabetes_patients: phenotyping.DIAGNOSED_PATIENTS_SQL,
    phenotyping.drug_precedence: phenotyping.DRUG_PRECEDENCE_SQL,
    phenotyping.phenotype_evidence: phenotyping.EVIDENCE_SQL,
    phenotyping.phenotype_labels: phenotyping.LABELS_SQL,
    phenotyping.case_patients: phenotyping.CASES_SQL,
    phenotyping.control_patients: phenotyping.CONTROLS_SQL,
    phenotyping.other_patients: phenotyping.OTHERS_SQL,
    phenotyping.cohort_attrition: phenotyping.ATTRITION_SQL,
    phenotyping.published_criteria_labels: phenotyping.LABELS_BY_PROFILE_SQL,
    phenotyping.yearly_phenotype_labels: phenotyping.YEARLY_LABELS_SQL,
    phenotyping.phenotypes_from_criteria: phenotyping.RULE_LABELS_SQL,
    phenotyping.cohort_overlap: phenotyping.COHORT_OVERLAP_SQL,
    phenotyping.cohort_transitions: phenotyping.TRANSITIONS_SQL,
    patient_lists.patient_universe: patient_lists.ALL_PATIENTS_SQL,
    patient_lists.case_candidates: patient_lists.CASE_CANDIDATES_SQL,
    patient_lists.glucose_tested: patient_lists.GLUCOSE_TESTED_SQL,
    patient_lists.normal_glucose: patient_lists.NORMAL_GLUCOSE_SQL,
    patient_lists.control_exclusions: patient_lists.CONTROL_EXCLUSIONS_SQL,
    patient_lists.case_orders: patient_lists.CASE_ORDERS_SQL,
    patient_lists.undiagnosed_abnormal_labs: patient_lists.UNDIAGNOSED_ABNORMAL_LABS_SQL,
    cohorts.cohort_sizes: cohorts.COHORT_SIZES_SQL,
    cohorts.patient_histories: cohorts.HISTORIES_SQL,
    cohorts.cohort_event_extract: cohorts.COHORT_EVENTS_SQL,
    cohorts.cohort_glucose_means: cohorts.GLUCOSE_MEANS_SQL,
    cohorts.cohort_feature_profile: cohorts.FEATURE_PROFILE_SQL,
    features.diagnosis_features: features.DIAGNOSIS_FEATURES_SQL,
    features.medication_features: features.MEDICATION_FEATURES_SQL,
    features.lab_features: features.LAB_FEATURES_SQL,
    features.patient_features: features.PATIENT_FEATURES_SQL,
    features.table_counts: features.FAMILY_SIZES_SQL,
    features.candidate_features: features.CANDIDATE_FEATURES_SQL,
    features.candidate_coverage: features.CANDIDATE_COVERAGE_SQL,
    features.feature_name_collisions: features.NAME_COLLISIONS_SQL,
    features.feature_vocabulary: features.VOCABULARY_SQL,
    features.feature_vectors: features.VECTOR_ENTRIES_SQL,
    features.patient_row_index: features.PATIENT_ROWS_SQL,
    clustering.feature_scaler_stats: clustering.SCALER_STATS_SQL,
    clustering.standardize_features: clustering.STANDARDIZED_SQL,
    clustering.feature_correlations: clustering.CORRELATIONS_SQL,
    scoring.cluster_contingency: scoring.CONTINGENCY_SQL,
    scoring.cluster_majority: scoring.MAJORITIES_SQL,
    scoring.cluster_purity: scoring.RUN_PURITY_SQL,
    scoring.weighted_purity: scoring.STUDY_PURITY_SQL,
    scoring.cluster_top_features: scoring.TOP_FEATURES_SQL,
    scoring.cluster_agreement: scoring.RUN_AGREEMENT_SQL,
    validation.export_labels_and_features: validation.LABELLED_FEATURES_SQL,
    validation.chart_review_agreement: validation.REVIEW_AGREEMENT_SQL,
    validation.feature_drift: validation.FEATURE_DRIFT_SQL,
    deliveries.merge_feature_increments: deliveries.MERGED_FEATURES_SQL,
    deliveries.refresh_phenotype_labels: deliveries.REFRESHED_LABELS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_equals_its_sql(spark, usual, odd, empty, query):
    def check(folder: str) -> None:
        expected = run_sql(SQL_BY_QUERY[query], folder)
        assert expected.num_rows or folder == empty
        assert_same_rows(query(spark.newSession(), folder), expected)

    run_concurrently(
        spark, lambda: check(usual), lambda: check(odd), lambda: check(empty)
    )
