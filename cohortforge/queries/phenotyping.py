"""Queries for each step of the type 2 diabetes phenotype, and for user-defined phenotypes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortforge.criteria import DIABETES, DIABETES_PUBLISHED
from cohortforge.operators import diabetes, phenotype, rule_tables
from cohortforge.operators.events import build_feed_events, union_events
from cohortforge.queries.inputs import load_counted_diagnoses, load_diabetes_events
from cohortforge.queries.loading import (
    ALL_EVENTS_SQL,
    DIAGNOSIS_EVENTS_SQL,
    LAB_EVENTS_SQL,
    MEDICATION_EVENTS_SQL,
    load_diagnoses,
    load_labs,
    load_medications,
)
from cohortforge.queries.outside_files import RULES_SQL, load_criteria
from cohortforge.sources.feeds import read_feeds

FIRST_YEAR, LAST_YEAR = 2010, 2014

# The default diabetes criteria as SQL predicates on an event's name and value. The ICD-9 codes and
# drug names are duplicated on purpose, so that an error in `cohortforge.criteria` shows up as a mismatch.
IS_TYPE1_CODE = r"regexp_full_match(name, '250\.[0-9][13]')"
IS_TYPE2_CODE = r"regexp_full_match(name, '250\.(0[02]|[2-9]2?)')"
IS_RELATED_CODE = """(name LIKE '250.%' OR name IN ('256.4', '277.7', '648', '648.01', '648.02', '648.03', '648.04',
    '648.81', '648.82', '648.83', '648.84', '790.2', '790.21', '790.22', '790.29', '791.5', 'V77.1'))"""
IS_TYPE1_DRUG = """name IN ('insulin aspart', 'insulin detemir', 'insulin glargine', 'insulin lente', 'insulin nph',
    'insulin reg', 'insulin,ultralente', 'lantus')"""
IS_TYPE2_DRUG = """name IN ('acarbose', 'acetohexamide', 'actos', 'amaryl', 'avandia', 'chlorpropamide', 'diabanase',
    'diabeta', 'diabetamide', 'diabinase', 'diabinese', 'exenatide', 'glimepiride', 'glipizide', 'glucotrol',
    'glucotrol xl', 'glyburide', 'glynase', 'metformin', 'micronase', 'miglitol', 'nateglinide', 'pioglitazone',
    'prandin', 'repaglinide', 'rosiglitazone', 'sitagliptin', 'tolazamide', 'tolbutamide', 'troglitazone')"""
LAB_THRESHOLD = """CASE WHEN name IN ('hba1c', 'hemoglobin a1c') THEN 6.0::DOUBLE
    WHEN name IN ('fasting blood glucose', 'fasting glucose', 'fasting plasma glucose', 'glucose', 'glucose, serum')
    THEN 110.0 END"""
IS_ABNORMAL = f"(value > {LAB_THRESHOLD} OR (value = {LAB_THRESHOLD} AND name NOT LIKE 'glucose%'))"


def diabetes_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return diabetes-related diagnosis events, classified as type 1, type 2 or related."""
    return diabetes.classify_diagnoses(load_diagnoses(spark, folder))


DIABETES_DIAGNOSES_SQL = f"""
SELECT patient_id, event_ts, name AS code,
       CASE WHEN {IS_TYPE1_CODE} THEN 'type1' WHEN {IS_TYPE2_CODE} THEN 'type2' ELSE 'related' END AS code_class
FROM ({DIAGNOSIS_EVENTS_SQL}) diagnoses(patient_id, event_ts, name) WHERE {IS_RELATED_CODE}
"""


def diabetes_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return diabetes drug orders, classified as type 1 or type 2."""
    return diabetes.classify_orders(load_medications(spark, folder))


DIABETES_ORDERS_SQL = f"""
SELECT patient_id, event_ts, name AS medicine,
       CASE WHEN {IS_TYPE1_DRUG} THEN 'type1' WHEN {IS_TYPE2_DRUG} THEN 'type2' END AS drug_class
FROM ({MEDICATION_EVENTS_SQL}) medications(patient_id, event_ts, name) WHERE drug_class IS NOT NULL
"""


def abnormal_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Return glucose and HbA1c results that are abnormal according to their test's threshold."""
    return diabetes.filter_abnormal_results(load_labs(spark, folder))


NAMED_LABS_SQL = (
    f"SELECT patient_id, event_ts, result_name AS name, value FROM ({LAB_EVENTS_SQL})"
)

ABNORMAL_LABS_SQL = f"""
SELECT patient_id, event_ts, name AS result_name, value, {LAB_THRESHOLD} AS threshold
FROM ({NAMED_LABS_SQL}) WHERE {IS_ABNORMAL}
"""


def below_limit_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with at least one glucose or HbA1c result below its threshold."""
    return diabetes.find_patients_below_limit(load_labs(spark, folder))


BELOW_LIMIT_PATIENTS_SQL = f"""
SELECT patient_id, count(DISTINCT name)::INTEGER AS tests FROM ({NAMED_LABS_SQL}) WHERE value < {LAB_THRESHOLD} GROUP BY ALL
"""


def any_diabetes_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with a type 1 or type 2 diabetes diagnosis."""
    return diabetes.find_diagnosed_patients(load_counted_diagnoses(spark, folder))


DIAGNOSED_PATIENTS_SQL = f"""
SELECT patient_id, bool_or(code_class = 'type1') AS has_type1, bool_or(code_class = 'type2') AS has_type2
FROM ({DIABETES_DIAGNOSES_SQL}) WHERE code_class <> 'related' GROUP BY ALL
"""


def drug_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """For patients on both diabetes drug classes, return which was ordered first and the lead time."""
    return diabetes.compare_first_orders(load_medications(spark, folder))


DRUG_PRECEDENCE_SQL = f"""
WITH earliest AS (
    SELECT patient_id, drug_class, min(event_ts) AS ts FROM ({DIABETES_ORDERS_SQL})
    WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT patient_id, one.ts AS first_t1, two.ts AS first_t2,
       (epoch_us(one.ts) - epoch_us(two.ts)) / 1e6 AS lead_seconds, two.ts < one.ts AS type2_first
FROM earliest one JOIN earliest two USING (patient_id)
WHERE one.drug_class = 'type1' AND two.drug_class = 'type2'
"""


def phenotype_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the evidence used to assign the diabetes label into one row per patient."""
    return diabetes.build_diabetes_evidence(load_diabetes_events(spark, folder))


# Computes the criteria flags for each row of a ``stacked`` relation of unioned events.
EVENT_FLAGS_SQL = f"""
SELECT patient_id, event_ts, family, name,
       family = 'diagnosis' AND {IS_TYPE1_CODE} AS t1_dx,
       family = 'diagnosis' AND {IS_TYPE2_CODE} AS t2_dx,
       family = 'diagnosis' AND {IS_RELATED_CODE} AS related_dx,
       family = 'medication' AND {IS_TYPE1_DRUG} AS t1_rx,
       family = 'medication' AND {IS_TYPE2_DRUG} AS t2_rx,
       family = 'lab' AND contains(name, 'glucose') AS glucose,
       family = 'lab' AND coalesce({IS_ABNORMAL}, false) AS abnormal
FROM stacked
"""

FLAGGED_EVENTS_SQL = f"WITH stacked AS ({ALL_EVENTS_SQL}) {EVENT_FLAGS_SQL}"

EVIDENCE_SQL = f"""
SELECT patient_id, bool_or(t1_dx) AS t1_dx, bool_or(t2_dx) AS t2_dx, bool_or(related_dx) AS related_dx,
       bool_or(t1_rx) AS t1_rx, bool_or(t2_rx) AS t2_rx,
       min(event_ts) FILTER (t1_rx) AS first_t1, min(event_ts) FILTER (t2_rx) AS first_t2,
       bool_or(glucose) AS glucose, bool_or(abnormal) AS abnormal
FROM ({FLAGGED_EVENTS_SQL}) GROUP BY patient_id
"""


def phenotype_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign exactly one type 2 diabetes label per patient: 1 (case), 2 (control) or 3 (other)."""
    return phenotype.label_feeds(read_feeds(spark, folder))


# Applies the rules as set operations to label each ``subject`` in a ``flagged`` relation of flagged events.
SUBJECT_LABELS_SQL = """
WITH insulin_not_later AS (
    SELECT subject FROM flagged WHERE t1_rx INTERSECT SELECT subject FROM flagged WHERE t2_rx
    EXCEPT SELECT subject FROM flagged GROUP BY subject
           HAVING min(event_ts) FILTER (t2_rx) < min(event_ts) FILTER (t1_rx)
), case_set AS (
    SELECT subject FROM flagged WHERE t2_dx
    EXCEPT SELECT subject FROM flagged WHERE t1_dx EXCEPT SELECT subject FROM insulin_not_later
), control_set AS (
    SELECT subject FROM flagged WHERE glucose
    EXCEPT SELECT subject FROM flagged WHERE abnormal OR related_dx EXCEPT SELECT subject FROM case_set
), other_set AS (
    SELECT subject FROM flagged EXCEPT SELECT subject FROM case_set EXCEPT SELECT subject FROM control_set
)
SELECT subject, 1 AS label FROM case_set
UNION ALL SELECT subject, 2 FROM control_set UNION ALL SELECT subject, 3 FROM other_set
"""

LABELS_SQL = f"""
WITH flagged AS (SELECT patient_id AS subject, * FROM ({FLAGGED_EVENTS_SQL}))
SELECT subject AS patient_id, label FROM ({SUBJECT_LABELS_SQL})
"""


def case_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type 2 diabetes cases, each with its qualifying rule path."""
    events = union_events(
        diagnoses=load_counted_diagnoses(spark, folder),
        medications=load_medications(spark, folder),
    )
    return diabetes.select_cases(events)


CASES_SQL = f"""
SELECT patient_id, CASE WHEN NOT t1_rx THEN 'no_insulin' WHEN NOT t2_rx THEN 'insulin_only'
                        WHEN first_t2 < first_t1 THEN 'type2_first' END AS case_path
FROM ({EVIDENCE_SQL}) WHERE t2_dx AND NOT t1_dx AND case_path IS NOT NULL
"""


def control_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the controls: patients with a glucose test, no abnormal results and no diabetes-related diagnosis."""
    return diabetes.select_controls(
        union_events(
            diagnoses=load_counted_diagnoses(spark, folder),
            labs=load_labs(spark, folder),
        )
    )


CONTROLS_SQL = f"""
SELECT patient_id, count(*) AS glucose_results FROM ({LAB_EVENTS_SQL})
WHERE contains(result_name, 'glucose')
  AND patient_id NOT IN (SELECT patient_id FROM ({ABNORMAL_LABS_SQL}))
  AND patient_id NOT IN (SELECT patient_id FROM ({DIABETES_DIAGNOSES_SQL}))
GROUP BY patient_id
"""


def other_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients who are neither cases nor controls, with the exclusion reason for each cohort."""
    return diabetes.select_others(load_diabetes_events(spark, folder))


OTHERS_SQL = f"""
SELECT patient_id,
       CASE WHEN NOT t2_dx THEN 'no_type2_dx' WHEN t1_dx THEN 'type1_dx' ELSE 'drug_order' END AS not_case,
       CASE WHEN NOT glucose THEN 'not_tested' WHEN abnormal THEN 'abnormal_lab' ELSE 'related_dx' END AS not_control
FROM ({EVIDENCE_SQL}) JOIN ({LABELS_SQL}) USING (patient_id) WHERE label = 3
"""


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients remaining after each step of the case and control rules, for a study flow diagram."""
    return diabetes.compute_attrition(load_diabetes_events(spark, folder))


ATTRITION_SQL = f"""
WITH reached AS (
    SELECT unnest(['all', if(t2_dx, 'type2_dx', NULL), if(t2_dx AND NOT t1_dx, 'candidate', NULL), case_path,
                   if(glucose, 'glucose_tested', NULL), if(glucose AND NOT abnormal, 'normal_glucose', NULL),
                   if(label = 2, 'control', NULL), if(label = 3, 'other', NULL)]) AS step, patient_id
    FROM ({EVIDENCE_SQL}) JOIN ({LABELS_SQL}) USING (patient_id) LEFT JOIN ({CASES_SQL}) USING (patient_id)
), steps AS (
    SELECT unnest(['all', 'type2_dx', 'candidate', 'no_insulin', 'insulin_only', 'type2_first',
                   'glucose_tested', 'normal_glucose', 'control', 'other']) AS step
)
SELECT step, count(patient_id) AS patients, count(patient_id) / nullif(max(count(patient_id)) OVER (), 0) AS share
FROM steps LEFT JOIN reached USING (step) GROUP BY step
"""


def published_criteria_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each patient under both the default and the published criteria, and flag any difference."""
    criteria_by_column = {
        "coded_label": DIABETES,
        "published_label": DIABETES_PUBLISHED,
    }
    events = build_feed_events(
        read_feeds(spark, folder), DIABETES.codes + DIABETES_PUBLISHED.codes
    )
    labels = phenotype.label_by_each_criteria(events, criteria_by_column)
    return labels.withColumn("changed", col("coded_label") != col("published_label"))


LABELS_BY_PROFILE_SQL = f"""
WITH published AS (
    WITH flagged AS (
        SELECT patient_id AS subject, * REPLACE (
            t2_rx OR (family = 'medication' AND name = 'glucatrol') AS t2_rx,
            (related_dx AND name <> '648') OR (family = 'diagnosis' AND name IN ('648.0', '648.00')) AS related_dx)
        FROM ({FLAGGED_EVENTS_SQL})
    )
    SELECT subject AS patient_id, label FROM ({SUBJECT_LABELS_SQL})
)
SELECT patient_id, coded.label AS coded_label, published.label AS published_label,
       coded.label <> published.label AS changed
FROM ({LABELS_SQL}) coded JOIN published USING (patient_id)
"""


def yearly_phenotype_labels(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return each patient's diabetes label as of each year end, to track transitions between cohorts."""
    return phenotype.label_by_year(
        load_diabetes_events(spark, folder, dated=True), first_year, last_year
    )


YEARLY_LABELS_SQL = f"""
WITH flagged AS (
    SELECT struct_pack(as_of_year, patient_id) AS subject, *
    FROM (SELECT *, unnest(generate_series({FIRST_YEAR}, {LAST_YEAR})) AS as_of_year FROM ({FLAGGED_EVENTS_SQL}))
    WHERE year(make_timestamp(epoch_us(event_ts))) <= as_of_year
)
SELECT subject.as_of_year::INTEGER AS as_of_year, subject.patient_id AS patient_id, label,
       lag(label) OVER (PARTITION BY subject.patient_id ORDER BY subject.as_of_year) AS previous_label
FROM ({SUBJECT_LABELS_SQL})
"""


def cohort_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count year-over-year patient transitions between cohorts, to show how stable the control cohort is."""
    return phenotype.count_label_transitions(yearly_phenotype_labels(spark, folder))


TRANSITIONS_SQL = f"""
SELECT as_of_year, previous_label, label, count(*) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY as_of_year, previous_label) AS share
FROM ({YEARLY_LABELS_SQL}) GROUP BY as_of_year, previous_label, label
"""


def phenotypes_from_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Label every patient for each phenotype defined in the criteria tables."""
    return rule_tables.label_by_rules(
        read_feeds(spark, folder), load_criteria(spark, folder)
    )


RULE_LABELS_SQL = f"""
WITH every_event AS ({ALL_EVENTS_SQL}), rules AS ({RULES_SQL}), name_hits AS (
    SELECT family, name, rules.*
    FROM (SELECT DISTINCT family, name FROM every_event) JOIN rules ON CASE
        WHEN set_name = 'screen_lab' THEN family = 'lab' AND contains(name, entry)
        WHEN set_name = 'lab_limit' THEN family = 'lab' AND name = entry
        ELSE family = if(ends_with(set_name, '_dx'), 'diagnosis', 'medication')
             AND (name = entry OR (is_prefix AND starts_with(name, entry))) END
), hits AS (
    SELECT phenotype, patient_id, set_name, event_ts FROM every_event JOIN name_hits USING (family, name)
    WHERE set_name <> 'lab_limit' OR value > threshold OR (is_inclusive AND value = threshold)
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT phenotype) FROM rules)), patient_id, 'patient', NULL
    FROM (SELECT DISTINCT patient_id FROM every_event)
), flagged AS (
    SELECT struct_pack(phenotype, patient_id) AS subject, event_ts,
           set_name = 'exclude_dx' AS t1_dx, set_name = 'include_dx' AS t2_dx, set_name = 'related_dx' AS related_dx,
           set_name = 'second_rx' AS t1_rx, set_name = 'first_rx' AS t2_rx,
           set_name = 'screen_lab' AS glucose, set_name = 'lab_limit' AS abnormal
    FROM hits
)
SELECT subject.phenotype AS phenotype, subject.patient_id AS patient_id, label FROM ({SUBJECT_LABELS_SQL})
"""


def cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jaccard overlap of each user-defined phenotype's case and control cohorts with those for diabetes."""
    overlap = rule_tables.compute_cohort_overlap(
        read_feeds(spark, folder), load_criteria(spark, folder), DIABETES
    )
    return overlap.withColumnRenamed("criteria_only", "diabetes_only")


COHORT_OVERLAP_SQL = f"""
WITH both_labels AS (
    SELECT phenotype, own.label AS own_label, diabetes.label AS diabetes_label
    FROM ({RULE_LABELS_SQL}) own JOIN ({LABELS_SQL}) diabetes USING (patient_id)
)
SELECT phenotype, label,
       count(*) FILTER (own_label = label AND diabetes_label = label) AS in_both,
       count(*) FILTER (own_label <> label AND diabetes_label = label) AS diabetes_only,
       count(*) FILTER (own_label = label AND diabetes_label <> label) AS phenotype_only,
       in_both / nullif(in_both + diabetes_only + phenotype_only, 0) AS overlap
FROM (SELECT DISTINCT phenotype, unnest([1, 2]) AS label FROM ({RULES_SQL})) LEFT JOIN both_labels USING (phenotype)
GROUP BY phenotype, label
"""
