"""The steps of the type 2 diabetes phenotype, in clinical terms, for validation and reporting.

Each function accepts the criteria, so variants such as the published profile can be used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.functions.text import matches_any
from cohortforge.functions.times import seconds_between, utc_date
from cohortforge.operators.events import DIAGNOSIS
from cohortforge.operators.phenotype import (
    OTHER,
    Evidence,
    exceeds_limit,
    aggregate_evidence,
    get_strictest_limit,
)

TYPE1 = "type1"
TYPE2 = "type2"
RELATED = "related"
NO_INSULIN, INSULIN_ONLY, TYPE2_FIRST = CASE_PATHS = (
    "no_insulin",
    "insulin_only",
    "type2_first",
)


def classify_diagnoses(
    diagnoses: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Return diabetes-related diagnoses with their ``code_class``: type 1, type 2 or related."""
    code = col("code")
    code_class = (
        when(matches_any(code, criteria.exclude_dx), TYPE1)
        .when(matches_any(code, criteria.include_dx), TYPE2)
        .otherwise(RELATED)
    )
    return diagnoses.where(matches_any(code, criteria.codes)).withColumn(
        "code_class", code_class
    )


def classify_orders(medications: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Return diabetes medication orders with their ``drug_class``: type 1 or type 2."""
    medicine = col("medicine")
    drug_class = when(matches_any(medicine, criteria.second_rx), TYPE1).otherwise(TYPE2)
    is_diabetes_drug = matches_any(medicine, (*criteria.second_rx, *criteria.first_rx))
    return medications.where(is_diabetes_drug).withColumn("drug_class", drug_class)


def flag_abnormal_results(labs: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Return the results of lab tests that have a limit, adding ``threshold`` and ``is_abnormal``."""
    result_name = col("result_name")
    limit = get_strictest_limit(result_name, criteria.lab_limits)
    return labs.where(
        result_name.isin([limit.result_name for limit in criteria.lab_limits])
    ).withColumns(
        {
            "threshold": limit["threshold"],
            "is_abnormal": exceeds_limit(col("value"), limit),
        }
    )


def filter_abnormal_results(
    labs: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Return only the abnormal lab results, with the ``threshold`` for each test."""
    return (
        flag_abnormal_results(labs, criteria).where("is_abnormal").drop("is_abnormal")
    )


def count_daily_abnormal_results(
    labs: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Count total and abnormal results per UTC day for each test with a limit. Supports batch and streaming input."""
    return (
        flag_abnormal_results(labs, criteria)
        .where(col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("result_day"), "result_name")
        .agg(count("*").alias("results"), count_if("is_abnormal").alias("abnormal"))
        .withColumn("abnormal_share", col("abnormal") / col("results"))
    )


def find_patients_below_limit(
    labs: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Return patients with a result strictly below its limit, and the number of distinct ``tests`` with one."""
    below_limit = flag_abnormal_results(labs, criteria).where(
        col("value") < col("threshold")
    )
    return below_limit.groupBy("patient_id").agg(
        count_distinct("result_name").cast("int").alias("tests")
    )


def find_diagnosed_patients(
    diagnoses: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Return patients with a type 1 or type 2 diagnosis code, with a flag for each type."""
    code = col("code")
    return (
        diagnoses.where(matches_any(code, (*criteria.exclude_dx, *criteria.include_dx)))
        .groupBy("patient_id")
        .agg(
            bool_or(matches_any(code, criteria.exclude_dx)).alias("has_type1"),
            bool_or(matches_any(code, criteria.include_dx)).alias("has_type2"),
        )
    )


def compare_first_orders(
    medications: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """For patients with dated orders in both drug classes, return which came first and the lead time."""
    first_orders = (
        classify_orders(medications, criteria)
        .groupBy("patient_id")
        .agg(
            F.min(when(col("drug_class") == TYPE1, col("event_ts"))).alias("first_t1"),
            F.min(when(col("drug_class") == TYPE2, col("event_ts"))).alias("first_t2"),
        )
    )
    return first_orders.dropna().withColumns(
        {
            "lead_seconds": seconds_between("first_t2", "first_t1"),
            "type2_first": col("first_t2") < col("first_t1"),
        }
    )


def build_diabetes_evidence(
    events: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Return each patient's evidence with diabetes-specific column names."""
    evidence = Evidence.of_columns()
    return aggregate_evidence(events, criteria).select(
        "patient_id",
        evidence.exclude_dx.alias("t1_dx"),
        evidence.include_dx.alias("t2_dx"),
        evidence.related_dx,
        evidence.second_rx.alias("t1_rx"),
        evidence.first_rx.alias("t2_rx"),
        evidence.second_rx_ts.alias("first_t1"),
        evidence.first_rx_ts.alias("first_t2"),
        evidence.screened.alias("glucose"),
        evidence.abnormal,
    )


def select_cases(events: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Return the cases with their qualifying ``case_path``. Lab events are not required."""
    evidence = Evidence.of_columns()
    cases = aggregate_evidence(
        _drop_irrelevant_codes(events, criteria), criteria
    ).where(evidence.is_case())
    return cases.select("patient_id", _classify_case_path(evidence).alias("case_path"))


def select_controls(events: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Return the controls with their ``glucose_results`` count. Medication orders are not required."""
    evidence = Evidence.of_columns()
    return (
        _drop_irrelevant_codes(events, criteria)
        .select("patient_id", "copies", *Evidence.of_event(criteria).columns())
        .groupBy("patient_id")
        .agg(
            evidence.merged().is_control().alias("is_control"),
            F.sum(when(evidence.screened, col("copies"))).alias("glucose_results"),
        )
        .where("is_control")
        .drop("is_control")
    )


def select_others(events: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Return patients who are neither cases nor controls, with the first rule that excluded them from each."""
    evidence = Evidence.of_columns()
    not_case = (
        when(~evidence.include_dx, "no_type2_dx")
        .when(evidence.exclude_dx, "type1_dx")
        .otherwise("drug_order")
    )
    not_control = (
        when(~evidence.screened, "not_tested")
        .when(evidence.abnormal, "abnormal_lab")
        .otherwise("related_dx")
    )
    others = aggregate_evidence(events, criteria).where(evidence.label() == OTHER)
    return others.select(
        "patient_id", not_case.alias("not_case"), not_control.alias("not_control")
    )


def compute_attrition(events: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Compute the number and share of patients remaining at each phenotype step, for a study flow chart."""
    evidence = Evidence.of_columns()
    case_path = when(evidence.is_case(), _classify_case_path(evidence))
    steps = {
        "all": lit(True),
        "type2_dx": evidence.include_dx,
        "candidate": evidence.is_candidate(),
        **{name: case_path == name for name in CASE_PATHS},
        "glucose_tested": evidence.screened,
        "normal_glucose": evidence.screened_normal(),
        "control": evidence.is_control(),
        "other": evidence.label() == OTHER,
    }
    counts = aggregate_evidence(events, criteria).agg(
        count("*").alias("everyone"),
        *(count_if(condition).alias(step) for step, condition in steps.items()),
    )
    return counts.unpivot("everyone", list(steps), "step", "patients").select(
        "step", "patients", try_divide("patients", "everyone").alias("share")
    )


def _drop_irrelevant_codes(events: DataFrame, criteria: Criteria) -> DataFrame:
    """Drop diagnoses that no rule references. Spark pushes this filter down below the join with encounters."""
    return events.where(
        (col("family") != DIAGNOSIS) | matches_any(col("name"), criteria.codes)
    )


def _classify_case_path(evidence: Evidence) -> Column:
    return (
        when(~evidence.second_rx, NO_INSULIN)
        .when(~evidence.first_rx, INSULIN_ONLY)
        .otherwise(TYPE2_FIRST)
    )
