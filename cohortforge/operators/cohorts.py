"""Describing patients and labelled cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.operators.events import DIAGNOSIS, LAB, MEDICATION
from cohortforge.operators.joins import group_by_patient, look_up
from cohortforge.operators.phenotype import COHORT_NAMES, Evidence, cohort_name
from cohortforge.operators.profiles import Patients
from cohortforge.sources.storage import materialize
from cohortforge.sources.tables import create_small_df

LIST_SEPARATOR = "|"


def compute_cohort_sizes(labels: DataFrame) -> DataFrame:
    """One row per cohort, empty or not, with its ``patients`` and the number of ``all_patients``."""
    cohorts = [
        struct(
            lit(label).alias("label"),
            lit(name).alias("cohort"),
            count_if(col("label") == label).alias("patients"),
        )
        for label, name in COHORT_NAMES.items()
    ]
    counts = labels.agg(
        array(*cohorts).alias("cohorts"), count("*").alias("all_patients")
    )
    return counts.select(inline("cohorts"), "all_patients")


def get_cohort_events(events: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of the patients in ``labels``, each with the name of the patient's ``cohort``."""
    members = labels.select("patient_id", cohort_name(col("label")).alias("cohort"))
    return look_up(events, members, "patient_id")


def compute_lab_means(
    events: DataFrame, result_name: str, criteria: Criteria = DIABETES
) -> DataFrame:
    """The ``results``, ``patients`` and ``mean`` of one test per cohort, weighted by result.

    A patient's label and results come out of the same aggregation, so no event is joined.
    """
    result = when((col("family") == LAB) & (col("name") == result_name), col("value"))
    patients = (
        events.select(
            "patient_id", result.alias("result"), *Evidence.of_event(criteria).columns()
        )
        .groupBy("patient_id")
        .agg(
            Evidence.of_columns().merged().label().alias("label"),
            count("result").alias("results"),
            F.sum("result").alias("total"),
        )
    )
    every_cohort = create_small_df(
        events.sparkSession,
        [(label, 0) for label in COHORT_NAMES],
        "label int, results bigint",
    )
    return (
        patients.unionByName(every_cohort, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.sum("results").alias("results"),
            count_if(col("results") > 0).alias("patients"),
            try_divide(F.sum("total"), F.sum("results")).alias("mean"),
        )
    )


def compute_feature_profile(patients: Patients) -> DataFrame:
    """How common each feature is per label, and its mean value. Runs jobs when called."""
    patients = patients.stored()
    roster = materialize(patients.roster())
    per_feature = (
        look_up(patients.features, roster, "patient_id")
        .groupBy("label", "feature")
        .agg(count("*").alias("patients_with"), avg("value").alias("mean_value"))
    )
    # One row per label.
    sizes = broadcast(roster.groupBy("label").agg(count("*").alias("patients")))
    return per_feature.join(sizes, "label").select(
        "label",
        "feature",
        "patients_with",
        (col("patients_with") / col("patients")).alias("prevalence"),
        "mean_value",
    )


def build_patient_histories(events: DataFrame) -> DataFrame:
    """Each patient's ``codes`` with repeats and distinct ``drugs``, as sorted and joined text.

    Repeats travel as counts and are spelled out only in the finished row, so a group holds at
    most one item per distinct name.
    """
    is_code = col("family") == DIAGNOSIS
    is_drug = col("family") == MEDICATION
    listed = events.where(is_code | is_drug)
    per_name = listed.groupBy("patient_id", "family", "name").agg(
        F.sum("copies").alias("copies")
    )
    per_patient = group_by_patient(per_name).agg(
        sort_array(collect_list(when(is_code, struct("name", "copies")))).alias(
            "codes"
        ),
        F.sum(when(is_code, col("copies")).otherwise(0)).alias("code_count"),
        sort_array(collect_list(when(is_drug, col("name")))).alias("drugs"),
        count_if(is_drug).alias("drug_count"),
    )
    runs = transform(
        "codes",
        lambda code: concat(
            repeat(
                concat(code["name"], lit(LIST_SEPARATOR)),
                (code["copies"] - 1).cast("int"),
            ),
            code["name"],
        ),
    )
    return per_patient.withColumns(
        {
            "codes": when(col("code_count") > 0, array_join(runs, LIST_SEPARATOR)),
            "drugs": when(col("drug_count") > 0, array_join("drugs", LIST_SEPARATOR)),
        }
    )
