"""Write phenotype labels and export the cohorts of a case-control study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.errors import LabelCheckError
from cohortforge.operators.cohorts import get_cohort_events, compute_cohort_sizes
from cohortforge.operators.events import (
    clean_labs,
    clean_medications,
    join_diagnoses,
    union_events,
)
from cohortforge.operators.phenotype import (
    OTHER,
    cohort_name,
    aggregate_evidence,
    label_feeds,
    add_label,
)
from cohortforge.operators.profiles import build_labelled_patients
from cohortforge.sources.exports import DEFAULT_EXPORT_NAMES, ExportNames, write_export
from cohortforge.sources.feeds import Feeds
from cohortforge.sources.storage import materialize, read_completed_table, write_table


def write_labels(
    events: DataFrame, output_dir: str, criteria: Criteria = DIABETES
) -> DataFrame:
    """Label every patient in the unioned events and return the cohort sizes.

    Writes three tables to ``output_dir``: per-patient ``evidence``, ``labels`` partitioned by cohort
    and, once the labels pass validation, ``cohort_report``.
    """
    evidence = write_table(aggregate_evidence(events, criteria), output_dir, "evidence")
    labels = add_label(evidence).select(
        "patient_id", "label", cohort_name(col("label")).alias("cohort")
    )
    stored_labels = write_table(labels, output_dir, "labels", partition_by=["cohort"])
    validate_one_label_per_patient(stored_labels, evidence)
    return write_table(compute_cohort_sizes(stored_labels), output_dir, "cohort_report")


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``patient_id`` and ``label`` columns that `write_labels` wrote to a directory."""
    return read_completed_table(
        spark, input_dir, "labels", "patient_id string, label int, cohort string"
    ).drop("cohort")


def validate_one_label_per_patient(labels: DataFrame, patients: DataFrame) -> None:
    """Raise `LabelCheckError` unless every patient has exactly one label and no unknown patient has one."""
    invalid_count = (
        labels.select("patient_id", "label")
        .unionByName(
            patients.select("patient_id", lit(True).alias("expected")),
            allowMissingColumns=True,
        )
        .groupBy("patient_id")
        .agg(((count("label") != 1) | (count("expected") == 0)).alias("wrong"))
        .where("wrong")
        .count()
    )
    if invalid_count:
        raise LabelCheckError(
            f"{invalid_count} patients have no label, several labels, or a label but no events."
        )


def export_patients(
    events: DataFrame,
    output_dir: str,
    export_names: ExportNames = DEFAULT_EXPORT_NAMES,
    criteria: Criteria = DIABETES,
) -> DataFrame:
    """Export labels and features from the unioned events as tab-separated files, and return the rejected rows."""
    patients = build_labelled_patients(events, criteria).stored()
    return write_export(patients.roster(), patients.features, output_dir, export_names)


def export_cohorts(
    feeds: Feeds, output_dir: str, criteria: Criteria = DIABETES
) -> DataFrame:
    """Write all events of the cases and controls to ``output/cohort_events``, a folder per cohort.

    Every task writes its own file in each folder, so nothing is shuffled by cohort.
    """
    study_labels = materialize(
        label_feeds(feeds, criteria).where(col("label") != OTHER)
    )
    events = union_events(
        diagnoses=join_diagnoses(feeds.encounters, feeds.encounter_dx),
        medications=clean_medications(feeds.medication_orders),
        labs=clean_labs(feeds.lab_results),
    )
    cohort_events = get_cohort_events(events, study_labels).select(
        "cohort",
        "family",
        "patient_id",
        "event_ts",
        col("name").alias("event_name"),
        "value",
    )
    return write_table(
        cohort_events, output_dir, "cohort_events", partition_by=["cohort"]
    )
