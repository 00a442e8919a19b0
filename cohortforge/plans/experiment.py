"""Evaluate whether unsupervised patient clusters recover the rule-based cohorts."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, sqrt, struct

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.errors import TooFewPatientsError
from cohortforge.ml.kmeans import squared_norm
from cohortforge.ml.model import ClusterModel, embed
from cohortforge.ml.scaling import FittedFeatures, fit_scaling
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings
from cohortforge.operators.events import FAMILIES
from cohortforge.operators.features import (
    SAMPLE_MODULUS,
    build_features,
    merge_features,
    sample_by_id,
)
from cohortforge.operators.joins import look_up
from cohortforge.operators.phenotype import COHORT_NAMES
from cohortforge.operators.profiles import (
    Patients,
    build_labelled_patients,
    build_paired_patients,
    patients_from_vectors,
)
from cohortforge.operators.purity import (
    compute_class_balance,
    count_contingency_cells,
    purity,
)
from cohortforge.plans.cohorts import read_labels
from cohortforge.session import run_concurrently
from cohortforge.sources.exports import DEFAULT_EXPORT_NAMES, ExportNames, read_export
from cohortforge.sources.storage import read_completed_table, write_table
from cohortforge.sources.tables import create_small_df

ALGORITHMS = ("kmeans", "gmm")
PURITY_DECIMALS = 5


def compare_feature_sets(
    events: DataFrame,
    output_dir: str,
    candidates: DataFrame,
    families: Collection[str] = FAMILIES,
    criteria: Criteria = DIABETES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster the patients in the unioned events on ``all`` and on ``filtered`` features, and compare purity.

    The filter restricts each of the ``families`` to its names in ``candidates``. Each feature set gets
    its own vocabulary, scaling, components and models. The result, one row per feature set and
    algorithm, is written to ``output_dir/purity_report``.
    """

    def evaluate_feature_set(feature_set: str, patients: Patients) -> DataFrame:
        report = purity_report(patients, settings=settings)
        return report.select(
            lit(feature_set).alias("feature_set"), *report.drop("samples").columns
        )

    feature_sets = zip(
        ("all", "filtered"),
        build_paired_patients(events, candidates, criteria, families),
    )
    full_report, filtered_report = run_concurrently(
        events.sparkSession,
        *(partial(evaluate_feature_set, *args) for args in feature_sets),
    )
    return write_table(full_report.union(filtered_report), output_dir, "purity_report")


def cluster_stored_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster the vectors in ``input_dir`` and evaluate the clusters against the labels in the same directory.

    Writes two tables to ``output_dir``: ``clusters``, with each patient's label, projected length
    and two cluster assignments, and ``purity_report``, which is also returned.
    """
    labels = read_labels(spark, input_dir)
    patients = patients_from_vectors(
        read_completed_table(spark, input_dir, "vectors"),
        read_completed_table(spark, input_dir, "vocabulary"),
    )
    predictions, fitted_features = _cluster_patients(patients, settings)
    assignments = predictions.select(
        "patient_id", "projected_length", *(f"{name}_cluster" for name in ALGORITHMS)
    )
    clusters = write_table(
        assignments.join(labels, "patient_id", "left"), output_dir, "clusters"
    )
    return write_table(
        _compute_purities(clusters.where(col("label").isNotNull()), fitted_features),
        output_dir,
        "purity_report",
    )


def cluster_exported_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sample_modulus: int = SAMPLE_MODULUS,
    export_names: ExportNames = DEFAULT_EXPORT_NAMES,
) -> DataFrame:
    """Cluster a patient sample of the exported features in ``input_dir`` and evaluate it against the exported labels.

    Malformed lines are written to ``output_dir/malformed``, and the result, one row per algorithm,
    to ``output_dir/sample_report``.
    """
    labels, features = read_export(spark, input_dir, export_names)
    patients, *_ = run_concurrently(
        spark,
        Patients(merge_features(sample_by_id(features.records, sample_modulus))).stored,
        lambda: write_table(features.malformed, f"{output_dir}/malformed", "features"),
        lambda: write_table(labels.malformed, f"{output_dir}/malformed", "labels"),
    )
    report = purity_report(
        patients, sample_by_id(labels.records, sample_modulus), settings
    )
    return write_table(report, output_dir, "sample_report")


def purity_report(
    patients: Patients,
    labels: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit both algorithms to the patients and return the purity of each.

    Every row of ``labels`` whose patient has features is a sample; if ``labels`` is omitted, the
    patients' own ``label`` is used. Unlabelled patients are used for fitting but not evaluation. With
    too few patients to fit, or no samples, ``majority_total`` and ``purity`` are null.
    """
    predictions, fitted_features = _cluster_patients(patients.stored(), settings)
    return _compute_purities(
        predictions if labels is None else look_up(labels, predictions, "patient_id"),
        fitted_features,
    )


def _cluster_patients(
    patients: Patients, settings: Settings
) -> tuple[DataFrame, FittedFeatures]:
    """Assign clusters and ``projected_length`` to materialized patients, or nulls if there are too few to fit."""
    try:
        embedding = embed(patients, settings)
    except TooFewPatientsError:
        column_types = {f"{name}_cluster": "int" for name in ALGORITHMS} | {
            "projected_length": "double"
        }
        null_columns = {
            name: lit(None).cast(dtype) for name, dtype in column_types.items()
        }
        return patients.roster().withColumns(null_columns), fit_scaling(patients)
    predictions = ClusterModel.fit(embedding, settings).assign(embedding.points)
    return (
        predictions.withColumn("projected_length", sqrt(squared_norm())),
        embedding.projection.features,
    )


def _compute_purities(samples: DataFrame, fitted_features: FittedFeatures) -> DataFrame:
    all_algorithms = create_small_df(
        samples.sparkSession, [(name,) for name in ALGORITHMS], "algorithm string"
    )
    scores = purity(
        _unpivot_by_algorithm(samples).unionByName(
            all_algorithms, allowMissingColumns=True
        ),
        by=["algorithm"],
    )
    class_balance = (
        compute_class_balance(samples)
        .select(struct("samples", "largest_class"))
        .scalar()
    )
    return scores.withColumn("balance", class_balance).select(
        "algorithm",
        lit(fitted_features.patients).cast("bigint").alias("patients"),
        lit(fitted_features.width).alias("features"),
        "balance.*",
        nullifzero("majority_total").alias("majority_total"),
        F.round("purity", PURITY_DECIMALS).alias("purity"),
    )


def cluster_cohorts(
    events: DataFrame,
    output_dir: str,
    criteria: Criteria = DIABETES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster the patients in the unioned events with both algorithms, and cross-tabulate clusters and cohorts.

    Each patient's label and two cluster assignments are written to ``output_dir/assignments``. The
    result has one row per algorithm, cluster and label, including zero counts.
    """
    embedding = embed(build_labelled_patients(events, criteria), settings)
    predictions = ClusterModel.fit(embedding, settings).assign(embedding.points)
    assignments = write_table(
        predictions.select("patient_id", "label", "kmeans_cluster", "gmm_cluster"),
        output_dir,
        "assignments",
    )
    samples = _unpivot_by_algorithm(assignments)
    all_cells = create_small_df(
        assignments.sparkSession,
        product(ALGORITHMS, range(settings.clusters), COHORT_NAMES, [0]),
        "algorithm string, cluster_id int, label int, samples bigint",
    )
    return (
        count_contingency_cells(samples, by=["algorithm"])
        .union(all_cells)
        .groupBy("algorithm", "cluster_id", "label")
        .agg(F.sum("samples").alias("patients"))
        .withColumn(
            "label_patients",
            F.sum("patients").over(Window.partitionBy("algorithm", "label")),
        )
        .join(
            purity(samples, by=["algorithm"]).select("algorithm", "purity"), "algorithm"
        )
    )


def train_model(
    events: DataFrame, model_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the full model to the unioned events, save it to ``model_dir``, and return the embedded training points."""
    embedding = embed(Patients(build_features(events)), settings)
    ClusterModel.fit(embedding, settings).save(embedding.points.sparkSession, model_dir)
    return embedding.points


def score(events: DataFrame, model_dir: str) -> DataFrame:
    """Score every patient in the unioned events with the model saved in ``model_dir``."""
    model = ClusterModel.load(events.sparkSession, model_dir)
    return model.score(Patients(build_features(events)))


def _unpivot_by_algorithm(assignments: DataFrame) -> DataFrame:
    cluster_columns = [col(f"{name}_cluster").alias(name) for name in ALGORITHMS]
    return assignments.select("label", *cluster_columns).unpivot(
        "label", list(ALGORITHMS), "algorithm", "cluster_id"
    )
