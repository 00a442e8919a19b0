"""Queries for feature scaling, dimensionality reduction and patient clustering."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from cohortforge.errors import TooFewPatientsError
from cohortforge.ml import kmeans, pca, scaling
from cohortforge.ml.cohort_kmeans import refine_cohorts
from cohortforge.ml.correlation import compute_correlations
from cohortforge.ml.mixture import MIXTURE_SCHEMA, fit_mixture
from cohortforge.ml.model import embed
from cohortforge.ml.settings import DEFAULT_SETTINGS, require_min_patients
from cohortforge.operators.events import build_feed_events
from cohortforge.operators.profiles import (
    Patients,
    build_candidate_patients,
    build_labelled_patients,
)
from cohortforge.plans import experiment
from cohortforge.queries.features import (
    CANDIDATE_FEATURES_SQL,
    PATIENT_FEATURES_SQL,
    candidate_features,
    patient_features,
)
from cohortforge.queries.inputs import CUTOFF, load_all_events
from cohortforge.queries.outside_files import load_candidates
from cohortforge.sources.feeds import read_feeds
from cohortforge.sources.storage import materialize, make_scratch_folder
from cohortforge.sources.tables import create_small_df

SWEPT_CLUSTER_COUNTS = range(2, 11)

Query = Callable[..., DataFrame]


def _empty_if_too_few_patients(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame instead of raising `TooFewPatientsError`."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except TooFewPatientsError:
                return create_small_df(spark, [], schema)

        return wrapper

    return decorator


def _patients(spark: SparkSession, folder: str) -> Patients:
    return Patients(patient_features(spark, folder)).stored()


def _load_labelled_patients(spark: SparkSession, folder: str) -> Patients:
    return build_labelled_patients(load_all_events(spark, folder))


def feature_scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mean and standard deviation over all patients, treating missing values as 0."""
    return scaling.compute_feature_stats(
        materialize(patient_features(spark, folder))
    ).drop("patients")


# Densifies the ``sparse`` relation to one ``raw_value`` per patient and feature, filling missing values with 0.
DENSE_CELLS_SQL = """
SELECT patient_id, feature, value IS NOT NULL AS is_held, coalesce(value, 0) AS raw_value
FROM (SELECT patient_id, unnest((SELECT list(DISTINCT feature) FROM sparse)) AS feature
      FROM (SELECT DISTINCT patient_id FROM sparse))
LEFT JOIN sparse USING (patient_id, feature)
"""

SCALER_STATS_SQL = f"""
WITH sparse AS ({PATIENT_FEATURES_SQL})
SELECT feature, count(*) FILTER (is_held) AS patients_with, avg(raw_value) AS mean,
       if(min(raw_value) = max(raw_value), 0, stddev_samp(raw_value)) AS std,
       if(std = 0, 0, -mean / std) AS absent_score
FROM ({DENSE_CELLS_SQL}) GROUP BY feature
"""


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dense, centred and scaled patient matrix over the candidate features."""
    patients = Patients(candidate_features(spark, folder)).stored()
    return scaling.standardize(patients, scaling.fit_scaling(patients))


STANDARDIZED_SQL = f"""
WITH sparse AS ({CANDIDATE_FEATURES_SQL})
SELECT patient_id, feature, raw_value,
       if(min(raw_value) OVER same = max(raw_value) OVER same, 0,
          (raw_value - avg(raw_value) OVER same) / stddev_samp(raw_value) OVER same) AS scaled_value
FROM ({DENSE_CELLS_SQL}) WINDOW same AS (PARTITION BY feature)
"""


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise feature correlations, which form the matrix that PCA decomposes."""
    patients = _patients(spark, folder)
    return compute_correlations(patients, scaling.fit_scaling(patients))


CORRELATIONS_SQL = f"""
WITH held AS ({PATIENT_FEATURES_SQL}),
stats AS (SELECT *, (SELECT count(DISTINCT patient_id) FROM held) AS n FROM ({SCALER_STATS_SQL})),
together AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS patients, sum(a.value * b.value) AS product
    FROM held a JOIN held b USING (patient_id) WHERE a.feature < b.feature GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(patients, 0) AS patients_with_both,
       (coalesce(product, 0) - a.n * a.mean * b.mean) / nullif((a.n - 1) * a.std * b.std, 0) AS correlation
FROM stats a JOIN stats b ON a.feature < b.feature
LEFT JOIN together ON together.feature_a = a.feature AND together.feature_b = b.feature
"""


@_empty_if_too_few_patients(
    "component int, feature string, loading double, variance double, variance_share double"
)
def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten principal components of the standardised features and their explained variance."""
    return pca.fit_projection(_patients(spark, folder)).describe()


@_empty_if_too_few_patients(
    "component int, feature string, loading double, variance double"
)
def approx_wide_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the principal components without materializing a feature-by-feature matrix."""
    patients = _patients(spark, folder)
    return (
        pca.fit_krylov_projection(patients, scaling.fit_scaling(patients))
        .describe()
        .drop("variance_share")
    )


@_empty_if_too_few_patients("patient_id string, component int, score double")
def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each patient onto the top ten principal components."""
    patients = _patients(spark, folder)
    # posexplode_outer stops Spark from inferring a non-empty filter, which would evaluate the projection twice.
    scores = (
        pca.fit_projection(patients)
        .fitted_points(patients)
        .select("patient_id", posexplode_outer("point"))
    )
    return scores.select(
        "patient_id", (col("pos") + 1).alias("component"), col("col").alias("score")
    )


@_empty_if_too_few_patients(kmeans.CENTRES_SCHEMA)
def kmeans_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Return three k-means centres for the projected patients, with each cluster's size and cost."""
    points = embed(_patients(spark, folder)).points
    return kmeans.fit_centres(points).describe(points)


@_empty_if_too_few_patients(
    "patient_id string, label int, cluster_id int, distance double, next_distance double"
)
def kmeans_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's nearest k-means centre and diabetes label."""
    points = embed(_load_labelled_patients(spark, folder)).points
    return kmeans.fit_centres(points).assign(points).drop("point")


@_empty_if_too_few_patients(f"{MIXTURE_SCHEMA}, all_patients bigint")
def gmm_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weights, means and covariances of a three-component GMM fitted to the projected patients."""
    projection, points = embed(_patients(spark, folder))
    patient_count = lit(projection.features.patients).cast("bigint")
    return fit_mixture(points).describe(spark).withColumn("all_patients", patient_count)


@_empty_if_too_few_patients(
    "patient_id string, label int, cluster_id int, p0 double, p1 double, p2 double"
)
def gmm_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's GMM membership probabilities, most likely component and diabetes label."""
    points = embed(_load_labelled_patients(spark, folder)).points
    probability_columns = [
        col("membership.probabilities")[cluster].alias(f"p{cluster}")
        for cluster in range(DEFAULT_SETTINGS.clusters)
    ]
    assignments = points.withColumn("membership", fit_mixture(points).membership())
    return assignments.select(
        "patient_id", "label", "membership.cluster_id", *probability_columns
    )


@_empty_if_too_few_patients(
    "algorithm string, cluster_id int, label int, patients bigint, label_patients bigint, purity double"
)
def cluster_and_score(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare how cases, controls and others are distributed across the k-means and GMM clusters."""
    return experiment.cluster_cohorts(
        load_all_events(spark, folder), output or make_scratch_folder(spark, "clusters")
    )


@_empty_if_too_few_patients(
    "k int, patients bigint, total_cost double, largest_class bigint, clusters int, cost double, purity double"
)
def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute k-means cost and purity for k from 2 to 10, to evaluate the default of k = 3."""
    projection, points = embed(_load_labelled_patients(spark, folder))
    require_min_patients(projection.features.patients, max(SWEPT_CLUSTER_COUNTS))
    return kmeans.sweep_cluster_counts(points, SWEPT_CLUSTER_COUNTS)


@_empty_if_too_few_patients(
    "patient_id string, label int, cluster_id int, distance double"
)
def kmeans_from_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Run deterministic k-means initialized from the cohort means, to find patients closer to another cohort."""
    return refine_cohorts(
        build_candidate_patients(
            load_all_events(spark, folder), load_candidates(spark, folder)
        ).stored()
    )


@_empty_if_too_few_patients(
    "patient_id string, is_new boolean, known_features int, unknown_features int,"
    " scaled_length double, projected_length double, kmeans_cluster int, gmm_cluster int"
)
def score_with_saved_models(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train and save a model on the rows received before ``cutoff``, then score all patients with it."""
    feeds = read_feeds(spark, folder)
    model_folder = output or make_scratch_folder(spark, "model")
    training_feeds, _ = feeds.split_at(cutoff)
    training_patients = experiment.train_model(
        build_feed_events(training_feeds), model_folder
    ).select("patient_id", lit(True).alias("trained"))
    return (
        experiment.score(build_feed_events(feeds), model_folder)
        .join(training_patients, "patient_id", "left")
        .select(
            "patient_id",
            col("trained").isNull().alias("is_new"),
            "known_features",
            "unknown_features",
            "scaled_length",
            "projected_length",
            "kmeans_cluster",
            "gmm_cluster",
        )
    )
