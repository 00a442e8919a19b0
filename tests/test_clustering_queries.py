"""Tests for the model-fitting queries against dense NumPy references and the invariants of a correct fit."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from cohortforge.queries import clustering
from cohortforge.queries.deliveries import EARLY_FEEDS_SQL
from cohortforge.queries.features import CANDIDATE_FEATURES_SQL, PATIENT_FEATURES_SQL
from cohortforge.queries.phenotyping import LABELS_SQL
from cohortforge.session import run_concurrently
from tests.compare import run_sql
from tests.matrices import components, build_feature_matrix, standardize
from tests.odd_tables import utc, write_tables

FITTING_QUERIES = [
    clustering.pca_components,
    clustering.approx_wide_pca,
    clustering.pca_projection,
    clustering.kmeans_centres,
    clustering.kmeans_assignments,
    clustering.gmm_components,
    clustering.gmm_assignments,
    clustering.cluster_and_score,
    clustering.cluster_count_sweep,
    clustering.kmeans_from_cohorts,
    clustering.score_with_saved_models,
]


class GroundTruth(NamedTuple):
    folder: str
    scaled: pd.DataFrame
    labels: pd.Series


@pytest.fixture(scope="module", params=["usual", "odd"])
def truth(request) -> GroundTruth:
    folder = request.getfixturevalue(request.param)
    labels = (
        run_sql(LABELS_SQL, folder)
        .to_pandas()
        .set_index("patient_id")
        .label.sort_index()
    )
    return GroundTruth(
        folder, standardize(build_feature_matrix(PATIENT_FEATURES_SQL, folder)), labels
    )


@pytest.fixture(scope="module")
def results(spark, truth) -> dict[Callable, pd.DataFrame]:
    return {
        query: result.toPandas()
        for query, result in fit_all(spark, truth.folder).items()
    }


@pytest.fixture(scope="module")
def points(results) -> pd.DataFrame:
    return results[clustering.pca_projection].pivot(
        index="patient_id", columns="component", values="score"
    )


@pytest.fixture(scope="module")
def kmeans(results) -> pd.DataFrame:
    return index_by_patient(results[clustering.kmeans_assignments])


@pytest.fixture(scope="module")
def gmm(results) -> pd.DataFrame:
    return index_by_patient(results[clustering.gmm_assignments])


def fit_all(spark, folder: str) -> dict[Callable, DataFrame]:
    fit_jobs = (partial(query, spark, folder) for query in FITTING_QUERIES)
    return dict(zip(FITTING_QUERIES, run_concurrently(spark, *fit_jobs)))


def index_by_patient(result: pd.DataFrame) -> pd.DataFrame:
    return result.set_index("patient_id").sort_index()


def pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centres, axis=2)


def test_pca_components_are_leading_eigenvectors(results, truth):
    result = results[clustering.pca_components]
    loadings = result.pivot(index="feature", columns="component", values="loading")
    component_stats = result.groupby("component")[
        ["variance", "variance_share"]
    ].first()
    covariance = truth.scaled.cov()
    variances = components(truth.scaled)[0]
    assert_allclose(component_stats.variance, variances)
    assert_allclose(component_stats.variance_share, variances / np.trace(covariance))
    assert_allclose(loadings.T @ loadings, np.eye(10), atol=1e-9)
    assert_allclose(covariance @ loadings, loadings * variances, atol=1e-9)


def test_approximate_pca_explains_nearly_as_much_variance_as_exact_pca(results, truth):
    result = results[clustering.approx_wide_pca]
    loadings = result.pivot(index="feature", columns="component", values="loading")
    approx_variances = result.groupby("component").variance.first()
    exact_variances = components(truth.scaled)[0]
    assert_allclose(loadings.T @ loadings, np.eye(10), atol=1e-9)
    assert_allclose(approx_variances, (truth.scaled @ loadings).var())
    assert approx_variances.is_monotonic_decreasing
    assert (
        approx_variances.sum() >= 0.99 * exact_variances.sum()
        and approx_variances[1] >= 0.99 * exact_variances[0]
    )


def test_projection_matches_dense_reference_up_to_sign(truth, points):
    expected = truth.scaled.to_numpy() @ components(truth.scaled)[1]
    assert points.index.equals(truth.scaled.index)
    assert_allclose(points * np.sign((points * expected).sum()), expected, atol=1e-8)


def test_kmeans_assigns_each_patient_to_nearest_reported_centre(
    results, truth, points, kmeans
):
    result = results[clustering.kmeans_centres]
    centres = result.pivot(
        index="cluster_id", columns="component", values="coordinate"
    ).to_numpy()
    distances = pairwise_distances(points.to_numpy(), centres)
    assert kmeans.label.equals(truth.labels)
    assert kmeans.cluster_id.tolist() == distances.argmin(axis=1).tolist()
    assert_allclose(
        kmeans[["distance", "next_distance"]], np.sort(distances)[:, :2], atol=1e-8
    )

    clusters = result.groupby("cluster_id").first()
    assert clusters.patients.tolist() == kmeans.groupby("cluster_id").size().tolist()
    assert_allclose(
        clusters.cost, (kmeans.distance**2).groupby(kmeans.cluster_id).sum(), atol=1e-8
    )
    assert_allclose(clusters.total_cost, (points**2).to_numpy().sum())
    assert set(clusters.all_patients) == {len(points)}
    if clusters.iterations[0] < 20:
        assert_allclose(centres, points.groupby(kmeans.cluster_id).mean(), atol=0.01)


def test_gmm_preserves_moments_and_posteriors_match_fitted_parameters(
    results, truth, points, gmm
):
    result = results[clustering.gmm_components]
    sorted_params = result.sort_values(["cluster_id", "component", "other_component"])
    weights, means, covariances = (
        sorted_params[["weight", "mean", "covariance"]]
        .to_numpy()
        .T.reshape(3, 3, 10, 10)
    )
    weights, means = weights[:, 0, 0], means[:, :, 0]
    second_moments = covariances + means[:, :, None] * means[:, None, :]
    assert_allclose(weights.sum(), 1)
    assert_allclose(weights @ means, 0, atol=1e-8)
    assert_allclose(
        np.tensordot(weights, second_moments, 1), points.cov(ddof=0), atol=1e-8
    )
    assert set(result.all_patients) == {len(points)}

    offsets = points.to_numpy()[None] - means[:, None]
    squared_mahalanobis = np.einsum(
        "kpi,kij,kpj->pk", offsets, np.linalg.inv(covariances), offsets
    )
    log_probs = (
        np.log(weights) - (np.linalg.slogdet(covariances)[1] + squared_mahalanobis) / 2
    )
    posteriors = np.exp(
        log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
    )
    assert_allclose(gmm[["p0", "p1", "p2"]], posteriors, atol=1e-6)
    assert gmm.cluster_id.tolist() == posteriors.argmax(axis=1).tolist()
    assert gmm.label.equals(truth.labels)


def test_contingency_table_matches_cluster_assignments(results, truth, kmeans, gmm):
    result = results[clustering.cluster_and_score]
    assert len(result) == 18
    for cell in result.itertuples():
        assignments = {"kmeans": kmeans, "gmm": gmm}[cell.algorithm]
        majority_counts = pd.crosstab(assignments.cluster_id, assignments.label).max(
            axis=1
        )
        assert (
            cell.patients
            == (
                (assignments.cluster_id == cell.cluster_id)
                & (assignments.label == cell.label)
            ).sum()
        )
        assert cell.label_patients == (assignments.label == cell.label).sum()
        assert cell.purity == majority_counts.sum() / len(assignments)


def test_sweep_matches_single_fit_at_three_clusters(results, truth, points, kmeans):
    result = results[clustering.cluster_count_sweep].set_index("k").sort_index()
    assert result.index.tolist() == result.clusters.tolist() == list(range(2, 11))
    assert set(result.patients) == {len(points)}
    assert set(result.largest_class) == {truth.labels.value_counts().max()}
    assert_allclose(result.total_cost, (points**2).to_numpy().sum())
    assert (result.cost < result.total_cost).all()
    assert result.purity.between(result.largest_class / result.patients, 1).all()
    assert_allclose(result.cost[3], (kmeans.distance**2).sum())
    assert result.purity[3] == pd.crosstab(kmeans.cluster_id, kmeans.label).max(
        axis=1
    ).sum() / len(kmeans)


def test_kmeans_from_cohort_means_matches_lloyds_algorithm(results, truth):
    scaled = standardize(build_feature_matrix(CANDIDATE_FEATURES_SQL, truth.folder))
    centres = scaled.groupby(truth.labels).mean()
    for _ in range(20):
        assignments = centres.index[
            pairwise_distances(scaled.to_numpy(), centres.to_numpy()).argmin(axis=1)
        ]
        centres.update(scaled.groupby(assignments).mean())
    distances = pairwise_distances(scaled.to_numpy(), centres.to_numpy())

    result = index_by_patient(results[clustering.kmeans_from_cohorts])
    assert result.label.equals(truth.labels[scaled.index])
    assert (
        result.cluster_id.tolist() == centres.index[distances.argmin(axis=1)].tolist()
    )
    assert_allclose(result.distance, distances.min(axis=1), rtol=0, atol=1e-10)


def test_saved_model_scores_new_patients_using_training_statistics(results, truth):
    training = build_feature_matrix(
        f"{EARLY_FEEDS_SQL} SELECT * FROM ({PATIENT_FEATURES_SQL})", truth.folder
    )
    current = build_feature_matrix(PATIENT_FEATURES_SQL, truth.folder)
    scaled = standardize(current, fitted_on=training)
    is_known_feature = current.columns.isin(training.columns)

    result = index_by_patient(results[clustering.score_with_saved_models])
    assert result.index.equals(current.index)
    assert result.is_new.tolist() == (~current.index.isin(training.index)).tolist()
    assert (
        result.known_features.tolist()
        == current.loc[:, is_known_feature].count(axis=1).tolist()
    )
    assert (
        result.unknown_features.tolist()
        == current.loc[:, ~is_known_feature].count(axis=1).tolist()
    )
    assert_allclose(result.scaled_length, np.linalg.norm(scaled, axis=1))
    assert_allclose(
        result.projected_length,
        np.linalg.norm(scaled @ components(standardize(training))[1], axis=1),
    )
    assert {*result.kmeans_cluster, *result.gmm_cluster} <= {0, 1, 2}


def test_empty_input_returns_no_rows_and_identical_patients_return_finite_values(
    spark, empty, tmp_path
):
    orders = [(f"p{i}", None, "Lantus", utc(2012, 1, 1)) for i in range(10)]
    identical_folder = write_tables(
        tmp_path,
        {"medication_orders": orders, "candidate_lines": [("medication", "lantus")]},
    )
    empty_results = fit_all(spark, empty)
    identical_results = fit_all(spark, identical_folder)
    for query in FITTING_QUERIES:
        assert empty_results[query].isEmpty(), query
        assert empty_results[query].dtypes == identical_results[query].dtypes, query
        numeric_values = (
            identical_results[query]
            .drop("next_distance", "variance_share")
            .toPandas()
            .select_dtypes("number")
        )
        assert len(numeric_values) and np.isfinite(numeric_values).all(axis=None), query
