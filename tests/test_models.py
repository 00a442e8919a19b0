"""Tests for scaling, PCA and clustering models on synthetic matrices, including degenerate inputs."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cohortforge.errors import MissingInputError, TooFewPatientsError
from cohortforge.ml import pca, scaling
from cohortforge.ml.cohort_kmeans import refine_cohorts
from cohortforge.ml.correlation import compute_correlations
from cohortforge.ml.kmeans import Centres
from cohortforge.ml.mixture import Mixture, fit_mixture
from cohortforge.ml.model import ClusterModel, embed
from cohortforge.ml.settings import Settings
from cohortforge.operators.events import LAB, events_from_records, union_events
from cohortforge.operators.features import build_features
from cohortforge.operators.profiles import Patients
from cohortforge.plans.experiment import purity_report
from cohortforge.sources.tables import create_small_df
from tests.compare import assert_same_rows, to_row_counts
from tests.matrices import components, create_patients, standardize

DEGENERATE_MATRICES = {
    "three patients": np.array([[1.0, 0, 2, 5], [0, 1, 2, 1], [3, 3, 2, 0]]),
    "more features than patients": np.random.default_rng(0)
    .poisson(1.0, (5, 30))
    .astype(float),
    "two distinct patients": np.array([[1.0, 2], [2, 1]] * 4),
    "two distinct patients with many features": np.random.default_rng(6).poisson(
        3.0, (2, 25)
    )[[0, 1, 1, 0, 1]]
    + 1.0,
    "one feature": np.arange(1.0, 21)[:, None],
    "a third are copies": np.vstack(
        [np.ones((30, 12)), np.random.default_rng(1).poisson(2.0, (60, 12))]
    ),
    "one far outlier": np.vstack(
        [np.full((1, 40), 1e6), np.random.default_rng(2).poisson(1.0, (200, 40))]
    ),
}


def make_sparse_counts(
    num_patients: int, num_features: int, density: float
) -> np.ndarray:
    """Generate Poisson counts for 12 patient groups, each with a higher rate on its own subset of features."""
    rng = np.random.default_rng(7)
    is_group_feature = (
        np.arange(num_patients)[:, None] % 12 == np.arange(num_features) % 12
    )
    return rng.poisson(density * (1 + 8 * is_group_feature)).astype(float)


def get_loadings(projection: pca.Projection) -> np.ndarray:
    return (
        projection.describe()
        .toPandas()
        .pivot(index="feature", columns="component", values="loading")
        .to_numpy()
    )


def make_separable_patients(spark):
    labels = np.arange(150) % 3 + 1
    matrix = 50.0 * (np.arange(6) % 3 + 1 == labels[:, None]) + np.random.default_rng(
        3
    ).normal(10, 1, (150, 6))
    return create_patients(spark, matrix, labels)


@pytest.fixture(params=["copied to tasks", "joined as a table"])
def either_plan(request, monkeypatch) -> None:
    if request.param == "joined as a table":
        monkeypatch.setattr(scaling, "MAX_COPY_BYTES", 0)


def test_scaling_is_numerically_stable_with_large_mean_and_small_variance(
    spark, either_plan
):
    rng = np.random.default_rng(4)
    matrix = np.column_stack(
        [1e9 + rng.integers(0, 3, 40), rng.poisson(1.0, 40), np.full(40, 0.1)]
    )
    patients = create_patients(spark, matrix)
    projection = pca.fit_projection(patients)
    expected = standardize(pd.DataFrame(matrix))
    stddevs = projection.features.table.orderBy("feature").toPandas()["std"]
    assert_allclose(stddevs, [*matrix[:, :2].std(axis=0, ddof=1), 0], rtol=1e-6)
    assert_allclose(projection.variances, components(expected)[0], atol=1e-6)
    norms = projection.apply(patients).orderBy("patient_id").toPandas().scaled_length
    assert_allclose(norms, np.linalg.norm(expected, axis=1), atol=1e-6)


@pytest.mark.parametrize("size", [1e200, 1e-200])
def test_scaling_handles_values_whose_squares_overflow_or_underflow(spark, size):
    base_matrix = np.array([[4.0, 1], [0, 2], [1, 5]])
    patients = create_patients(spark, base_matrix * [size, 1])
    projection = pca.fit_projection(patients)
    assert_allclose(
        projection.features.scaler.std, base_matrix.std(axis=0, ddof=1) * [size, 1]
    )
    points = np.stack(
        projection.fitted_points(patients).orderBy("patient_id").toPandas().point
    )
    assert_allclose(
        np.linalg.norm(points, axis=1),
        np.linalg.norm(standardize(pd.DataFrame(base_matrix)), axis=1),
    )


def test_identical_lab_results_have_zero_variance_regardless_of_repeat_count(spark):
    lab_results = [
        (patient_id, None, "tsh", 0.1)
        for patient_id in ["a", "b", *"c" * 3, *"d" * 1000]
    ]
    lab_results.append(("a", None, "urea", 1.0))
    patients = Patients(
        build_features(union_events(labs=events_from_records(spark, LAB, lab_results)))
    ).stored()
    fitted = scaling.fit_scaling(patients)
    assert scaling.compute_feature_stats(patients.features).where(
        "feature = 'tsh'"
    ).first()[-2:] == (0.0, 0.0)
    assert {
        row.scaled_value
        for row in scaling.standardize(patients, fitted)
        .where("feature = 'tsh'")
        .collect()
    } == {0}
    assert compute_correlations(patients, fitted).first().correlation is None


@pytest.mark.parametrize("features_per_block", [2, 1000])
def test_correlations_and_dense_matrix_are_independent_of_block_size(
    spark, monkeypatch, features_per_block
):
    monkeypatch.setattr(scaling, "FEATURES_PER_BLOCK", features_per_block)
    matrix = np.column_stack([make_sparse_counts(80, 8, 0.5), 1e6 + np.arange(80)])
    patients = create_patients(spark, matrix)
    fitted = scaling.fit_scaling(patients)
    actual = (
        compute_correlations(patients, fitted)
        .orderBy("feature_a", "feature_b")
        .toPandas()
    )
    pairs = np.triu_indices(9, 1)
    has_feature = (matrix > 0).astype(int)
    assert_allclose(actual.correlation, np.corrcoef(matrix.T)[pairs], atol=1e-12)
    assert (
        actual.patients_with_both.tolist()
        == (has_feature.T @ has_feature)[pairs].tolist()
    )
    dense = (
        scaling.standardize(patients, fitted)
        .orderBy("patient_id", "feature")
        .toPandas()
    )
    assert_allclose(
        dense.scaled_value,
        standardize(pd.DataFrame(matrix)).to_numpy().ravel(),
        atol=1e-9,
    )


def test_pca_is_exact_when_vocabulary_exceeds_dense_feature_limit(spark):
    matrix = make_sparse_counts(240, pca.MAX_DENSE_FEATURES + 200, 0.02)
    projection = pca.fit_projection(create_patients(spark, matrix))
    variances, loadings = components(
        standardize(pd.DataFrame(matrix[:, matrix.any(axis=0)]))
    )
    assert projection.features.width > pca.MAX_DENSE_FEATURES
    assert_allclose(projection.variances, variances)
    assert_allclose(
        np.abs(loadings.T @ get_loadings(projection)), np.eye(10), atol=1e-6
    )


def test_pca_returns_eigenvectors_when_eigenvalues_are_nearly_equal(spark, monkeypatch):
    monkeypatch.setattr(pca, "MAX_DENSE_FEATURES", 0)
    rng = np.random.default_rng(8)
    noise = rng.standard_normal((200, 60))
    matrix = np.linalg.qr(noise - noise.mean(axis=0))[0] + 1e-6 * rng.standard_normal(
        (200, 60)
    )
    projection = pca.fit_projection(
        create_patients(spark, matrix), Settings(components=3)
    )
    loadings = get_loadings(projection)
    assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    assert_allclose(
        np.corrcoef(matrix.T) @ loadings, loadings * projection.variances, atol=1e-6
    )


def test_krylov_pca_approximates_exact_variances_on_pure_noise(spark):
    matrix = np.random.default_rng(5).poisson(0.1, (1500, 400)).astype(float)
    patients = create_patients(spark, matrix)
    approx = pca.fit_krylov_projection(
        patients, scaling.fit_scaling(patients)
    ).variances
    exact = components(standardize(pd.DataFrame(matrix)))[0]
    assert approx.sum() >= 0.98 * exact.sum() and approx[0] >= 0.98 * exact[0]


@pytest.mark.parametrize(
    "matrix",
    [
        np.column_stack([make_sparse_counts(300, 240, 0.1), np.ones(300)]),
        np.vstack([np.full((1, 120), 1e6), make_sparse_counts(100, 120, 0.2)]),
        DEGENERATE_MATRICES["more features than patients"],
    ],
    ids=[
        "groups and a constant",
        "one far outlier",
        "too few patients for ten components",
    ],
)
def test_join_based_pca_matches_in_memory_pca(spark, matrix):
    patients = create_patients(spark, matrix)
    fitted = scaling.fit_scaling(patients)
    in_memory, join_based = (
        pca.fit_krylov_projection(patients, variant)
        for variant in (fitted, replace(fitted, copy=None))
    )
    scaled = standardize(pd.DataFrame(matrix[:, matrix.any(axis=0)]))
    loadings = get_loadings(join_based)
    approx = join_based.variances
    exact = components(scaled)[0]
    assert_allclose(loadings.T @ loadings, np.eye(10), atol=1e-9)
    assert_allclose(approx, (scaled @ loadings).var(), atol=1e-9)
    assert approx.sum() >= 0.98 * exact.sum() and approx[0] >= 0.98 * exact[0]
    assert_allclose(
        loadings[:, approx > 1e-3], get_loadings(in_memory)[:, approx > 1e-3], atol=1e-6
    )


def test_model_with_250k_features_fits_saves_loads_and_scores(spark, tmp_path):
    num_features = 250_001
    rng = np.random.default_rng(9)
    matrix = np.zeros((5, num_features))
    matrix[
        rng.choice(5, num_features, p=[0.5, 0.25, 0.15, 0.06, 0.04]),
        np.arange(num_features),
    ] = rng.integers(1, 4, num_features)
    patients = create_patients(spark, matrix)
    settings = Settings(components=2)
    ClusterModel.fit(embed(patients, settings), settings).save(spark, str(tmp_path))
    model = ClusterModel.load(spark, str(tmp_path))
    scores = model.score(patients).orderBy("patient_id").toPandas()
    scaled = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0, ddof=1)
    assert (model.projection.features.width, model.projection.features.copy) == (
        num_features,
        None,
    )
    assert scores.known_features.tolist() == np.count_nonzero(matrix, axis=1).tolist()
    assert_allclose(
        np.abs(np.stack(scores.point)),
        np.abs(scaled @ components(pd.DataFrame(scaled), 2)[1]),
        atol=1e-6,
    )


@pytest.mark.parametrize("case", DEGENERATE_MATRICES)
def test_degenerate_input_produces_valid_model(spark, case):
    embedding = embed(create_patients(spark, DEGENERATE_MATRICES[case]))
    model = ClusterModel.fit(embedding)
    mixture = model.mixture
    assignments = (
        model.assign(embedding.points)
        .withColumn("shares", mixture.membership()["probabilities"])
        .toPandas()
    )
    points = np.stack(assignments.point)
    probabilities = np.stack(assignments.shares)
    second_moments = (
        mixture.covariances + mixture.means[:, :, None] * mixture.means[:, None, :]
    )
    assert_allclose(probabilities.sum(axis=1), 1)
    assert_allclose(mixture.weights.sum(), 1)
    assert_allclose(
        np.tensordot(mixture.weights, second_moments, 1),
        points.T @ points / len(points),
        atol=1e-8,
    )
    assert np.linalg.eigvalsh(mixture.covariances).min() > -1e-9
    assert (assignments.distance**2).sum() < (points**2).sum()


def test_mixture_treats_rounding_error_as_zero(spark):
    points = [([3.0, 2e-16, -1e-33],), ([-3.0, -4e-17, 5e-32],), ([0.5, 1e-16, 0.0],)]
    mixture = fit_mixture(create_small_df(spark, points, "point array<double>"))
    assert mixture.means[:, 0].any()
    assert not mixture.means[:, 1:].any() and not mixture.covariances[:, 1:].any()


def test_two_patients_are_too_few_to_cluster(spark):
    patients = create_patients(spark, np.eye(2), labels=np.array([1, 3]))
    with pytest.raises(TooFewPatientsError):
        embed(patients)
    assert set(to_row_counts(purity_report(patients))) == {
        (name, 2, 2, 2, 1, None, None) for name in ("kmeans", "gmm")
    }


def test_kmeans_and_gmm_recover_well_separated_clusters(spark):
    labels = np.arange(300) % 3 + 1
    matrix = 50.0 * (np.arange(3) + 1 == labels[:, None]) + np.random.default_rng(
        3
    ).normal(10, 3, (300, 3))
    report = purity_report(
        create_patients(spark, matrix, labels), settings=Settings(components=2)
    )
    assert dict(report.select("algorithm", "purity").collect()) == {
        "kmeans": 1.0,
        "gmm": 1.0,
    }


def test_fit_is_independent_of_input_partitioning(spark):
    patients = create_patients(spark, make_sparse_counts(200, 30, 0.3))
    model_a, model_b = (
        ClusterModel.fit(embed(Patients(patients.features.repartition(n))))
        for n in (1, 5)
    )
    assert_allclose(model_a.centres.coordinates, model_b.centres.coordinates, atol=1e-8)
    assert_allclose(model_a.mixture.means, model_b.mixture.means, atol=1e-6)


def test_load_returns_latest_saved_model_with_identical_scores(spark, tmp_path):
    patients = make_separable_patients(spark)
    model_dir = str(tmp_path)
    with pytest.raises(MissingInputError):
        ClusterModel.load(spark, model_dir)
    model = ClusterModel.fit(embed(patients))
    ClusterModel(model.projection, model.centres).save(spark, model_dir)
    assert ClusterModel.load(spark, model_dir).mixture is None
    model.save(spark, model_dir)
    assert_same_rows(
        *(
            m.score(patients).drop("point")
            for m in (ClusterModel.load(spark, model_dir), model)
        )
    )


def test_centre_ties_are_broken_by_lowest_cluster_id(spark):
    points = create_small_df(spark, [([0.0, 0.0],)], "point array<double>")
    tied_centres = Centres(np.array([[9.0, 9], [3, 4], [-4, 3]]))
    single_centre = Centres(np.array([[3.0, 4]]))
    assert tied_centres.assign(points).first()[1:] == (1, 5.0, 5.0)
    assert single_centre.assign(points).first()[1:] == (0, 5.0, None)


def test_outlier_is_assigned_to_highest_variance_gaussian_with_nonzero_weight(spark):
    mixture = Mixture(
        np.array([0.5, 0.5, 0.0]),
        np.zeros((3, 1)),
        np.array([[[1.0]], [[4.0]], [[9.0]]]),
    )
    points = create_small_df(spark, [([1e6],)], "point array<double>")
    assert tuple(points.select(mixture.membership()).first()[0]) == (1, [0.0, 1.0, 0.0])


def test_empty_cohort_cluster_keeps_its_centre_and_stays_empty(spark, either_plan):
    values = np.array([[1.0], [1], [2], [10], [11], [11]])
    labels = np.array([1, 1, 2, 2, 3, 3])
    result = (
        refine_cohorts(create_patients(spark, values, labels))
        .orderBy("patient_id")
        .toPandas()
    )
    assert result.cluster_id.tolist() == [1, 1, 1, 3, 3, 3]
    assert_allclose(
        result.distance, np.array([1, 1, 2, 2, 1, 1]) / 3 / values.std(ddof=1)
    )


def test_fit_task_count_respects_settings_and_caps_points_per_task():
    assert [
        Settings().tasks_for(num_patients) for num_patients in (3, 20_000, 10**9)
    ] == [1, 5, 10_000]
    assert [
        Settings(fit_tasks=64).tasks_for(num_patients)
        for num_patients in (20_000, 10**9)
    ] == [64, 10_000]
