"""Tests for block-wise fitting of the Gaussian mixture model."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector

from cohortforge.ml.mixture import fit_mixture
from cohortforge.ml.settings import Settings
from cohortforge.sources.tables import create_small_df


@pytest.mark.parametrize("iterations", [2, 100])
def test_blockwise_fit_matches_spark_ml_without_calling_it(
    spark, monkeypatch, iterations
):
    matrix = (
        np.random.default_rng(4).normal(size=(3_000, 4))
        + 6 * np.eye(4)[np.arange(3_000) % 3]
    )
    matrix[0] = 40.0
    points_df = create_small_df(
        spark, zip(matrix.tolist()), "point array<double>"
    ).coalesce(1)
    settings = Settings(mixture_iterations=iterations)
    estimator = GaussianMixture(
        k=3, maxIter=iterations, tol=settings.mixture_tolerance, seed=settings.seed
    )
    expected = estimator.fit(
        points_df.select(array_to_vector("point").alias("features"))
    )

    monkeypatch.setattr(GaussianMixture, "fit", None)
    mixture = fit_mixture(points_df, settings)
    assert_allclose(mixture.weights, expected.weights, atol=1e-8)
    assert_allclose(
        mixture.means,
        [gaussian.mean.toArray() for gaussian in expected.gaussians],
        atol=1e-8,
    )
    assert_allclose(
        mixture.covariances,
        [gaussian.cov.toArray() for gaussian in expected.gaussians],
        atol=1e-8,
    )
