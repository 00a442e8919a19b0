"""Full-covariance Gaussian mixture model (GMM) for projected points."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cohortforge.ml.kernels import (
    expected_moments,
    compute_posteriors,
    to_arrays,
    to_matrix,
    to_structs,
    compute_whitening,
)
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings, require_min_patients
from cohortforge.sources.tables import create_small_df

MIXTURE_SCHEMA = "cluster_id int, component int, other_component int, weight double, mean double, covariance double"
ZERO_SCORE_THRESHOLD = 1e-10
# Number of sampled points used to initialise each Gaussian's mean and variances.
INIT_POINTS_PER_CLUSTER = 5
# Sized so that the computation on one block fits in the CPU cache.
POINTS_PER_BLOCK = 2_500


@dataclass(frozen=True, eq=False)
class Mixture:
    """GMM parameters: ``weights``, ``means`` and ``covariances``, each indexed by cluster on the first axis."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def membership(self, point: Column | str = "point") -> Column:
        """Return a struct of the posterior ``probabilities`` and the most probable ``cluster_id``.

        Spark ML returns uniform probabilities for points far from every Gaussian, whereas these
        posteriors stay exact for outliers. Ties resolve to the lowest cluster ID.
        """
        weights = self.weights
        means = self.means
        covariances = self.covariances

        @arrow_udf("cluster_id int, probabilities array<double>")
        def mixture_membership(points: pa.Array) -> pa.Array:
            posteriors = compute_posteriors(
                to_matrix(points, means.shape[1]), weights, means, covariances
            )
            return to_structs(
                cluster_id=posteriors.argmax(axis=1).astype(np.int32),
                probabilities=to_arrays(posteriors),
            )

        return mixture_membership(point)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as one row per cluster and covariance matrix entry."""
        rows = [
            (
                cluster,
                row + 1,
                column + 1,
                self.weights[cluster],
                self.means[cluster, row],
                covariance,
            )
            for (cluster, row, column), covariance in np.ndenumerate(self.covariances)
        ]
        return create_small_df(spark, rows, MIXTURE_SCHEMA)


def fit_mixture(points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Mixture:
    """Fit a GMM to the ``point`` column by expectation-maximisation.

    Initialisation, updates and the convergence criterion match Spark ML's GMM, which processes one point
    at a time and decomposes the covariances in every task. Here they are decomposed once per iteration,
    and each task accumulates moments over blocks of points and returns only the sums.
    """
    mixture = _initialize_mixture(points, settings)
    prev_log_likelihood = -np.inf
    num_clusters, num_dims = mixture.means.shape
    blocks = _build_point_blocks(points, num_dims).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(settings.mixture_iterations):
            whitening_params = compute_whitening(
                mixture.weights, mixture.means, mixture.covariances
            )
            sums = blocks.map(partial(expected_moments, *whitening_params)).reduce(
                np.add
            )
            mixture = _mixture_from_moments(
                sums[1:].reshape(num_clusters, num_dims + 1, num_dims + 1)
            )
            if abs(sums[0] - prev_log_likelihood) <= settings.mixture_tolerance:
                break
            prev_log_likelihood = sums[0]
    finally:
        blocks.unpersist()
    return mixture


def _initialize_mixture(points: DataFrame, settings: Settings) -> Mixture:
    # Sample in the JVM to match Spark ML's sample for this seed and transfer only the sampled rows to Python.
    samples = (
        points.select("point")
        ._jdf.javaRDD()
        .takeSample(True, settings.clusters * INIT_POINTS_PER_CLUSTER, settings.seed)
    )
    require_min_patients(len(samples), 1)
    groups = np.array([list(row.getList(0)) for row in samples]).reshape(
        settings.clusters, INIT_POINTS_PER_CLUSTER, -1
    )
    groups[np.abs(groups) < ZERO_SCORE_THRESHOLD] = 0.0
    covariances = np.array([np.diag(variances) for variances in groups.var(axis=1)])
    return Mixture(
        np.full(settings.clusters, 1 / settings.clusters),
        groups.mean(axis=1),
        covariances,
    )


def _build_point_blocks(points: DataFrame, num_dims: int) -> RDD:
    """Pack the points into an RDD of small matrices whose columns are ``(1, point)``.

    With few distinct patients, the trailing components contain only rounding noise, which is set to 0.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = np.vstack(
                [np.ones(len(batch)), to_matrix(batch["point"], num_dims).T]
            )
            augmented[np.abs(augmented) < ZERO_SCORE_THRESHOLD] = 0.0
            for start in range(0, len(batch), POINTS_PER_BLOCK):
                yield pa.record_batch(
                    {
                        "block": [
                            augmented[:, start : start + POINTS_PER_BLOCK].tobytes()
                        ]
                    }
                )

    serialized = points.select("point").mapInArrow(serialize_blocks, "block binary")
    return serialized.rdd.map(
        lambda row: np.frombuffer(row.block).reshape(num_dims + 1, -1)
    )


def _mixture_from_moments(moments: np.ndarray) -> Mixture:
    sizes = moments[:, 0, 0]
    normalized = (moments + moments.transpose(0, 2, 1)) / (2 * sizes[:, None, None])
    means = normalized[:, 0, 1:]
    return Mixture(
        sizes / sizes.sum(),
        means,
        normalized[:, 1:, 1:] - means[:, :, None] * means[:, None, :],
    )
