"""Principal component analysis (PCA) and projection of standardised patient features.

Spark ML's scaler and PCA would densify every patient vector and always build the full covariance
matrix. Here the data stays sparse, and the covariance matrix is built only for small vocabularies.
Larger ones use an iterative solver that multiplies the data by a few direction vectors per pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from cohortforge.errors import FitError
from cohortforge.ml.directions import random_directions, normalize_signs
from cohortforge.ml.kernels import BLOCK_CELLS, ScaledBatch, to_arrays, to_matrix
from cohortforge.ml.products import sum_by_patient
from cohortforge.ml.scaling import FittedFeatures, fit_scaling, standard_score
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings, require_min_patients
from cohortforge.ml.sums import sum_matrix
from cohortforge.operators.joins import look_up
from cohortforge.operators.profiles import Patients

MAX_DENSE_FEATURES = math.isqrt(BLOCK_CELLS)

# Convergence tolerances for an eigenvector's residual norm, relative to its variance.
EXACT, ROUGH = 1e-9, 0.02
# Nearly equal eigenvalues converge slowly. After this many passes, accept this absolute residual norm.
PATIENT_PASSES, SUFFICIENT = 60, 5e-7
MAX_PASSES = 1_000
# Block size as a multiple of the requested components, and the number of passes whose directions are retained.
OVERSAMPLING = 2
PASSES_BEFORE_RESTART = 6
# Directions whose linearly independent part has a squared norm below this add only rounding noise.
LINEAR_DEPENDENCE_TOLERANCE = 1e-10
# Subtracting a larger z-score from a point would lose the other features to catastrophic cancellation.
MAX_REMOVED_SCORE = 1e4


@dataclass(frozen=True, eq=False)
class Projection:
    """A PCA model: fitted ``features`` with their ``loadings``, and component ``variances`` in descending order."""

    features: FittedFeatures
    variances: np.ndarray

    def apply(self, patients: Patients) -> DataFrame:
        """Return the roster with ``point``, ``scaled_length``, ``known_features`` and ``unknown_features``.

        Features outside the fitted vocabulary are ignored, however many a patient has.
        """
        num_components = len(self.variances)

        def build_terms(score: Column) -> list[Column]:
            return [
                *(score * col("loadings")[i] for i in range(num_components)),
                score * score,
            ]

        feature_table = self.features.table.select("feature", "mean", "std", "loadings")
        if self.features.copy is not None:
            # Repartition first: a patient's rows span many partitions, and partial sums are far wider than the rows.
            patients = Patients(patients.rows.repartition("patient_id"), patients.facts)
            feature_table = broadcast(feature_table)
        sums = sum_by_patient(patients, feature_table, build_terms)
        norm = sqrt(greatest(col("sums")[num_components], lit(0.0)))
        return sums.withColumns(
            {"point": F.slice("sums", 1, num_components), "scaled_length": norm}
        ).drop("sums")

    def move(self, old_points: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the updated ``point`` of each patient with changed features, plus their ``old_points`` columns.

        ``changes`` is in long format with ``value`` and ``old_value``. Projection is linear, so ``old_point``
        already accounts for the unchanged features; a patient without one is treated as new. The point is null
        where the update would lose precision, and must then be recomputed from all features with `apply`.
        """

        def aggregate_projection(score: Column) -> Column:
            terms = (score * col("loadings")[i] for i in range(len(self.variances)))
            return array(*(zeroifnull(F.sum(term)) for term in terms))

        feature_table = self.features.table.select("feature", "mean", "std", "loadings")
        joined = look_up(
            changes,
            feature_table if self.features.copy is None else broadcast(feature_table),
            "feature",
            "left",
        )
        old_score, new_score = (
            standard_score(zeroifnull(column)) for column in ("old_value", "value")
        )
        deltas = joined.groupBy("patient_id").agg(
            when(
                F.max(F.abs(old_score)) <= MAX_REMOVED_SCORE,
                aggregate_projection(new_score - old_score),
            ).alias("shift")
        )
        baseline_point = feature_table.agg(
            aggregate_projection(standard_score(lit(0.0)))
        ).scalar()
        updates = deltas.join(old_points, "patient_id", "left").withColumn(
            "start", coalesce("old_point", baseline_point)
        )
        return updates.withColumn(
            "point", zip_with("start", "shift", lambda x, dx: x + dx)
        ).drop("start", "shift")

    def fitted_points(self, patients: Patients) -> DataFrame:
        """Return the roster with each training patient's ``point``, reusing any profiles built during the fit."""
        if self.features.copy is None:
            return self.apply(patients).select("patient_id", *patients.facts, "point")
        scaler = self.features.scaler
        loadings = to_matrix(
            self.features.copy["loadings"].combine_chunks(), len(self.variances)
        )

        @arrow_udf("array<double>")
        def project(entries: pa.Array) -> pa.Array:
            return to_arrays(ScaledBatch(entries, scaler).times(loadings))

        return patients.profiles.withColumn("point", project("entries")).drop("entries")

    def describe(self) -> DataFrame:
        """Return the ``loading`` per component and feature, with the explained ``variance`` and ``variance_share``."""
        variance = get(lit(self.variances.tolist()), "pos")
        # Each non-constant feature has a standardised variance of 1, so their count is the total variance.
        return self.features.table.select("feature", posexplode("loadings")).select(
            (col("pos") + 1).alias("component"),
            "feature",
            col("col").alias("loading"),
            variance.alias("variance"),
            try_divide(variance, lit(self.features.varying)).alias("variance_share"),
        )


def fit_projection(
    patients: Patients, settings: Settings = DEFAULT_SETTINGS
) -> Projection:
    """Fit the scaling and the exact leading principal components on materialised patients."""
    fitted = fit_scaling(patients, with_profiles=True)
    require_min_patients(fitted.patients, 2)
    if fitted.copy is None or fitted.width > MAX_DENSE_FEATURES:
        return fit_krylov_projection(patients, fitted, settings, EXACT)
    scaler = fitted.scaler
    num_components = settings.components

    def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            block.T @ block
            for block in ScaledBatch(batch["entries"], scaler).dense_blocks()
        )

    scatter_matrix = sum_matrix(
        patients.profiles.select("entries"),
        compute_scatter,
        (fitted.width, fitted.width),
    )
    variances, eigenvectors = compute_eigenpairs(scatter_matrix / (fitted.patients - 1))
    return Projection(
        fitted.with_matrix(
            "loadings", normalize_signs(eigenvectors[:, :num_components])
        ),
        variances[:num_components],
    )


def fit_krylov_projection(
    patients: Patients,
    fitted: FittedFeatures,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance: float = ROUGH,
) -> Projection:
    """Fit the leading components to a tolerance, for any number of features, without a covariance matrix.

    Uses block Krylov iteration (Musco and Musco, 2015) with restarts. Each pass multiplies the covariance
    by a block of directions, and the residuals of the current Ritz vectors form the next block. At any
    tolerance, the components are orthonormal and the variances along them are exact.
    """
    require_min_patients(fitted.patients, 2)
    num_components = settings.components
    block_size = min(fitted.width, OVERSAMPLING * num_components)
    # With random initialisation, residuals can be small before the leading directions have been found.
    min_passes = math.ceil(math.log(fitted.width)) + 1
    num_retained, variances = 0, np.zeros(block_size)
    with random_directions(patients, fitted, block_size, settings.seed) as basis:
        for num_passes in range(1, MAX_PASSES + 1):
            # Column order: retained directions, their images under the covariance, search directions, their images.
            gram = basis.append_images(block_size)
            search_idx = 2 * num_retained + np.arange(block_size)
            residual_norms = np.sqrt(gram[search_idx, search_idx])
            relative_residuals = residual_norms / np.maximum(
                variances[:block_size], 1.0
            )
            meets_tolerance = relative_residuals[:num_components].max() <= tolerance
            meets_fallback = (
                num_passes >= PATIENT_PASSES
                and residual_norms[:num_components].max() <= SUFFICIENT
            )
            converged = (
                num_retained > 0
                and num_passes >= min_passes
                and (meets_tolerance or meets_fallback)
            )
            search_idx = search_idx[
                (relative_residuals > EXACT / 100) & (not converged)
            ]

            direction_idx, image_idx = (
                np.r_[:num_retained, search_idx],
                np.r_[num_retained : 2 * num_retained, search_idx + block_size],
            )
            variances, coefficients = _compute_ritz_pairs(
                gram[direction_idx][:, direction_idx], gram[direction_idx][:, image_idx]
            )
            identity = np.eye(len(gram))
            ritz_vectors, ritz_images = (
                identity[:, direction_idx] @ coefficients,
                identity[:, image_idx] @ coefficients,
            )
            if not len(search_idx):
                return Projection(
                    basis.as_loadings(ritz_vectors[:, :num_components]),
                    variances[:num_components],
                )
            num_retained, block_size = min(
                len(variances), PASSES_BEFORE_RESTART * block_size
            ), min(len(variances), block_size)
            next_directions = (ritz_images - ritz_vectors * variances)[:, :block_size]
            basis.combine(
                np.hstack(
                    [
                        ritz_vectors[:, :num_retained],
                        ritz_images[:, :num_retained],
                        next_directions,
                    ]
                )
            )
    raise FitError(f"The components did not converge in {MAX_PASSES} passes.")


def compute_eigenpairs(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order, clipped at 0, and their eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return np.maximum(eigenvalues[::-1], 0.0), eigenvectors[:, ::-1]


def _compute_ritz_pairs(
    gram: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the coefficients of their orthonormal Ritz vectors."""
    norms = np.sqrt(np.diag(gram))[:, None]
    eigvals, eigvecs = compute_eigenpairs(gram / norms / norms.T)
    orthonormal = (
        eigvecs[:, eigvals > LINEAR_DEPENDENCE_TOLERANCE]
        / np.sqrt(eigvals[eigvals > LINEAR_DEPENDENCE_TOLERANCE])
        / norms
    )
    variances, rotation = compute_eigenpairs(orthonormal.T @ covariances @ orthonormal)
    return variances, orthonormal @ rotation
