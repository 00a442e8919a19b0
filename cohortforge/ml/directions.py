"""Direction vectors in feature space, stored as the columns of a tall matrix with one row per feature.

The PCA solver needs only the Gram matrix of these columns. Like the fitted features, the matrix
itself is held either in memory or in a table, and both give the same results.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    min_by,
    signum,
    struct,
    xxhash64,
)

from cohortforge.ml.kernels import ScaledBatch, to_arrays, to_matrix
from cohortforge.ml.products import sum_by_feature, sum_by_patient
from cohortforge.ml.scaling import FittedFeatures
from cohortforge.ml.sums import sum_matrix
from cohortforge.operators.profiles import Patients
from cohortforge.sources.storage import Store, materialize, scratch_tables

# Loadings whose magnitudes agree to this many decimals are treated as tied.
SIGN_DECIMALS = 9


def normalize_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip signs so each column's largest-magnitude entry (the first, if tied) is positive, for reproducibility."""
    max_indices = np.abs(loadings).round(SIGN_DECIMALS).argmax(axis=0, keepdims=True)
    return loadings * np.sign(np.take_along_axis(loadings, max_indices, axis=0))


class InMemoryDirections:
    """Directions held on the driver and sent to every task, where they are multiplied with whole profiles."""

    def __init__(self, patients: Patients, fitted: FittedFeatures, start: list[Column]):
        self.patients, self.fitted = patients, fitted
        rows = (
            fitted.table.select("feature", array(*start).alias("columns"))
            .toArrow()
            .sort_by("feature")
        )
        self.matrix = to_matrix(rows["columns"].combine_chunks(), len(start))

    def append_images(self, count: int) -> np.ndarray:
        """Append the covariance matrix times the last ``count`` columns, and return the Gram matrix of all columns."""
        scaler = self.fitted.scaler
        last_columns = self.matrix[:, -count:].copy()

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            scaled = ScaledBatch(batch["entries"], scaler)
            return scaled.transposed_times(scaled.times(last_columns))

        images = sum_matrix(
            self.patients.profiles.select("entries"), multiply_batch, last_columns.shape
        )
        self.matrix = np.hstack([self.matrix, images / (self.fitted.patients - 1)])
        return self.matrix.T @ self.matrix

    def combine(self, coefficients: np.ndarray) -> None:
        """Replace the columns with linear combinations of them."""
        self.matrix = self.matrix @ coefficients

    def as_loadings(self, coefficients: np.ndarray) -> FittedFeatures:
        """Return the fitted features with sign-normalised linear combinations of the columns as ``loadings``."""
        return self.fitted.with_matrix(
            "loadings", normalize_signs(self.matrix @ coefficients)
        )


class DistributedDirections:
    """Directions held in a table and joined with the long-format patient rows."""

    def __init__(
        self,
        patients: Patients,
        fitted: FittedFeatures,
        start: list[Column],
        store: Store,
    ):
        self.patients = patients
        self.fitted = fitted
        self.store = store
        self.table = fitted.table.withColumn("columns", array(*start))
        self.count = len(start)

    def append_images(self, count: int) -> np.ndarray:
        """Append the covariance matrix times the last ``count`` columns, and return the Gram matrix of all columns."""
        last_columns = self.table.select(
            "feature", "mean", "std", F.slice("columns", -count, count).alias("last")
        )
        weights = [col("last")[i] / (self.fitted.patients - 1) for i in range(count)]
        scores = sum_by_patient(
            self.patients,
            last_columns,
            lambda score: [score * weight for weight in weights],
        )
        images = sum_by_feature(
            self.patients,
            self.table,
            self.store(scores.withColumnRenamed("sums", "weights")),
            count,
        )
        self.table = self.store(
            images.withColumn("columns", concat("columns", "sums")).drop("sums")
        )
        self.count = width = self.count + count

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            rows = to_matrix(batch["columns"], width)
            return rows.T @ rows

        return sum_matrix(
            self.table.select("columns"), compute_gram_matrix, (width, width)
        )

    def combine(self, coefficients: np.ndarray) -> None:
        """Replace the columns with linear combinations of them."""
        self.table, self.count = (
            self.store(
                self.table.withColumn("columns", _multiply_by_matrix(coefficients))
            ),
            coefficients.shape[1],
        )

    def as_loadings(self, coefficients: np.ndarray) -> FittedFeatures:
        """Return the fitted features with sign-normalised linear combinations of the columns as ``loadings``."""
        loadings = [col("loadings")[i] for i in range(coefficients.shape[1])]
        signs = (
            min_by(
                signum(loading),
                struct(-F.round(F.abs(loading), SIGN_DECIMALS), "feature"),
            )
            for loading in loadings
        )
        signed_coefficients = coefficients * np.array(
            self.table.withColumn("loadings", _multiply_by_matrix(coefficients))
            .agg(*signs)
            .first()
        )
        return FittedFeatures.measure(
            materialize(
                self.table.withColumn(
                    "loadings", _multiply_by_matrix(signed_coefficients)
                ).drop("columns")
            )
        )


@contextmanager
def random_directions(
    patients: Patients, fitted: FittedFeatures, count: int, seed: int
) -> Iterator[InMemoryDirections | DistributedDirections]:
    """Yield pseudorandom directions whose entries depend only on the seed and the feature names."""
    start = [xxhash64(lit(seed), lit(i), "feature") / 2.0**63 for i in range(count)]
    if fitted.copy is not None:
        yield InMemoryDirections(patients, fitted, start)
    else:
        with scratch_tables(fitted.table.sparkSession, keep=3) as store:
            yield DistributedDirections(patients, fitted, start, store)


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def multiply(arrays: pa.Array) -> pa.Array:
        return to_arrays(to_matrix(arrays, len(matrix)) @ matrix)

    return multiply("columns")
