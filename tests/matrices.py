"""Dense, single-machine reference implementations of scaling and PCA, used to verify the distributed versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.profiles import Patients
from tests.compare import run_sql


def build_feature_matrix(sql: str, folder: str) -> pd.DataFrame:
    """Pivot a long-format feature query into a patient-by-feature matrix, with NaN for missing values."""
    return (
        run_sql(sql, folder)
        .to_pandas()
        .pivot(index="patient_id", columns="feature", values="value")
    )


def standardize(
    matrix: pd.DataFrame, fitted_on: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Centre and scale the matrix using the statistics of `fitted_on` (default: itself); constant features become 0."""
    reference = (matrix if fitted_on is None else fitted_on).fillna(0.0)
    stddevs = reference.std().where(reference.max() > reference.min(), np.inf)
    return (
        matrix.reindex(columns=reference.columns).fillna(0.0) - reference.mean()
    ) / stddevs


def components(
    scaled: pd.DataFrame, num_components: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances and loadings of the top principal components, computed by SVD."""
    _, singular_values, axes = np.linalg.svd(scaled.to_numpy(), full_matrices=False)
    return (
        singular_values[:num_components] ** 2 / (len(scaled) - 1),
        axes[:num_components].T,
    )


def create_patients(
    spark: SparkSession, matrix: np.ndarray, labels: np.ndarray | None = None
) -> Patients:
    """Convert matrix rows to materialized, labelled patients, omitting zeros. IDs and feature names sort in index order."""
    row_indices, col_indices = np.nonzero(matrix)
    entries = {
        "patient_id": [f"p{row:05}" for row in row_indices],
        "feature": [f"f{column:06}" for column in col_indices],
        "value": matrix[row_indices, col_indices],
        "label": np.int32(np.ones(len(matrix)) if labels is None else labels)[
            row_indices
        ],
    }
    return Patients(
        spark.createDataFrame(pa.table(entries)), {"label": F.max("label")}
    ).stored()
