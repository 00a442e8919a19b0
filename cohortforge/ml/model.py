"""Fit, score, save and load the end-to-end pipeline from features to clusters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, sqrt

from cohortforge.errors import MissingInputError
from cohortforge.ml.kmeans import Centres, fit_centres, squared_norm
from cohortforge.ml.mixture import Mixture, fit_mixture
from cohortforge.ml.pca import Projection, fit_projection
from cohortforge.ml.scaling import FittedFeatures
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings, require_min_patients
from cohortforge.operators.profiles import Patients
from cohortforge.session import run_concurrently
from cohortforge.sources.batch_tables import AppendTable
from cohortforge.sources.storage import checkpoint
from cohortforge.sources.tables import create_small_df

_FEATURE_SCHEMA = (
    "feature string, patients bigint, mean double, std double, loadings array<double>"
)
_MODEL_SCHEMA = (
    "variances array<double>, centres array<array<double>>, iterations int,"
    " weights array<double>, means array<array<double>>, covariances array<array<array<double>>>"
)


class Embedding(NamedTuple):
    """A fitted projection and the projected ``point`` of each training patient."""

    projection: Projection
    points: DataFrame


def embed(patients: Patients, settings: Settings = DEFAULT_SETTINGS) -> Embedding:
    """Fit the projection and checkpoint the projected points for clustering.

    Seeded fits are sensitive to partitioning and row order, so both are derived only from the
    patients and settings, independent of input files and Spark cluster size.
    """
    patients = patients.stored()
    projection = fit_projection(patients, settings)
    require_min_patients(projection.features.patients, settings.clusters)
    points = projection.fitted_points(patients)
    partitioned = points.repartition(
        settings.tasks_for(projection.features.patients), "patient_id"
    )
    return Embedding(
        projection, checkpoint(partitioned.sortWithinPartitions("patient_id"))
    )


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Fitted vocabulary, scaling, principal components, k-means centres and an optional Gaussian mixture."""

    projection: Projection
    centres: Centres
    mixture: Mixture | None = None

    @classmethod
    def fit(
        cls, embedding: Embedding, settings: Settings = DEFAULT_SETTINGS
    ) -> ClusterModel:
        """Fit k-means and the Gaussian mixture concurrently on the same points. Labels are not used."""
        points = embedding.points
        centres, mixture = run_concurrently(
            points.sparkSession,
            lambda: fit_centres(points, settings),
            lambda: fit_mixture(points, settings),
        )
        return cls(embedding.projection, centres, mixture)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``kmeans_cluster`` and ``distance``, and ``gmm_cluster`` if there is a mixture."""
        assigned = (
            self.centres.assign(points)
            .withColumnRenamed("cluster_id", "kmeans_cluster")
            .drop("next_distance")
        )
        if self.mixture is None:
            return assigned
        return assigned.withColumn(
            "gmm_cluster", self.mixture.membership()["cluster_id"]
        )

    def score(self, patients: Patients) -> DataFrame:
        """Project patients and assign them to clusters without refitting.

        ``unknown_features`` counts the ignored out-of-vocabulary features. Comparing ``projected_length``
        with ``scaled_length`` shows how much of a patient's feature vector the components capture.
        """
        projected_length = least(sqrt(squared_norm()), "scaled_length")
        return self.assign(self.projection.apply(patients)).withColumn(
            "projected_length", projected_length
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``. An interrupted save leaves the previous version intact.

        The ``features`` table has one row per feature; all fixed-size parameters go in a separate single row.
        """
        mixture = self.mixture
        mixture_params = (
            (mixture.weights, mixture.means, mixture.covariances) if mixture else ()
        )
        row = (
            self.projection.variances.tolist(),
            self.centres.coordinates.tolist(),
            self.centres.iterations,
            *(param.tolist() for param in mixture_params),
        )
        model_table, feature_table = _get_model_tables(spark, path)
        version = max(model_table.batches(), default=0) + 1
        feature_table.replace(version, self.projection.features.table)
        model_table.append(version, create_small_df(spark, [row], _MODEL_SCHEMA))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a complete model."""
        return bool(AppendTable(spark, path, _MODEL_SCHEMA).batches())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load the latest model version saved under ``path``."""
        model_table, feature_table = _get_model_tables(spark, path)
        latest_batch_ids = model_table.batches()[-1:]
        if not latest_batch_ids:
            raise MissingInputError(f"No model has been saved to {path}.")
        row = model_table.read(latest_batch_ids).first()
        mixture_params = (row.weights, row.means, row.covariances)
        return cls(
            Projection(
                FittedFeatures.measure(feature_table.read(latest_batch_ids)),
                np.array(row.variances),
            ),
            Centres(np.array(row.centres), row.iterations),
            Mixture(*map(np.array, mixture_params)) if row.weights else None,
        )


def _get_model_tables(
    spark: SparkSession, path: str
) -> tuple[AppendTable, AppendTable]:
    return AppendTable(spark, path, _MODEL_SCHEMA), AppendTable(
        spark, f"{path}/features", _FEATURE_SCHEMA
    )
