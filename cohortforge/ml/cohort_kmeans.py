"""k-means on the standardised features, initialised from the cohort means.

Spark ML's estimator does not accept initial centres, so each iteration here is one pass over the
materialised patients that sums them by nearest centre. The algorithm is deterministic. A centre has
one dimension per feature and, like the fitted features, is held either in memory or in a table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    element_at,
    greatest,
    lit,
    sqrt,
)

from cohortforge.ml.kernels import ScaledBatch, Scaler, to_structs
from cohortforge.ml.kmeans import update_centres
from cohortforge.ml.products import sum_by_feature, sum_by_patient
from cohortforge.ml.scaling import fit_scaling
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings, require_min_patients
from cohortforge.ml.sums import sum_matrix
from cohortforge.operators.profiles import Patients
from cohortforge.sources.storage import materialize, scratch_tables

# Convergence threshold: a smaller centre shift is only floating-point noise from summation order.
ROUNDING_TOLERANCE = 1e-13


def refine_cohorts(
    patients: Patients, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster materialised, labelled patients with one centre per label. Triggers Spark jobs.

    Each patient gets the ``cluster_id`` of the nearest final centre and the ``distance`` to it.
    The ``cluster_id`` is the label that the centre was initialised from.
    """
    fitted = fit_scaling(patients)
    require_min_patients(fitted.patients, 1)
    if fitted.copy is None:
        return _refine_distributed(patients, fitted.table, settings)
    return _refine_in_memory(patients.profiles, fitted.scaler, settings)


def _collect_labels(df: DataFrame) -> list[int]:
    return sorted(row.label for row in df.select("label").distinct().collect())


def _refine_in_memory(
    profiles: DataFrame, scaler: Scaler, settings: Settings
) -> DataFrame:
    labels = np.int32(_collect_labels(profiles))
    centres = _compute_next_centres(profiles, scaler, labels, centres=None)
    for _ in range(settings.kmeans_iterations):
        previous, centres = centres, _compute_next_centres(
            profiles, scaler, labels, centres
        )
        if np.abs(centres - previous).max() < ROUNDING_TOLERANCE:
            break

    @arrow_udf("cluster_id int, distance double")
    def nearest_centre(entries: pa.Array) -> pa.Array:
        distances = ScaledBatch(entries, scaler).distances_to(centres)
        return to_structs(
            cluster_id=labels[distances.argmin(axis=1)], distance=distances.min(axis=1)
        )

    return profiles.withColumn("nearest", nearest_centre("entries")).select(
        "patient_id", "label", "nearest.*"
    )


def _compute_next_centres(
    profiles: DataFrame, scaler: Scaler, labels: np.ndarray, centres: np.ndarray | None
) -> np.ndarray:
    """Return the mean of the patients nearest each centre, or the mean per label if ``centres`` is None."""

    def compute_sums_and_sizes(batch: pa.RecordBatch) -> np.ndarray:
        scaled = ScaledBatch(batch["entries"], scaler)
        cluster_ids = (
            batch["label"].to_numpy()
            if centres is None
            else labels[scaled.distances_to(centres).argmin(axis=1)]
        )
        is_member = (cluster_ids[:, None] == labels).astype(float)
        return np.column_stack(
            [scaled.transposed_times(is_member).T, is_member.sum(axis=0)]
        )

    totals = sum_matrix(
        profiles.select("label", "entries"),
        compute_sums_and_sizes,
        (len(labels), len(scaler.features) + 1),
    )
    sums = totals[:, :-1]
    sizes = totals[:, -1].round()
    return (
        sums / sizes[:, None]
        if centres is None
        else update_centres(centres, sums, sizes)
    )


def _refine_distributed(
    patients: Patients, feature_table: DataFrame, settings: Settings
) -> DataFrame:
    patient_labels = materialize(patients.roster())
    labels = _collect_labels(patient_labels)
    cluster_indices = range(len(labels))
    membership = array(
        *((col("cluster_id") == label).cast("double") for label in labels)
    )
    feature_table = feature_table.withColumn(
        "centres", array_repeat(lit(np.inf), len(labels))
    )
    assignments = patient_labels.withColumn("cluster_id", col("label"))
    with scratch_tables(feature_table.sparkSession, keep=3) as store:
        for _ in range(settings.kmeans_iterations + 1):
            members = store(
                assignments.select("patient_id", membership.alias("weights"))
            )
            sizes = members.agg(
                *(F.sum(col("weights")[i]) for i in cluster_indices)
            ).first()
            new_centres = [
                col("sums")[i] / sizes[i] if sizes[i] else col("centres")[i]
                for i in cluster_indices
            ]
            shift = array_max(
                array(
                    *(
                        F.abs(new_centres[i] - col("centres")[i])
                        for i in cluster_indices
                    )
                )
            )
            feature_sums = sum_by_feature(patients, feature_table, members, len(labels))
            feature_table = store(
                feature_sums.withColumns(
                    {"centres": array(*new_centres), "shift": shift}
                ).drop("sums")
            )
            squared_distances = sum_by_patient(
                patients,
                feature_table,
                lambda score: [
                    (score - col("centres")[i]) ** 2 for i in cluster_indices
                ],
            )
            nearest_position = array_position("sums", array_min("sums")).cast("int")
            assignments = squared_distances.select(
                "patient_id",
                "label",
                element_at(lit(labels), nearest_position).alias("cluster_id"),
                sqrt(greatest(array_min("sums"), lit(0.0))).alias("distance"),
            )
            if feature_table.agg(F.max("shift")).first()[0] < ROUNDING_TOLERANCE:
                break
        return materialize(assignments)
