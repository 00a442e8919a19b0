"""Feature standardisation. Absent features, including labs, are treated as 0."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from cohortforge.ml.kernels import Scaler, to_arrays
from cohortforge.operators.joins import join_name_lookup
from cohortforge.operators.profiles import Patients
from cohortforge.sources.storage import materialize

# A model's feature table is sent to every task if its feature names, plus a per-feature allowance
# for the numeric data sent during a fit, stay within this size limit.
MAX_COPY_BYTES = 16 * 2**20
BYTES_PER_FEATURE = 256
FEATURES_PER_BLOCK = 1_024

# Relative differences below this tolerance are treated as rounding error.
ROUNDING_TOLERANCE = 8 * sys.float_info.epsilon
# Magnitudes above this threshold, or below its inverse, are rescaled so their squares do not overflow or underflow.
EXTREME_SIZE, EXTREME_UNIT = 1e100, 2.0**600


@dataclass(frozen=True, eq=False)
class FittedFeatures:
    """A model's per-feature statistics, for a vocabulary of any size.

    Attributes:
        table: One row per ``feature`` with its ``mean`` and ``std`` over the ``patients``, plus columns added later.
        patients: The number of training patients.
        width: The number of features.
        varying: The number of non-constant features.
        copy: An in-memory copy of the table, sorted by feature name, if it is small enough. Tasks then
            use it instead of a join, which changes the query plan but not the result.
    """

    table: DataFrame
    patients: int
    width: int
    varying: int
    copy: pa.Table | None

    @classmethod
    def measure(cls, table: DataFrame) -> FittedFeatures:
        """Compute the counts for a materialised feature table, and collect it to the driver if it is small."""
        counts = F.max("patients"), count("*"), count_if(col("std") > 0)
        num_patients, num_features, num_varying, is_small = table.agg(
            *map(zeroifnull, counts), _fits_in_memory()
        ).first()
        return cls(
            table,
            num_patients,
            num_features,
            num_varying,
            table.toArrow().sort_by("feature") if is_small else None,
        )

    @property
    def scaler(self) -> Scaler:
        """A `Scaler` built from the in-memory copy, for use in tasks."""
        return Scaler(
            self.copy["feature"].combine_chunks(),
            self.copy["mean"].to_numpy(),
            self.copy["std"].to_numpy(),
        )

    def with_matrix(self, name: str, matrix: np.ndarray) -> FittedFeatures:
        """Add an array column from a matrix whose rows are in the same order as ``copy``."""
        arrow_table = self.copy.append_column(name, to_arrays(matrix))
        return replace(
            self,
            table=self.table.sparkSession.createDataFrame(arrow_table),
            copy=arrow_table,
        )


def _fits_in_memory() -> Column:
    return (
        zeroifnull(F.sum(octet_length("feature"))) + count("*") * BYTES_PER_FEATURE
        <= MAX_COPY_BYTES
    )


def standard_score(value: Column) -> Column:
    """Return the z-score of a value using the ``mean`` and ``std`` columns, or 0 for a constant feature."""
    return zeroifnull(try_divide(value - col("mean"), "std"))


def compute_feature_stats(features: DataFrame) -> DataFrame:
    """Compute each feature's ``mean``, sample ``std`` and ``absent_score`` over all ``patients`` of a long table.

    The variance of the observed values is pooled with the implicit zeros of the remaining patients,
    which avoids both materialising the zeros and catastrophic cancellation.
    """
    return _pool_moments(
        _compute_observed_moments(features),
        features.agg(count_distinct("patient_id")).scalar(),
    )


def _compute_observed_moments(features: DataFrame) -> DataFrame:
    max_abs = F.max(F.abs("value"))
    is_varying = F.max("value") - F.min("value") > max_abs * ROUNDING_TOLERANCE

    def compute_moments(scale: float) -> Column:
        value = col("value") * (1 / scale)
        variance = when(is_varying, var_pop(value)).otherwise(0.0)
        return struct(
            lit(scale).alias("unit"),
            avg(value).alias("mean"),
            variance.alias("variance"),
        )

    scaled_moments = (
        when(max_abs > EXTREME_SIZE, compute_moments(EXTREME_UNIT))
        .when(max_abs < 1 / EXTREME_SIZE, compute_moments(1 / EXTREME_UNIT))
        .otherwise(compute_moments(1.0))
    )
    return features.groupBy("feature").agg(
        count("*").alias("patients_with"), scaled_moments.alias("held")
    )


def _pool_moments(observed_moments: DataFrame, num_patients: Column) -> DataFrame:
    patients = col("patients")
    patients_with = col("patients_with")
    moments = col("held")
    absent_fraction = (patients - patients_with) / patients
    sum_of_squares = patients_with * (
        moments["variance"] + absent_fraction * moments["mean"] * moments["mean"]
    )
    return (
        observed_moments.withColumn("patients", num_patients)
        .select(
            "feature",
            "patients",
            "patients_with",
            (moments["mean"] * (patients_with / patients) * moments["unit"]).alias(
                "mean"
            ),
            (
                zeroifnull(sqrt(try_divide(sum_of_squares, patients - 1)))
                * moments["unit"]
            ).alias("std"),
        )
        .withColumn("absent_score", standard_score(lit(0.0)))
    )


def fit_scaling(patients: Patients, with_profiles: bool = False) -> FittedFeatures:
    """Fit the vocabulary and scaling statistics on materialised patients.

    Set ``with_profiles`` if the caller will use the profiles when the vocabulary is small. Patients are
    then counted from the profiles, which avoids a shuffle of the long-format rows.
    """
    features = patients.features
    observed_moments = materialize(_compute_observed_moments(features))
    use_profiles = with_profiles and observed_moments.agg(_fits_in_memory()).first()[0]
    num_patients = (
        patients.profiles if use_profiles else features.select("patient_id").distinct()
    ).count()
    return FittedFeatures.measure(
        _pool_moments(observed_moments, lit(num_patients).cast("bigint")).drop(
            "absent_score"
        )
    )


def assign_feature_blocks(fitted: FittedFeatures) -> tuple[Column, int]:
    """Return a column that hashes each ``feature`` to a block, and the block count, to keep feature lists short."""
    num_blocks = max(math.ceil(fitted.width / FEATURES_PER_BLOCK), 1)
    return pmod(xxhash64("feature"), num_blocks).cast("int").alias("block"), num_blocks


def standardize(patients: Patients, fitted: FittedFeatures) -> DataFrame:
    """Return the dense matrix of ``raw_value`` and ``scaled_value`` for every patient and fitted feature.

    Intended for export only; the models work directly on the sparse rows.
    """
    block, num_blocks = assign_feature_blocks(fitted)
    rows = patients.features.select("*", block)
    if num_blocks > 1:
        all_blocks = explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
        rows = rows.unionByName(
            rows.select("patient_id").distinct().select("*", all_blocks),
            allowMissingColumns=True,
        )
    entry = when(col("feature").isNotNull(), struct("feature", "value"))
    grouped = rows.repartition("patient_id", "block").groupBy("patient_id", "block")
    stats_by_block = fitted.table.groupBy(block).agg(
        collect_list(struct("feature", "mean", "std")).alias("names")
    )
    return (
        join_name_lookup(
            grouped.agg(map_from_entries(collect_list(entry)).alias("values")),
            stats_by_block,
            "block",
        )
        .select("patient_id", "values", inline("names"))
        .withColumn("raw_value", zeroifnull(try_element_at("values", "feature")))
        .select(
            "patient_id",
            "feature",
            "raw_value",
            standard_score(col("raw_value")).alias("scaled_value"),
        )
    )
