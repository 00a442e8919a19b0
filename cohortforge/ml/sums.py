"""Distributed matrix summation over all patients, used by the fits implemented outside Spark ML."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from cohortforge.ml.kernels import to_arrays

# Spark sums a few long arrays far faster than many short ones, so matrices are reshaped into chunks of this length.
CELLS_PER_CHUNK = 4_096

BatchToMatrix = Callable[[pa.RecordBatch], np.ndarray]


def _sum_matrix_rows(df: DataFrame, matrix_fn: BatchToMatrix) -> DataFrame:
    """Sum ``matrix_fn`` over all Arrow batches and return the result as ``(row, sums)`` rows.

    Each task sums its own batches, and the partial matrices are then merged by row index in a
    shuffle. No patient rows are shuffled, and no single reducer receives every task's full matrix.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix_fn(batch) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(total), dtype=np.int32), "sums": to_arrays(total)}
            )

    return (
        df.mapInArrow(sum_partition, "row int, sums array<double>")
        .groupBy("row")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    )


def sum_matrix(
    df: DataFrame, matrix_fn: BatchToMatrix, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``matrix_fn`` over all Arrow batches and collect it. Requires non-empty input and a model-sized matrix."""
    num_cells = math.prod(shape)
    chunk_size = min(num_cells, CELLS_PER_CHUNK)

    def to_chunks(batch: pa.RecordBatch) -> np.ndarray:
        return np.pad(matrix_fn(batch).ravel(), (0, -num_cells % chunk_size)).reshape(
            -1, chunk_size
        )

    sums = (
        _sum_matrix_rows(df, to_chunks)
        .toArrow()
        .sort_by("row")["sums"]
        .combine_chunks()
    )
    return sums.flatten().to_numpy()[:num_cells].reshape(shape)
