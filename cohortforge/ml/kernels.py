"""The NumPy arithmetic that tasks apply to one Arrow batch of patients at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cohortforge.functions.vectors import SPARSE_TYPE_TAG

# The most cells, of eight bytes each, in any dense matrix that a task builds from its patients.
BLOCK_CELLS = 2**22
# Variances of a Gaussian below this share of the mixture's largest are rounding noise.
VARIANCE_FLOOR = 1e-12
EPSILON = sys.float_info.epsilon

# Tasks receive this module with their closures, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scaler(NamedTuple):
    """The sorted vocabulary, with each feature's mean and sample deviation."""

    features: pa.Array
    mean: np.ndarray
    std: np.ndarray


class ScaledBatch:
    """Standardised profiles, held as one ``baseline`` row plus each patient's sparse ``steps``.

    Centring would make every row dense, but all who lack a feature share one score for it, the
    baseline. For a feature that nearly everyone has, that score can be so large that adding it
    back would cancel digits; there the few patients who lack it get an explicit entry instead.
    """

    def __init__(self, entries: pa.Array, scaler: Scaler):
        self.size = len(entries)
        self.width = len(scaler.features)
        flat = entries.flatten()
        columns = (
            pc.index_in(flat.field("feature"), scaler.features).fill_null(-1).to_numpy()
        )
        rows = np.repeat(np.arange(self.size), entries.value_lengths().to_numpy())
        # In the order of the vocabulary, equal profiles add up to the same last bit.
        order = np.argsort(rows * (self.width + 1) + columns)
        known = order[columns[order] >= 0]
        rows = rows[known]
        columns = columns[known]
        values = flat.field("value").to_numpy()[known]

        scale = np.divide(
            1.0, scaler.std, out=np.zeros(self.width), where=scaler.std > 0
        )
        absent_score = -scaler.mean * scale
        is_common = np.abs(absent_score) > 1
        common = np.flatnonzero(is_common)
        is_common_entry = is_common[columns]
        lacks = np.ones((self.size, len(common)), dtype=bool)
        lacks[
            rows[is_common_entry], np.searchsorted(common, columns[is_common_entry])
        ] = False
        lacking_rows, lacked = np.nonzero(lacks)

        self.baseline = np.where(is_common, 0.0, absent_score)
        self.rows = np.concatenate([rows, lacking_rows])
        self.columns = np.concatenate([columns, common[lacked]])
        values = np.concatenate([values, np.zeros(len(lacked))])
        self.steps = (values - scaler.mean[self.columns]) * scale[
            self.columns
        ] - self.baseline[self.columns]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The rows times a features-by-k matrix."""
        sums = [
            np.bincount(self.rows, self.steps * weights[self.columns], self.size)
            for weights in matrix.T
        ]
        return np.column_stack(sums) + self.baseline @ matrix

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """The transposed rows times a patients-by-k matrix."""
        sums = [
            np.bincount(self.columns, self.steps * weights[self.rows], self.width)
            for weights in matrix.T
        ]
        return np.column_stack(sums) + np.outer(self.baseline, matrix.sum(axis=0))

    def distances_to(self, centres: np.ndarray) -> np.ndarray:
        """The Euclidean distance of every row to every centre."""
        return np.vstack(
            [compute_distances(block, centres) for block in self.dense_blocks()]
        )

    def dense_blocks(self) -> Iterator[np.ndarray]:
        """The rows in order, as dense blocks of bounded size."""
        height = max(1, BLOCK_CELLS // self.width)
        for top in range(0, self.size, height):
            block = np.zeros((min(height, self.size - top), self.width))
            inside = (self.rows >= top) & (self.rows < top + height)
            block[self.rows[inside] - top, self.columns[inside]] = self.steps[inside]
            yield block + self.baseline


def compute_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The Euclidean distance of every point to every centre."""
    return np.column_stack(
        [np.linalg.norm(points - centre, axis=1) for centre in centres]
    )


def compute_posteriors(
    points: np.ndarray, weights: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> np.ndarray:
    """Each point's probability of each Gaussian, in logarithms until the end so outliers cannot underflow."""
    variances, axes = np.linalg.eigh(covariances)
    variances = np.maximum(variances, VARIANCE_FLOOR * max(variances.max(), 1.0))
    squared = [
        (np.einsum("pi,ij->pj", points - mean, axis) ** 2 / variance).sum(axis=1)
        for mean, axis, variance in zip(means, axes, variances)
    ]
    with np.errstate(divide="ignore"):
        logs = (
            np.log(weights)
            - (np.log(variances).sum(axis=1) + np.column_stack(squared)) / 2
        )
    shares = np.exp(logs - logs.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def compute_whitening(
    weights: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per Gaussian, the matrix that takes ``(1, point)`` to standard scores, and the log of its weighted peak.

    Axes along which a Gaussian does not vary are left out of both.
    """
    variances, axes = np.linalg.eigh(covariances)
    width = means.shape[1]
    varies = variances > EPSILON * width * np.maximum(variances[:, -1:], 0.0)
    variances = np.where(varies, variances, 1.0)
    scales = axes.transpose(0, 2, 1) * (varies / np.sqrt(variances))[:, :, None]
    peaks = (
        np.log(weights)
        - (width * np.log(2 * np.pi) + np.log(variances).sum(axis=1)) / 2
    )
    return np.concatenate([-scales @ means[:, :, None], scales], axis=2), peaks


def expected_moments(
    whiteners: np.ndarray, peaks: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """The log-likelihood of the columns ``(1, point)``, then their outer products summed by each Gaussian's share.

    Every density is raised by `EPSILON`, so that no Gaussian is left without any weight.
    """
    scores = whiteners @ block
    logs = peaks[:, None] - np.einsum("kip,kip->kp", scores, scores) / 2
    largest = np.maximum(logs.max(axis=0), np.log(EPSILON))
    densities = np.exp(logs - largest) + EPSILON * np.exp(-largest)
    totals = densities.sum(axis=0)
    moments = [(block * shares) @ block.T for shares in densities / totals]
    return np.append((largest + np.log(totals)).sum(), moments)


def gather_vectors(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A sparse vector per patient from rows of ``(patient_id, idx, value)`` that are sorted by patient."""
    unfinished = None
    for batch in filter(len, batches):
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        patients = pc.dictionary_encode(
            rows["patient_id"], null_encoding="encode"
        ).indices.to_numpy()
        cells = patients.astype(np.int64) << 32 | rows["idx"].to_numpy()
        has_value = rows["value"].is_valid().to_numpy(zero_copy_only=False)
        order = np.lexsort((rows["value"].fill_null(0.0).to_numpy(), has_value, cells))
        largest = order[np.diff(cells[order], append=-1) != 0]
        rows = rows.take(largest)
        starts = np.flatnonzero(np.diff(patients[largest], prepend=-1))
        # The last patient may go on in the next batch.
        unfinished = rows.slice(starts[-1])
        if len(starts) > 1:
            yield _to_vectors(size, rows, starts)
    if unfinished is not None:
        yield _to_vectors(size, unfinished, np.array([0, len(unfinished)]))


def _to_vectors(size: int, rows: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    offsets = bounds.astype(np.int32)
    vectors = to_structs(
        type=np.full(len(bounds) - 1, SPARSE_TYPE_TAG, np.int8),
        size=np.full(len(bounds) - 1, size, np.int32),
        indices=pa.ListArray.from_arrays(offsets, rows["idx"].cast(pa.int32())),
        values=pa.ListArray.from_arrays(offsets, rows["value"].fill_null(0.0)),
    )
    return pa.record_batch(
        {"patient_id": rows["patient_id"].take(bounds[:-1]), "features": vectors}
    )


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return arrays.flatten().to_numpy().reshape(len(arrays), width)


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    return to_lists(matrix.ravel(), matrix.shape[1])


def to_lists(items: np.ndarray | pa.Array, length: int) -> pa.Array:
    """Consecutive items as a column of arrays of one length."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(items) + 1, length, dtype=np.int32), items
    )


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
