"""Utilities for processing text in size-bounded Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text that a task processes at once. A batch can exceed this by at most one document.
BATCH_BYTES = 2 * 2**20
# Bytes of text sent to a Python worker at once. Both the JVM and the worker hold several off-heap copies.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 7 * 2**20

Kernel = Callable[[pa.Array], pa.Array]
Made = TypeVar("Made")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless it is already configured. Spark's default suits short rows."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Wrap ``factory`` so that consecutive tasks on the same Python worker reuse its result.

    A worker retains a broadcast value while its tasks use it, so an empty broadcast list acts as a per-worker cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_texts(
    kernel_factory: Callable[[], Kernel], return_type: str, text: str | Column = "text"
) -> Column:
    """Apply an Arrow kernel to a text column, treating nulls as empty strings. Each task creates the kernel once."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            for batch_slice in slice_texts_by_bytes(texts):
                yield kernel(texts[batch_slice].fill_null(""))

    return apply_kernel(text)


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a string array into contiguous slices of up to roughly ``max_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into slices of similar total size. A slice may exceed ``max_size`` by less than its last item."""
    offsets = lengths_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // max_size + 1, endpoint=False
    )
    split_points = np.unique([*np.searchsorted(offsets, target_offsets), len(sizes)])
    return [slice(start, stop) for start, stop in pairwise(split_points.tolist())]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each string's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class RaggedArray(NamedTuple):
    """Variable-length lists stored as flat values and offsets: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the lists."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-list sum of ``weights``, which holds one integer per value."""
        return np.diff(lengths_to_offsets(weights)[self.bounds])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices, in that order."""
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return RaggedArray(self.values[value_indices], offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on ASCII whitespace and return the batch vocabulary and each text's word indices.

    This lets callers run expensive per-word computations once per distinct word in the batch.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    return dictionary_encode_lists(word_lists, pc.not_equal(word_lists.flatten(), ""))


def dictionary_encode_lists(
    string_lists: pa.ListArray, mask: pa.Array
) -> tuple[pa.Array, RaggedArray]:
    """Dictionary-encode the strings selected by ``mask`` and return the dictionary and each list's indices."""
    encoded = string_lists.flatten().filter(mask).dictionary_encode()
    offsets = lengths_to_offsets(mask.to_numpy(zero_copy_only=False))[
        string_lists.offsets.to_numpy()
    ]
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)
