"""Hashing of word shingles (n-grams) into 64-bit keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortforge.llm.batches import to_python_list, split_words, slice_texts_by_bytes

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LENGTH_BITS = 6


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = to_python_list(vocabulary.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hash(
    values: np.ndarray, width: int, multiplier: np.uint64 = HASH_MULTIPLIER
) -> np.ndarray:
    """Return the polynomial hash (base ``multiplier``, modulo 2**64) of each full window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].copy()
    for offset in range(1, width):
        hashes *= multiplier
        hashes += values[offset : offset + num_windows]
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct keys of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a null or blank text has none. A key is the
    shingle's inverted length followed by 58 hash bits, so that long shingles, which are rarer, sort first.
    """
    for batch in slice_texts_by_bytes(texts):
        vocabulary, word_ids = split_words(pc.ascii_lower(texts[batch].fill_null("")))
        hashes = hash_words(vocabulary)[word_ids.values]
        lengths = (
            pc.binary_length(vocabulary).to_numpy().astype(np.uint64)[word_ids.values]
        )
        keys = _shingle_keys(hashes, lengths, width)
        for start, stop in pairwise(word_ids.bounds.tolist()):
            if stop - start >= width:
                yield distinct(keys[start : stop - width + 1])
            else:
                yield _shingle_keys(
                    hashes[start:stop], lengths[start:stop], max(stop - start, 1)
                )


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, using a single sort."""
    keys = np.sort(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first]


def intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Count the keys common to two sorted arrays of distinct keys."""
    merged = np.sort(np.concatenate([first, second]))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def _shingle_keys(hashes: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    max_length = np.uint64(2**LENGTH_BITS - 1)
    inverted_lengths = max_length - np.minimum(
        rolling_hash(lengths, width, np.uint64(1)), max_length
    )
    return inverted_lengths << np.uint64(64 - LENGTH_BITS) | rolling_hash(
        hashes, width
    ) >> np.uint64(LENGTH_BITS)
