"""Similarity self-join on a packed R-tree of count vectors (Zhang et al., 2020; Brinkhoff et al., 1993).

Each set's tokens are hashed into `NUM_HASH_BUCKETS` buckets, and the bucket counts form the coordinates
of a point. Within a bucket, two sets share at most the smaller of their counts, so the sum of the
element-wise minima is an upper bound on their overlap. The same sum over the upper corners of two
bounding boxes holds for every pair of points inside them, which lets the join prune whole subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

NUM_HASH_BUCKETS = 256
FANOUT = 8
BOX_PAIRS_PER_BATCH = 256


def count_vector(tokens: np.ndarray) -> bytes:
    """Count a set's hashed tokens per bucket and serialize the counts using the smallest dtype that fits."""
    counts = np.bincount(
        (tokens % np.uint64(NUM_HASH_BUCKETS)).astype(np.intp),
        minlength=NUM_HASH_BUCKETS,
    )
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def stack_vectors(vectors: Sequence[bytes]) -> np.ndarray:
    """Deserialize count vectors into a matrix with one row per vector."""
    return np.stack(
        [
            np.frombuffer(vector, f"u{len(vector) // NUM_HASH_BUCKETS}")
            for vector in vectors
        ]
    )


class Points(NamedTuple):
    """Parallel arrays with one entry per set, or with one corner per bounding box for internal nodes.

    Attributes:
        tile: Join partition. Only points in the same tile are paired, so one tree can serve many small joins.
        side: Join side. Points on the same side are never paired.
        component: Connected component. Points in the same component are never paired.
        size: Number of tokens in the set.
        reach: Known upper bound on the set's overlap with any candidate.
        counts: Count vector of the set.
    """

    tile: np.ndarray
    side: np.ndarray
    component: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    counts: np.ndarray


class Level(NamedTuple):
    """The bounding boxes of one tree level. Box ``i`` covers `FANOUT` children, starting at index ``i * FANOUT``."""

    low: Points
    high: Points


class Pairs(NamedTuple):
    """Index pairs, with an upper bound on the Jaccard similarity of each pair."""

    first: np.ndarray
    second: np.ndarray
    bound: np.ndarray


def find_candidate_pairs(points: Points, threshold: Fraction) -> Pairs:
    """Return the distinct pairs of points whose Jaccard similarity upper bound is at least ``threshold``."""
    # Bulk-load in sorted order so that points that are pruned together share bounding boxes.
    order = np.lexsort(
        (
            points.counts[:, : NUM_HASH_BUCKETS // 2].sum(axis=1),
            points.size,
            _label_large_components(points),
            points.tile,
        )
    )
    leaves = Points(*(values[order] for values in points))
    levels = [Level(leaves, leaves)]
    while len(levels[-1].low.size) > 1:
        starts = np.arange(0, len(levels[-1].low.size), FANOUT)
        low, high = levels[-1]
        levels.append(
            Level(
                Points(*(np.minimum.reduceat(values, starts) for values in low)),
                Points(*(np.maximum.reduceat(values, starts) for values in high)),
            )
        )
    root = np.zeros(1, np.intp)
    pair_batches = [
        Pairs(root[:0], root[:0], np.zeros(0)),
        *_descend(levels, root, root, threshold),
    ]
    first, second, upper_bound = map(np.concatenate, zip(*pair_batches))
    return Pairs(order[first], order[second], upper_bound)


def _label_large_components(points: Points) -> np.ndarray:
    """Return a component label for each point, or -1 if its component has fewer than `FANOUT` points."""
    _, labels, component_sizes = np.unique(
        points.component, return_inverse=True, return_counts=True
    )
    return np.where(component_sizes[labels] >= FANOUT, labels, -1)


def _descend(
    levels: list[Level], first: np.ndarray, second: np.ndarray, threshold: Fraction
) -> Iterator[Pairs]:
    """Yield the candidate point pairs under the given top-level node pairs, traversing depth-first to bound memory."""
    *lower_levels, level = levels
    pairs = _prune(level, first, second, threshold)
    if not lower_levels:
        yield pairs
        return
    first_offsets, second_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    for start in range(0, len(pairs.first), BOX_PAIRS_PER_BATCH):
        batch = slice(start, start + BOX_PAIRS_PER_BATCH)
        first = (pairs.first[batch, None] * FANOUT + first_offsets).ravel()
        second = (pairs.second[batch, None] * FANOUT + second_offsets).ravel()
        is_valid = (first <= second) & (second < len(lower_levels[-1].low.size))
        yield from _descend(lower_levels, first[is_valid], second[is_valid], threshold)


def _prune(
    level: Level, first: np.ndarray, second: np.ndarray, threshold: Fraction
) -> Pairs:
    low, high = level
    mask = (low.tile[first] <= high.tile[second]) & (
        low.tile[second] <= high.tile[first]
    )
    for min_ids, max_ids in ((low.side, high.side), (low.component, high.component)):
        mask &= (min_ids[first] != max_ids[second]) | (
            min_ids[second] != max_ids[first]
        )
    size_sums = low.size[first] + low.size[second]
    min_overlap = -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    mask &= np.minimum(high.reach[first], high.reach[second]) >= min_overlap
    first = first[mask]
    second = second[mask]
    size_sums = size_sums[mask]
    min_overlap = min_overlap[mask]
    max_overlap = np.minimum(high.counts[first], high.counts[second]).sum(
        axis=1, dtype=np.int64
    )
    mask = max_overlap >= min_overlap
    return Pairs(
        first[mask],
        second[mask],
        (max_overlap / np.maximum(size_sums - max_overlap, 1))[mask],
    )
