"""Executor-side Arrow functions for the Jaccard join. `cohortforge.llm.jaccard` partitions their input."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortforge.llm.batches import (
    to_python_list,
    lengths_to_offsets,
    slice_texts_by_bytes,
)
from cohortforge.llm.rtree import (
    Pairs,
    Points,
    find_candidate_pairs,
    count_vector,
    stack_vectors,
)
from cohortforge.llm.shingles import intersection_size, shingle_sets

# Number of counters in the shingle frequency sketch.
SKETCH_SLOTS = 2**22
# Count a shingle only in batches where at least this many texts contain it, to keep rare ones out of the sketch.
MIN_TEXTS_IN_BATCH = 2
SKETCH_BATCH_BYTES = 8 * 2**20
POINTS_PER_TREE = 2048
# A tile is a pair of cells within a block, and is joined by a single task.
TILE_COLUMNS = ["block", "low_cell", "high_cell"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of small integers, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)


def count_frequent(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Compute one partition's partial sketch: the document frequency of repeated shingles, summed per slot."""
    counters = np.zeros(SKETCH_SLOTS, np.int32)
    for batch in batches:
        for text_slice in slice_texts_by_bytes(batch["text"], SKETCH_BATCH_BYTES):
            shingles = np.concatenate(
                list(
                    shingle_sets(pc.unique(batch["text"][text_slice]), similarity.words)
                )
            )
            shingles.sort()
            shifted = shingles[MIN_TEXTS_IN_BATCH - 1 :]
            repeated, repeat_counts = np.unique(
                shifted[shifted == shingles[: len(shifted)]], return_counts=True
            )
            np.add.at(
                counters,
                _sketch_slots(repeated),
                repeat_counts + MIN_TEXTS_IN_BATCH - 1,
            )
    slots = np.flatnonzero(counters)
    yield pa.record_batch({"slot": slots.astype(np.int32), "texts": counters[slots]})


def describe_sets(
    similarity: SimilarityConfig, commonness: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Compute the size, digest, count vector and prefix (rarest shingles) of each text's shingle set.

    Prefix filtering: a set of ``n`` shingles shares at least ``threshold * n`` with any match. Under a global
    ordering, the first shared shingle is therefore among the first ``n - ceil(threshold * n) + 1`` of both sets.
    """
    threshold = similarity.fraction
    sizes, digests, vectors, prefixes = [], [], [], []
    for shingles in shingle_sets(texts, similarity.words):
        order = np.argsort(commonness[_sketch_slots(shingles)], kind="stable")
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        vectors.append(count_vector(shingles))
        prefixes.append(
            shingles[order[: len(shingles) - math.ceil(threshold * len(shingles)) + 1]]
        )
    columns = {
        "size": pa.array(sizes, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "counts": pa.array(vectors, pa.binary()),
        "rarest": _to_list_array(prefixes),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def list_shingles(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return the full shingle set of each text."""
    return _to_list_array(list(shingle_sets(texts, similarity.words)))


def propose_pairs(
    similarity: SimilarityConfig, exhaustive: bool, batches: Batches
) -> Batches:
    """Generate candidate pairs within each tile using an R-tree. Input must be sorted by tile.

    Unless ``exhaustive``, keep only each node's highest-``bound`` candidate and the one with the lowest random rank (``lot``).
    """
    for batch in _rebatch_by_tile(batches):
        node, cell, random_rank = (
            batch[name].to_numpy() for name in ("node", "cell", "lot")
        )
        is_single_cell = batch["low_cell"].to_numpy() == batch["high_cell"].to_numpy()
        points = Points(
            tile=np.cumsum(_is_tile_start(batch)),
            side=np.where(is_single_cell, node, cell),
            component=batch["component"].to_numpy(),
            size=batch["size"].to_numpy(),
            reach=batch["reach"].to_numpy(),
            counts=stack_vectors(to_python_list(batch["counts"])),
        )
        pairs = find_candidate_pairs(points, similarity.fraction)
        first, second, bound = (
            pairs if exhaustive else _select_best_pairs(pairs, random_rank)
        )
        pair_columns = {
            "node": node[first],
            "partner": node[second],
            "bound": bound,
            "lot": random_rank[second],
        }
        yield pa.record_batch(
            {name: batch[name].take(first) for name in TILE_COLUMNS} | pair_columns
        )


def verify_pairs(
    similarity: SimilarityConfig, spanning: bool, batches: Batches
) -> Batches:
    """Yield the candidate pairs that meet the Jaccard threshold. Input must be sorted by tile, with one row per node per tile.

    If ``spanning``, skip pairs whose components are already connected by other matches in the tile.
    """
    threshold = similarity.fraction
    column_names = ["node", "partner", "shared", "joint", "component", "root"]
    links = []
    for _, tile_rows in groupby(
        _iter_shingled_rows(batches, similarity.words), itemgetter(0)
    ):
        rows_by_node = {
            node: (component, shingles, partners)
            for _, node, component, partners, shingles in tile_rows
        }
        parents = {component: component for component, _, _ in rows_by_node.values()}
        tile_links = []
        for node, (component, shingles, partners) in rows_by_node.items():
            for partner in partners:
                partner_component, partner_shingles, _ = rows_by_node[partner]
                min_root, max_root = sorted(
                    (
                        _find_root(parents, component),
                        _find_root(parents, partner_component),
                    )
                )
                if spanning and min_root == max_root:
                    continue
                overlap = intersection_size(shingles, partner_shingles)
                union_size = len(shingles) + len(partner_shingles) - overlap
                if overlap * threshold.denominator >= union_size * threshold.numerator:
                    parents[max_root] = min_root
                    tile_links.append((node, partner, overlap, union_size, max_root))
        links += [(*link, _find_root(parents, link[-1])) for link in tile_links]
        if len(links) >= POINTS_PER_TREE:
            yield pa.record_batch(list(np.array(links).T), column_names)
            links = []
    if links:
        yield pa.record_batch(list(np.array(links).T), column_names)


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(shingles) for shingles in sets])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _sketch_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(16) & np.uint64(SKETCH_SLOTS - 1)).astype(np.intp)


def _is_tile_start(batch: pa.RecordBatch) -> np.ndarray:
    tile_keys = np.stack([batch[name].to_numpy() for name in TILE_COLUMNS])
    return np.concatenate([[True], (tile_keys[:, 1:] != tile_keys[:, :-1]).any(axis=0)])


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup sorted rows into batches of about `POINTS_PER_TREE` rows without splitting a tile."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), POINTS_PER_TREE):
            rows = pa.concat_batches([*pending, batch[start : start + POINTS_PER_TREE]])
            last_tile_start = int(np.flatnonzero(_is_tile_start(rows))[-1])
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield rows[:last_tile_start]
    yield from pending


def _select_best_pairs(pairs: Pairs, random_rank: np.ndarray) -> Pairs:
    first = np.concatenate([pairs.first, pairs.second])
    second = np.concatenate([pairs.second, pairs.first])
    bound = np.tile(pairs.bound, 2)
    is_selected = np.zeros(len(first), bool)
    for order in (
        np.lexsort((random_rank[second], -bound)),
        np.argsort(random_rank[second]),
    ):
        is_selected[order[np.unique(first[order], return_index=True)[1]]] = True
    return Pairs(first[is_selected], second[is_selected], bound[is_selected])


def _iter_shingled_rows(batches: Batches, shingle_size: int) -> Iterator[tuple]:
    for batch in batches:
        tile_keys = zip(*(to_python_list(batch[name]) for name in TILE_COLUMNS))
        partners = (nodes.tolist() for nodes in to_python_list(batch["partners"]))
        nodes, components = to_python_list(batch["node"]), to_python_list(
            batch["component"]
        )
        yield from zip(
            tile_keys,
            nodes,
            components,
            partners,
            shingle_sets(batch["text"], shingle_size),
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
