"""Tests for the Jaccard similarity join, R-tree and connected components, checked against brute force."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cohortforge.llm import jaccard
from cohortforge.llm.components import connected_components
from cohortforge.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    jaccard_join,
)
from cohortforge.llm.jaccard_tasks import SimilarityConfig
from cohortforge.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from cohortforge.llm.rtree import NUM_HASH_BUCKETS, Points, find_candidate_pairs
from cohortforge.sources import storage
from cohortforge.sources.storage import materialize
from cohortforge.sources.tables import create_small_df
from tests.compare import assert_same_rows, to_row_counts
from tests.llm.corpora import (
    create_documents_df,
    make_random_text,
    get_sample_folder,
    read_sample_table,
    run_sql_on_table,
    split_words,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Build a corpus for near-duplicate tests.

    It contains exact duplicates, variants above and below any threshold, a long chain of
    overlapping texts, texts that share a passage, and edge cases.
    """
    chain = make_random_text(1, 200).split()
    passage = make_random_text(2, 40)
    return [
        *(
            apply_random_edits(make_random_text(seed % 3 + 10, 120), seed % 4, seed)
            for seed in range(150)
        ),
        *(" ".join(chain[start : start + 60]) for start in range(0, 140, 4)),
        *(f"{passage} {make_random_text(seed, seed % 30)}" for seed in range(100, 140)),
        *(
            None,
            None,
            "",
            " \n",
            "One two",
            "one\tTWO ",
            "Été",
            "été",
            "one two three four five",
        ),
    ]


def test_rtree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    centres = rng.poisson(1.0, (12, NUM_HASH_BUCKETS))
    counts = (
        centres[rng.integers(0, 12, 300)] + rng.poisson(0.13, (300, NUM_HASH_BUCKETS))
    ).astype("u1")
    size = counts.sum(axis=1, dtype=np.int64)
    tile, side, component = (
        rng.integers(0, cardinality, 300) for cardinality in (2, 5, 9)
    )
    points = Points(
        tile, side, component, size, size - rng.integers(0, 40, 300), counts
    )
    expected = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if points.tile[a] == points.tile[b] and points.side[a] != points.side[b]
        if points.component[a] != points.component[b]
        if 9
        * min(np.minimum(counts[a], counts[b]).sum(), points.reach[a], points.reach[b])
        >= 4 * (size[a] + size[b])
    }
    candidates = find_candidate_pairs(points, Fraction(4, 5))
    assert len(expected) > 100
    assert sorted(
        map(tuple, np.sort([candidates.first, candidates.second], axis=0).T.tolist())
    ) == sorted(expected)


def test_connected_components_of_shuffled_chain_and_star(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(nodes, nodes[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    roots_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), materialize
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
    assert sorted(roots_df.collect()) == list(expected.items())


@pytest.mark.parametrize(
    ("similarity", "cell_nodes"),
    [(SimilarityConfig(), 512), (SimilarityConfig(2, 0.6), 7)],
)
def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, similarity, cell_nodes
):
    texts = make_near_duplicate_texts()
    first_id_by_shingles = {}
    for doc_id, text in enumerate(texts):
        words = tuple(word.encode().lower() for word in split_words(text))
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        first_id_by_shingles.setdefault(
            frozenset(words[start : start + similarity.words] for start in starts),
            doc_id,
        )
    expected = {
        (first_id_by_shingles[a], first_id_by_shingles[b], len(a & b), len(a | b)): 1
        for a, b in combinations(first_id_by_shingles, 2)
        if Fraction(len(a & b), len(a | b)) >= similarity.fraction
    }
    members_df, edges_df = jaccard_join(
        create_documents_df(spark, texts), similarity, cell_nodes
    )
    assert to_row_counts(edges_df.drop("jaccard")) == expected
    assert {row.set_id for row in members_df.where("n_shingles > 0").collect()} == {
        n for s, n in first_id_by_shingles.items() if s
    }


def test_groups_match_reference_sql_with_small_cells(spark):
    docs = create_documents_df(spark, make_near_duplicate_texts())
    expected = run_sql_on_table(
        "documents", docs.select("doc_id", "text").toArrow(), NEAR_DUPLICATE_GROUPS_SQL
    )
    assert_same_rows(
        find_near_duplicates(docs, SimilarityConfig(4, 0.85), cell_nodes=9), expected
    )


def test_large_cluster_is_connected_without_enumerating_all_pairs(spark, monkeypatch):
    candidate_counts = []
    original_propose = jaccard._propose

    def propose_spy(*args, **kwargs):
        pairs_df = materialize(original_propose(*args, **kwargs))
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_propose", propose_spy)
    groups_df = find_near_duplicates(
        create_documents_df(
            spark, [f"{make_random_text(3, 100)} number{i}" for i in range(3_000)]
        )
    )
    assert to_row_counts(groups_df.select("component_id", "component_size")) == {
        (0, 3_000): 3_000
    }
    assert sum(candidate_counts) < 3 * 3_000


def test_boilerplate_missed_by_sketch_does_not_inflate_candidate_pairs(
    spark, monkeypatch
):
    unresolved_pair_counts = []
    original_all_tiles = jaccard._all_tiles

    def all_tiles_spy(members, blocks, cell_nodes):
        unresolved_pair_counts.extend(block.pairs for block in blocks.collect())
        return original_all_tiles(members, blocks, cell_nodes)

    monkeypatch.setattr(jaccard, "_all_tiles", all_tiles_spy)
    monkeypatch.setattr(
        jaccard, "_commonness", lambda *_: np.zeros(jaccard.SKETCH_SLOTS, np.uint8)
    )
    texts = [
        f"{'boilerplate ' * 5}{make_random_text(i % 990, 60)} {i}" for i in range(1_000)
    ]
    groups_df = find_near_duplicates(create_documents_df(spark, texts), cell_nodes=32)
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        i: i % 990 for i in range(1_000)
    }
    assert sum(unresolved_pair_counts) < len(texts)


def test_keeps_one_row_per_group_for_edge_cases(spark):
    words = make_random_text(4, 14).split()
    long_text = make_random_text(5, 150_000)
    at_threshold = [(7, " ".join(words)), (6, " ".join(words[:12]))]
    rows = [*at_threshold, (None, "a b"), (9, "A b"), (9, "A b")]
    rows += [(1, long_text), (2, f"x {long_text}"), (2, "other"), (3, None), (4, "")]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_row_counts(deduped_df.select("doc_id", "text")) == dict.fromkeys(
        [rows[i] for i in (1, 3, 5, 7, 8, 9)], 1
    )


def test_many_shuffle_partitions_do_not_produce_many_small_files(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    file_counts = []
    original_write_table = storage.write_table

    def write_table_spy(*args, **kwargs):
        df = original_write_table(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    groups_df = find_near_duplicates(
        create_documents_df(
            session, [f"{make_random_text(i % 200, 60)} {i}" for i in range(400)]
        )
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        i: i % 200 for i in range(400)
    }
    assert max(file_counts) <= 3 * cores
    assert sum(num_files > cores for num_files in file_counts) <= 2


def test_empty_table_and_invalid_threshold(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_query_matches_reference_sql(spark):
    expected = run_sql_on_table(
        "documents", read_sample_table("documents"), NEAR_DUPLICATE_GROUPS_SQL
    )
    assert_same_rows(near_duplicate_groups(spark, get_sample_folder()), expected)
