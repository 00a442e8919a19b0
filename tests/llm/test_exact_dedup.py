"""Tests for exact deduplication, checked against a group-by on the raw text."""

from __future__ import annotations

import pytest

from cohortforge.llm.exact_dedup import (
    Fingerprinter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from cohortforge.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.compare import assert_same_rows, to_row_counts
from tests.llm.corpora import (
    create_documents_df,
    make_random_text,
    get_sample_folder,
    read_sample_table,
    run_sql_on_table,
)

TEXTS = [
    None,
    "",
    " ",
    "a",
    "a\0",
    "é",
    "é",
    "abcd",
    "abcde",
    *(make_random_text(seed % 25, 3, "ab") for seed in range(60)),
]


@pytest.mark.parametrize("chunk_bytes", [1, 4, 2**16])
def test_chunked_fingerprint_matches_full_text_hash(spark, chunk_bytes):
    fingerprinter = Fingerprinter(chunk_bytes=chunk_bytes)
    groups_df = find_exact_duplicates(create_documents_df(spark, TEXTS), fingerprinter)
    fingerprints = dict(groups_df.select("doc_id", "fingerprint").collect())
    for doc_id, text in enumerate(TEXTS):
        data = (text or "").encode()
        hashes = [
            sum(byte * base**n for n, byte in enumerate(data)) % prime
            for base, prime in fingerprinter.lanes
        ]
        assert fingerprints[doc_id] == ":".join(
            f"{value:X}" for value in (len(data), *hashes)
        )


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    docs = create_documents_df(spark, TEXTS)
    groups_df = find_exact_duplicates(
        docs, Fingerprinter(lanes=((2, 3),), chunk_bytes=4)
    )
    expected = run_sql_on_table(
        "documents", docs.select("doc_id", "text").toArrow(), EXACT_DUPLICATE_GROUPS_SQL
    )
    assert (
        groups_df.select("fingerprint").distinct().count()
        < groups_df.where("kept").count()
    )
    assert_same_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"),
        expected.drop_columns("text_sha256"),
    )


def test_keeps_one_row_per_group_for_edge_cases(spark):
    long_text = "é" * 3_000_000
    rows = [
        (1, long_text),
        (2, long_text),
        (3, long_text[:-1] + "è"),
        (4, "a"),
        (4, "a"),
        (4, "b"),
    ]
    rows += [(None, "b"), (None, "c"), (None, "c")]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_row_counts(deduped_df.select("doc_id", "text")) == dict.fromkeys(
        [rows[i] for i in (1, 2, 3, 5, 7)], 1
    )


def test_empty_table(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    expected = run_sql_on_table(
        "documents", read_sample_table("documents"), EXACT_DUPLICATE_GROUPS_SQL
    )
    assert_same_rows(exact_duplicate_groups(spark, get_sample_folder()), expected)
