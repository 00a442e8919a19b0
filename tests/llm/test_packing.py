"""Tests for sequence packing, checked by an exact round trip to the tokenizer's token ids."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortforge.llm import vocabularies
from cohortforge.llm.batches import TRANSFER_SETTING
from cohortforge.llm.packing import (
    PackingConfig,
    assemble_sequences,
    attention_cost,
    balance_steps,
    fill_windows,
    pack_documents,
)
from cohortforge.llm.queries import packed_pieces, training_packing_config
from cohortforge.llm.vocabularies import load_tokenizer, vocabulary_path
from tests.compare import to_row_counts
from tests.llm.corpora import create_documents_df, make_random_text, get_sample_folder


@given(st.lists(st.integers(1, 100), max_size=60))
@settings(deadline=None)
def test_each_token_is_packed_once_and_at_most_one_window_is_padded(lengths):
    windows = [
        (tier, window)
        for tier, tier_windows in fill_windows(lengths, (4, 16, 32)).items()
        for window in tier_windows
    ]
    pieces = [piece for _, window in windows for piece in window]
    tokens = [
        (piece.document, piece.start + n)
        for piece in pieces
        for n in range(piece.length)
    ]
    padding = sorted(
        tier - sum(piece.length for piece in window) for tier, window in windows
    )
    assert sorted(tokens) == [
        (document, n) for document, length in enumerate(lengths) for n in range(length)
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_long_window_is_backfilled_from_shorter_tiers():
    windows = fill_windows([20, 8, 4, 3, 5], (8, 32))
    assert {
        tier: [[piece.length for piece in window] for window in tier_windows]
        for tier, tier_windows in windows.items()
    } == {
        32: [[20, 8, 4]],
        8: [[5, 3]],
    }


def test_attention_cost_is_balanced_across_devices_per_step():
    windows = fill_windows(random.Random(0).choices(range(1, 512), k=5_000), (512,))[
        512
    ]
    steps = [
        step
        for step in balance_steps(windows, devices=8, per_device=4)
        if len(step) == 32
    ]
    device_costs = np.array(
        [
            np.bincount([d for d, _ in step], [attention_cost(w) for _, w in step])
            for step in steps
        ]
    )
    assert device_costs.max(axis=1).sum() < 1.01 * device_costs.mean(axis=1).sum()


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_regardless_of_cache_state(monkeypatch, file_name):
    monkeypatch.setattr(vocabularies, "MAX_REMEMBERED_BYTES", 10_000)
    fragments = [
        *"aBé1'.Σİ \t\n\x0b\x1c\x85\xa0\0",
        "́",
        " ",
        "😀",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    rng = random.Random(0)
    path = vocabulary_path(file_name)
    tokenize = load_tokenizer(path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids.tolist() for ids in tokenize(pa.array(texts)).each()] == expected


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, make_random_text(0, 60_000)),
    ]
    rows += [(i, make_random_text(i, i)) for i in range(10, 400, 7)]
    config = training_packing_config()
    packed_df = pack_documents(create_documents_df(spark, rows).coalesce(2), config)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = {}
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        restored.setdefault((piece.row_id, piece.doc_id), []).extend(token_ids.tolist())
    tokenizer = Tokenizer.from_file(config.tokenizer_path)
    assert len(restored) == len(rows) and max(map(len, sequences.values())) == 2048
    for (_, doc_id), ids in restored.items():
        assert ids == [
            *tokenizer.encode(dict(rows)[doc_id] or "", add_special_tokens=False).ids,
            1,
        ]


def test_steps_are_filled_across_pools_within_a_partition(spark):
    session = spark.newSession()
    config = training_packing_config()
    # A packing pool never spans two Arrow batches, so a small batch size produces many pools.
    session.conf.set(TRANSFER_SETTING, 20_000)
    texts = [
        make_random_text(i, num_words)
        for i, num_words in enumerate(
            random.Random(0).choices([40, 90, 250, 900], k=400)
        )
    ]
    pieces = pack_documents(
        create_documents_df(session, texts).coalesce(1), config
    ).toPandas()
    assert (
        set(pieces.tier) == set(config.tiers)
        and pieces.groupby("step_id").tier.nunique().max() == 1
    )
    for tier, tier_pieces in pieces.groupby("tier"):
        sequence_counts = (
            tier_pieces.groupby(["step_id", "device"])
            .sequence_id.nunique()
            .unstack(fill_value=0)
            .to_numpy()
        )
        assert (
            sequence_counts.shape[1] == config.devices
            and (sequence_counts[:-1] == config.tiers[-1] // tier).all()
        )
    restored = pieces.sort_values("start").groupby("doc_id").ids.agg(b"".join)
    encodings = Tokenizer.from_file(config.tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in restored] == [
        [*encoding.ids, 1] for encoding in encodings
    ]


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    rows = [(i, make_random_text(i % 5, 90)) for i in range(40)]
    forward_df, reversed_df = (
        pack_documents(
            create_documents_df(spark, input_rows).coalesce(1),
            training_packing_config(),
        )
        for input_rows in (rows, rows[::-1])
    )
    assert to_row_counts(forward_df) == to_row_counts(reversed_df)


def test_empty_table_and_invalid_tiers(spark):
    assert pack_documents(
        create_documents_df(spark, []), training_packing_config()
    ).isEmpty()
    with pytest.raises(ValueError, match="Tiers"):
        PackingConfig("any.json", 1, tiers=(3, 8))


def test_query_padding_is_under_one_percent(spark):
    pieces = (
        packed_pieces(spark, get_sample_folder())
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    by_sequence = pieces.groupby("sequence_id")
    assert (by_sequence.length.cumsum() - pieces.length).equals(pieces.offset)
    assert set(pieces.tier) == {512, 1024, 2048}
    assert pieces.length.sum() > 0.99 * by_sequence.tier.first().sum()
