"""Tests for quality metrics against a pure-Python reference, and for filtering of synthetic low-quality text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from cohortforge.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from cohortforge.llm.queries import FERTILITY_VOCABULARIES, document_quality
from cohortforge.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    create_documents_df,
    make_random_text,
    get_sample_folder,
    read_sample_table,
    split_words,
)


@pytest.fixture
def rules() -> QualityRules:
    return QualityRules([vocabulary_path(name) for name in FERTILITY_VOCABULARIES])


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_symbol_spam(num_words: int) -> str:
    # Synthetic low-quality text for the tests.
    return " ".join(f"{word}🜁🜂" for word in make_random_text(0, num_words).split())


def get_ids_rejected_by_bands(spark, rows, rules) -> set[int]:
    result = evaluate_quality(
        create_documents_df(spark, rows).coalesce(1), rules
    ).collect()
    assert len(result) == len(rows) and not any(row.base_failed for row in result)
    return {row.doc_id for row in result if not row.kept}


def test_counts_and_fertility_match_reference_on_edge_cases(spark, rules):
    rng = random.Random(0)
    phrase = make_random_text(1, 15)
    fragments = ["a ", "a ", "b\n", "a\r\n", " \n", "é😀|", "\xa0", "\x0b"]
    texts = [
        None,
        "",
        " \n ",
        phrase,
        phrase,
        f"{phrase} {make_random_text(2, 70)} {phrase}",
        f"{phrase} {make_random_text(2, 69)} {phrase}",
    ]
    texts += [
        make_random_text(3, 100_000, "ab"),
        *("".join(rng.choices(fragments, k=length)) for length in range(0, 300, 7)),
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=rules.vocabulary_paths[0]
    )
    result = sorted(
        evaluate_quality(create_documents_df(spark, texts).coalesce(1), rules).collect()
    )
    for row, text in zip(result, texts, strict=True):
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(text)
        token_ids = [
            token for word in tokenizer.encode(split_words(text)) for token in word
        ]
        entropy = -sum(
            count / len(token_ids) * math.log2(count / len(token_ids))
            for count in Counter(token_ids).values()
        )
        expected = [
            row.word_chars / max(len(token_ids), 1),
            sum(map(tokenizer.is_byte, token_ids)) / max(len(token_ids), 1),
            entropy,
        ]
        assert [
            row.fertility[name] for name in rules.measure_names[:3]
        ] == pytest.approx(expected)
    assert [row.base_failed for row in result[:7]] == [True] * 5 + [False, True]


def test_bands_are_per_language_with_script_fallback(spark, rules):
    greek_alphabet = "αβγδεζηθικλμ"
    spam = " ".join(f"{word}🜁🜂" for word in make_random_text(0, 80).split())
    rows = [(doc_id, make_random_text(doc_id, 80), "xx") for doc_id in range(40)]
    rows += [
        (doc_id, make_random_text(doc_id, 80, greek_alphabet), "el")
        for doc_id in range(40, 80)
    ]
    rows += [
        (100, spam, "xx"),
        (101, make_random_text(1, 80, greek_alphabet), "xx"),
        (102, spam, None),
        (None, make_random_text(2, 80, greek_alphabet), None),
    ]
    result = evaluate_quality(
        create_documents_df(spark, rows).coalesce(1), rules
    ).collect()
    assert {row.doc_id for row in result if not row.kept} == {100, 101, 102}
    assert {row.script for row in result if row.lang == "el"} == {"Greek"}
    assert "piece_bpe_32k.byte_fallback_share" in next(
        row.reasons for row in result if row.doc_id == 100
    )


@pytest.mark.parametrize("clean_texts", [10, 40], ids=["all lengths", "nearest length"])
def test_rejects_very_long_spam_among_short_clean_texts(spark, rules, clean_texts):
    rows = [
        (doc_id, make_random_text(doc_id, 80), "xx") for doc_id in range(clean_texts)
    ]
    rows += [
        (100, make_symbol_spam(5_000), "xx"),
        (101, make_symbol_spam(9_000), None),
        (102, make_random_text(102, 5_000), "xx"),
    ]
    assert get_ids_rejected_by_bands(spark, rows, rules) == {100, 101}


def test_bands_fall_back_to_nearest_length_bucket(spark, rules):
    rows = [
        (doc_id, make_random_text(doc_id, 25 if doc_id < 25 else 600), "xx")
        for doc_id in range(50)
    ]
    # Synthetic text with about the same lexical diversity as the short texts, which is too low for its length.
    low_diversity_text = " ".join(
        random.Random(0).choices(make_random_text(0, 25).split(), k=2_000)
    )
    assert get_ids_rejected_by_bands(
        spark, [*rows, (100, low_diversity_text, "xx")], rules
    ) == {100}


@pytest.mark.parametrize("clean_texts", [10, 40], ids=["all lengths", "nearest length"])
def test_short_text_among_long_texts_is_not_rejected_for_length(
    spark, rules, clean_texts
):
    rows = [
        (doc_id, make_random_text(doc_id, 2_000), "xx") for doc_id in range(clean_texts)
    ]
    rows += [(100, make_symbol_spam(25), "xx"), (101, make_random_text(101, 25), "xx")]
    assert get_ids_rejected_by_bands(spark, rows, rules) == {100}


def test_rare_script_uses_own_bands_and_singleton_uses_corpus_bands(spark, rules):
    greek_alphabet = "αβγδεζηθικλμ"
    rows = [(doc_id, make_random_text(doc_id, 80), "xx") for doc_id in range(40)]
    rows += [
        (doc_id, make_random_text(doc_id, 80, greek_alphabet), "el")
        for doc_id in range(40, 46)
    ]
    # Both texts are deliberately corrupted for this test.
    rows += [
        (100, make_random_text(100, 80, greek_alphabet).replace(" ", "🜁🜂 "), "el"),
        (101, make_random_text(101, 80, "ᚠᚢᚦ🜁🜂"), None),
    ]
    assert get_ids_rejected_by_bands(spark, rows, rules) == {100, 101}


def test_filter_distinguishes_rows_with_duplicate_or_null_ids(spark, rules):
    valid_rows = [
        (1, make_random_text(1, 30)),
        (1, make_random_text(1, 30)),
        (None, make_random_text(2, 30), "xx"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *valid_rows,
            (1, "too short"),
            (None, None, "xx"),
            (2, ""),
            (3, "again " * 100_000),
        ],
    )
    filtered_df = drop_low_quality(docs_df.coalesce(1), rules)
    assert filtered_df.columns == docs_df.columns and Counter(
        filtered_df.collect()
    ) == Counter(create_documents_df(spark, valid_rows).collect())


def test_empty_input_returns_empty_output(spark, rules):
    assert evaluate_quality(create_documents_df(spark, []), rules).isEmpty()
    assert drop_low_quality(create_documents_df(spark, []), rules).isEmpty()


def test_query_keeps_clean_documents_and_rejects_most_low_quality_ones(spark):
    result = (
        document_quality(spark, get_sample_folder("sf0.01"))
        .toPandas()
        .merge(read_sample_table("labels", "sf0.01"))
    )
    pass_rates = result[~result.base_failed].groupby("quality").kept.mean()
    assert not result[result.base_failed].kept.any()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.5
