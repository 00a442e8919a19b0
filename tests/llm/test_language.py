"""Tests for language identification: greedy parsing against brute force, and accuracy on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortforge.llm.language import (
    LANE_BYTES,
    LanguageModel,
    count_phrases,
    fit_languages,
    identify_languages,
    normalize,
)
from cohortforge.llm.queries import document_languages
from cohortforge.llm.suffix_automaton import build_automaton
from tests.llm.corpora import (
    create_documents_df,
    make_random_text,
    get_sample_folder,
    read_sample_table,
)

# Two synthetic languages.
ALPHABETS = {"xx": "aeikltmn", "yy": "оиктбрсд"}


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abcÉ .\0", max_size=40), min_size=1),
    st.integers(1, 20),
)
@settings(deadline=None, max_examples=60)
def test_automaton_finds_longest_matches(reference, texts, repeats):
    normalized = normalize(pa.array([text * repeats for text in texts]))
    expected = [
        sum(
            count_greedy_phrases(text[offset : offset + LANE_BYTES], reference.encode())
            for offset in range(0, len(text), LANE_BYTES)
        )
        for text in map(np.ndarray.tobytes, normalized.each())
    ]
    model = LanguageModel("any", len(reference), build_automaton(reference.encode()))
    assert count_phrases(normalized, [model]).tolist() == [expected]


def test_handles_edge_cases_and_scores_full_text(spark):
    training_rows = [
        (n, make_random_text(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(10)
    ]
    models = fit_languages(
        create_documents_df(
            spark,
            [*training_rows, (None, None, "zz"), (1, "12", "zz"), (2, "abc", None)],
        )
    )
    assert [model.name for model in models] == ["xx", "yy"]

    mostly_yy_text = f"{make_random_text(1, 20_000, ALPHABETS['xx'])} {make_random_text(2, 150_000, ALPHABETS['yy'])}"
    rows = [
        (1, None),
        (1, ""),
        (None, "12 !?"),
        (3, "Talk"),
        (3, "Talk"),
        (4, mostly_yy_text, "xx"),
        (5, "漢"),
    ]
    predictions = (
        identify_languages(create_documents_df(spark, rows), models)
        .drop("text")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "xx",
        "xx",
        "yy",
    ]
    assert (
        [row.score for row in predictions[:3]] == [0, 0, 0]
        and predictions[5].score == 1
        and predictions[6].score < 0.6
    )
    assert {row.label for row in predictions} == {"mine"}


def test_tie_picks_first_language_and_empty_training_set_gives_undetermined(spark):
    docs = create_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    empty_df = create_documents_df(spark, [])
    assert identify_languages(docs, fit_languages(docs)).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert identify_languages(docs, fit_languages(empty_df)).first().lang_pred == "und"
    assert identify_languages(empty_df, []).isEmpty()


def test_model_size_respects_byte_budget(spark):
    docs = create_documents_df(
        spark, [(i, make_random_text(i, 50), f"l{i % 4}") for i in range(600)]
    )
    assert all(
        900 < model.length < 1_100 for model in fit_languages(docs, model_bytes=4_000)
    )


def test_accuracy_on_held_out_documents(spark):
    predictions = (
        document_languages(spark, get_sample_folder("sf0.01"))
        .toPandas()
        .merge(read_sample_table("documents", "sf0.01"))
    )
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
