"""Tests for the CRF against brute-force enumeration, and for toxicity on held-out texts. Toxic words are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from cohortforge.llm.crf import crf_loss_and_gradients, forward_backward
from cohortforge.llm.queries import document_toxicity
from cohortforge.llm.tagger import tokenize
from cohortforge.llm.token_labels import infer_tags
from cohortforge.llm.toxicity import (
    drop_toxic,
    fit_toxic_spans,
    fit_toxicity,
    score_toxicity,
)
from cohortforge.sources.tables import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    make_random_text,
    get_sample_folder,
    read_sample_table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
ANNOTATION_SCHEMA = "text string, toxic_spans array<struct<start: bigint, end: bigint>>"
TOXIC_WORDS = ["zqoof", "wxürg", "jyvv"]


@pytest.fixture
def chain() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    return (
        rng.normal(0, 2, 11),
        np.isin(np.arange(11), [0, 1, 7]),
        rng.normal(0, 2, (2, 2)),
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_training_text(doc_id: int) -> str:
        words = make_random_text(doc_id, 60).split()
        rng = random.Random(doc_id)
        for _ in range(3 * (doc_id % 5 == 0)):
            words[rng.randrange(60)] = rng.choice(TOXIC_WORDS)
        return " ".join(words)

    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (0, 0),
        (None, 1),
        (300, 1),
        (301, None),
    ]
    return fit_toxicity(
        create_documents_df(spark, [*map(make_training_text, range(300)), None, "x"]),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )


def test_marginals_and_likelihood_match_brute_force_enumeration(chain):
    emissions, is_first, transitions = chain
    paths = np.array(list(product((0, 1), repeat=11)))
    scores = paths @ emissions + transitions[
        np.roll(paths, 1, axis=1) * ~is_first, paths
    ].sum(axis=1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert_allclose(forward_backward(*chain).marginals, probabilities @ paths)
    assert_allclose(
        crf_loss_and_gradients(*chain, paths[717] == 1)[0], -np.log(probabilities[717])
    )


def test_gradients_match_finite_differences(chain):
    emissions, is_first, transitions = chain
    tags = np.arange(11) % 3 > 0
    loss, emission_grad, transition_grad = crf_loss_and_gradients(*chain, tags)
    perturbed_losses = [
        crf_loss_and_gradients(
            emissions + delta[:11],
            is_first,
            transitions + delta[11:].reshape(2, 2),
            tags,
        )[0]
        for delta in np.eye(15) / 1e6
    ]
    assert_allclose(
        (np.array(perturbed_losses) - loss) * 1e6,
        [*emission_grad, *transition_grad.ravel()],
        atol=1e-4,
    )


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    emissions = np.random.default_rng(1).choice([-500.0, 500.0], 100_001)
    marginals = forward_backward(
        emissions, np.arange(len(emissions)) == 0, np.array([[5.0, -9], [-5, 9]])
    ).marginals
    assert_allclose(marginals, emissions > 0, atol=1e-3)


def test_detects_toxic_spans_anywhere_in_text(spark, model):
    toxic_text = "😀 you Zqoof, “wxürg” and JYVV!"
    texts = [
        toxic_text,
        f"{make_random_text(1000, 100_000)} {toxic_text}",
        make_random_text(1000, 100_000),
    ]
    result = score_toxicity(create_documents_df(spark, texts), model).collect()
    assert [row.score >= 0.5 for row in result] == [True, True, False]
    for row in result[:2]:
        flagged_text = " ".join(
            row.text[span.start : span.end] for span in row.toxic_spans
        )
        assert flagged_text.replace(",", "") == "Zqoof “wxürg” JYVV"


def test_keeps_edge_case_rows_and_drops_all_toxic_duplicates(spark, model):
    docs_df = create_documents_df(
        spark, [(1, None), (None, ""), (2, "!?"), *[(3, "jyvv so jyvv a zqoof")] * 2]
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:3]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean"]
)
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    docs_df = create_documents_df(spark, [make_random_text(0, 5_000), "zqoof"])
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    )
    assert all(0 <= row.score < 0.1 for row in scores_df.collect())


def test_classifies_held_out_documents(spark):
    result = (
        document_toxicity(spark, get_sample_folder("sf0.1"))
        .toPandas()
        .merge(read_sample_table("labels", "sf0.1"))
    )
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_infers_rare_language_toxic_words_after_accounting_for_common_ones():
    texts = [
        f"{make_random_text(seed, 60)} {' '.join(TOXIC_WORDS) * (seed < 40)}"
        for seed in range(200)
    ]
    texts += [
        f"{make_random_text(200, 60)} qqxxa qqxxb",
        f"{make_random_text(201, 60)} qqxxc qqxxd",
        f"{make_random_text(202, 60)} kkwa kkwb kkwc kkwd",
    ]
    is_toxic = ~np.isin(np.arange(len(texts)), range(40, 200))
    tokens = tokenize(pa.array(texts))
    tagged_words = tokens.words.take(tokens.texts.values[infer_tags(tokens, is_toxic)])
    assert set(tagged_words.to_pylist()) == {
        *TOXIC_WORDS,
        "qqxxa",
        "qqxxb",
        "qqxxc",
        "qqxxd",
    }


def test_learns_context_dependent_toxicity_from_annotated_spans(spark):
    rows = [
        (None, []),
        ("", [(0, 1)]),
        ("unread", None),
        ("odd spans", [None, (3, 3), (-1, 4), (50, 60), (0, None)]),
    ]
    for seed in range(40):
        prefix = f"😀 {make_random_text(seed, 20)} you "
        suffix = make_random_text(100 + seed, 20)
        rows += [
            (f"{prefix}zqoof jyvv {suffix}", [(len(prefix), len(prefix) + 10)])
        ] * 2
        rows += [
            (
                f"{make_random_text(200 + seed, 20)} jyvv {make_random_text(300 + seed, 9)} zqoof {make_random_text(400 + seed, 9)}",
                [],
            )
        ]
    model = fit_toxic_spans(
        with_clashing_columns(create_small_df(spark, rows, ANNOTATION_SCHEMA))
    )
    result = score_toxicity(
        create_documents_df(
            spark, ["so you zqoof jyvv there", "a jyvv and a zqoof too"]
        ),
        model,
    ).collect()
    assert [[(span.start, span.end) for span in row.toxic_spans] for row in result] == [
        [(7, 17)],
        [],
    ]
    assert [row.score >= 0.5 for row in result] == [True, False]


def test_scores_are_low_without_annotations(spark):
    model = fit_toxic_spans(create_small_df(spark, [], ANNOTATION_SCHEMA))
    assert (
        score_toxicity(create_documents_df(spark, ["zqoof"]), model).first().score < 0.1
    )
