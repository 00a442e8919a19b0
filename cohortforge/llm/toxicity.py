"""Toxicity scoring: a conditional random field (CRF) tags toxic tokens, and its marginals are aggregated per document.

The CRF is trained on token labels, which annotated spans provide directly. When only document labels
are available, token labels are inferred first: a token in a toxic document is labelled toxic if it is
significantly overrepresented in toxic documents. The model is fitted on a bounded sample, and scoring
is a single pass without a shuffle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    least,
    length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cohortforge.llm.batches import RaggedArray, lengths_to_offsets, map_texts
from cohortforge.llm.corpus import sample_texts
from cohortforge.llm.crf import minimize
from cohortforge.llm.shingles import hash_words, rolling_hash
from cohortforge.llm.tagger import TOKEN_PATTERN, Tagger, Tokens, fit_tagger, tokenize
from cohortforge.llm.token_labels import infer_tags, spans_to_tags
from cohortforge.operators.joins import join_name_lookup
from cohortforge.sources.storage import scratch_tables

TOXIC_BYTES, CLEAN_BYTES = 3 * 2**20, 6 * 2**20
# Sliding window size, in tokens. Toxic words contribute most to the score when they fall in the same window.
PASSAGE_TOKENS = 256
SCORE_L2_PENALTY = 0.1

SPAN_FIELDS = [
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("probability", pa.float64()),
]
PREDICTION_SCHEMA = "score double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic regression weights that map its aggregated marginals to a score."""

    tagger: Tagger
    score_weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labels_per_class: int = 5_000,
    toxic_bytes: int = TOXIC_BYTES,
    clean_bytes: int = CLEAN_BYTES,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    About ``labels_per_class`` ids are sampled per class to keep the join with the texts small.
    Training reads at most ``toxic_bytes`` and ``clean_bytes`` of those texts, counting duplicates and
    near-duplicates once. Null ids, labels and texts are ignored, and conflicting labels resolve to
    toxic. Without toxic examples, nothing is scored as toxic.
    """
    with scratch_tables(docs.sparkSession) as store:
        doc_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
        doc_labels = store(doc_labels.agg((F.max("toxic") == 1).alias("label")))
        toxic_count, clean_count = doc_labels.agg(
            count_if("label"), count_if(~col("label"))
        ).first()
        bucket = pmod(
            xxhash64("doc_id"),
            when(col("label"), toxic_count).otherwise(clean_count) + 1,
        )
        sampled_docs = store(
            join_name_lookup(
                docs.select("doc_id", "text"),
                doc_labels.where(bucket <= labels_per_class),
                "doc_id",
            )
        )
        sample = sample_texts(
            sampled_docs, when(col("label"), toxic_bytes).otherwise(clean_bytes)
        ).toArrow()
    return _fit(sample, toxic_count, clean_count)


def fit_toxic_spans(
    docs: DataFrame, toxic_bytes: int = TOXIC_BYTES, clean_bytes: int = CLEAN_BYTES
) -> ToxicityModel:
    """Fit a model on each ``text`` and its ``toxic_spans``, a list of ``start`` and ``end`` code point offsets.

    A token is toxic if it overlaps a span, and a text is toxic if it has any span. Training reads at
    most ``toxic_bytes`` and ``clean_bytes`` of the texts, counting duplicates and near-duplicates once.
    Rows with a null text or span list are skipped, spans that are null, empty or out of bounds are
    ignored, and the spans of identical texts are merged.
    """

    def is_valid_span(span: Column) -> Column:
        return (
            span["start"].between(0, least(span["end"], length("text")) - 1)
            & span["end"].isNotNull()
        )

    annotated = docs.select(
        "text", F.filter("toxic_spans", is_valid_span).alias("spans")
    ).dropna()
    annotated = annotated.withColumn("label", size("spans") > 0)
    with scratch_tables(docs.sparkSession) as store:
        toxic_count, clean_count = annotated.agg(
            count_if("label"), count_if(~col("label"))
        ).first()
        sampled_docs = store(
            sample_texts(
                annotated, when(col("label"), toxic_bytes).otherwise(clean_bytes)
            )
        )
        spans = (
            join_name_lookup(
                annotated, sampled_docs.select("text"), "text", "left_semi"
            )
            .select(xxhash64("text").alias("text_hash"), explode("spans").alias("span"))
            .groupBy("text_hash", "span.start")
            .agg(F.max("span.end").alias("end"))
            .groupBy("text_hash")
            .agg(collect_list(struct("start", "end")).alias("spans"))
        )
        sample = sampled_docs.withColumn("text_hash", xxhash64("text")).join(
            spans, "text_hash", "left"
        )
        sample = sample.withColumn("label", col("spans").isNotNull()).toArrow()
    return _fit(sample, toxic_count, clean_count)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``toxic_spans``, computed only from the full ``text``.

    A span is a run of tokens with a toxic probability of at least 0.5. It holds the ``start`` and
    ``end`` code point offsets and the maximum token ``probability``. Surrounding clean text, however
    long, does not dilute a toxic passage. A null or empty text gets the intercept-only score and no
    spans. All rows are kept, identical texts get identical scores, and existing columns with the
    output names are overwritten.
    """
    prediction = _prediction_column(model, with_spans=True)
    return docs.withColumns(
        {"score": prediction["score"], "toxic_spans": prediction["toxic_spans"]}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return docs.where(_prediction_column(model, with_spans=False)["score"] < threshold)


def _fit(sample: pa.Table, toxic_count: int, clean_count: int) -> ToxicityModel:
    model = _fit_sample(
        sample, prevalence=(toxic_count + 0.1) / (toxic_count + clean_count + 1)
    )
    _release_memory()
    return model


def _release_memory() -> None:
    """Release freed Arrow and NumPy memory to the OS. The process would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _fit_sample(sample: pa.Table, prevalence: float) -> ToxicityModel:
    sample = sample.sort_by([("draw", "ascending"), ("label", "descending")])
    tokens = tokenize(sample["text"].combine_chunks())
    novel_indices = _find_novel_texts(tokens)
    tokens = _subset_tokens(tokens, novel_indices)
    is_toxic = sample["label"].to_numpy()[novel_indices]
    if "spans" in sample.column_names:
        tags = spans_to_tags(
            sample["text"].take(novel_indices), sample["spans"].take(novel_indices)
        )
    else:
        tags = infer_tags(tokens, is_toxic)
    _release_memory()
    tagger = fit_tagger(tokens, tags)
    return ToxicityModel(
        tagger,
        _fit_score_weights(
            _build_score_features(tokens, tagger.marginals(tokens)),
            is_toxic,
            prevalence,
        ),
    )


def _find_novel_texts(tokens: Tokens) -> np.ndarray:
    """Return the indices of texts that share at most half of their sampled shingles with earlier texts."""
    shingle_hashes = rolling_hash(hash_words(tokens.words)[tokens.texts.values], 4)
    # Sampling one in eight shingles by hash detects near-duplicates as well as using all of them.
    sampled_positions = np.flatnonzero(shingle_hashes >> np.uint64(61) == 0)
    text_indices = (
        np.searchsorted(tokens.texts.bounds, sampled_positions, side="right") - 1
    )
    _, first_indices, inverse = np.unique(
        shingle_hashes[sampled_positions], return_index=True, return_inverse=True
    )
    votes = np.where(text_indices[first_indices][inverse] == text_indices, 1, -1)
    return np.flatnonzero(
        np.bincount(text_indices, votes, len(tokens.texts.lengths)) >= 0
    )


def _subset_tokens(tokens: Tokens, texts: np.ndarray) -> Tokens:
    word_ids, offsets = tokens.texts.take(texts)
    is_used = np.bincount(word_ids, minlength=len(tokens.words)) > 0
    return Tokens(
        tokens.words.filter(is_used),
        RaggedArray(lengths_to_offsets(is_used).astype(np.int32)[word_ids], offsets),
    )


def _build_score_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return one feature row per text: an intercept and ``log1p`` of three expected toxic token counts.

    The counts are the maximum tokens per window, the maximum distinct words per window, and the
    distinct words overall. Tokens with very low marginals are excluded so that they do not accumulate.
    """
    positions = np.flatnonzero(marginals >= 0.02)
    probabilities = marginals[positions]
    text_indices = np.searchsorted(tokens.texts.bounds, positions, side="right") - 1
    is_first = np.zeros(len(positions), bool)
    is_first[
        np.unique(
            text_indices * len(tokens.words) + tokens.texts.values[positions],
            return_index=True,
        )[1]
    ] = True
    window_ends = np.searchsorted(
        positions,
        np.minimum(positions + PASSAGE_TOKENS, tokens.texts.bounds[text_indices + 1]),
    )
    counts = np.zeros((3, len(tokens.texts.lengths)))
    for window_max, token_weights in zip(
        counts, (probabilities, probabilities * is_first)
    ):
        prefix_sums = np.concatenate([[0], np.cumsum(token_weights)])
        np.maximum.at(
            window_max, text_indices, prefix_sums[window_ends] - prefix_sums[:-1]
        )
    np.add.at(counts[2], text_indices, probabilities * is_first)
    return np.vstack([np.ones(counts.shape[1]), np.log1p(counts)]).T


def _fit_score_weights(
    features: np.ndarray, is_toxic: np.ndarray, prevalence: float
) -> np.ndarray:
    """Fit a logistic regression, reweighting the two classes to their prevalence in the full label set."""
    sample_weights = np.where(
        is_toxic,
        prevalence / max(is_toxic.sum(), 1),
        (1 - prevalence) / max((~is_toxic).sum(), 1),
    ) * len(is_toxic)
    prior = np.array([-4.0, 1.0, 1.0, 1.0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = sample_weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
        gradient = (sample_weights * (_sigmoid(log_odds) - is_toxic)) @ features
        return loss + SCORE_L2_PENALTY / 2 * np.square(
            weights - prior
        ).sum(), gradient + SCORE_L2_PENALTY * (weights - prior)

    return minimize(objective, prior, np.ones(len(prior)), 200)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _prediction_column(model: ToxicityModel, with_spans: bool) -> Column:
    return map_texts(
        lambda: partial(_predict_batch, model, with_spans), PREDICTION_SCHEMA
    )


def _predict_batch(model: ToxicityModel, with_spans: bool, texts: pa.Array) -> pa.Array:
    tokens = tokenize(texts)
    marginals = RaggedArray(model.tagger.marginals(tokens), tokens.texts.bounds)
    # Round away floating-point noise, which depends on a text's position in its batch.
    scores = _sigmoid(
        _build_score_features(tokens, marginals.values) @ model.score_weights
    ).round(9)
    spans: list[list] = [[] for _ in range(len(texts))]
    if with_spans:
        for row in np.flatnonzero(marginals.sums(marginals.values >= 0.5)).tolist():
            spans[row] = _extract_spans(
                texts[row].as_py(),
                marginals.values[marginals.bounds[row] : marginals.bounds[row + 1]],
            )
    columns = [pa.array(scores), pa.array(spans, pa.list_(pa.struct(SPAN_FIELDS)))]
    return pa.StructArray.from_arrays(columns, ["score", "toxic_spans"])


def _extract_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    offsets = [match.span() for match in TOKEN_PATTERN.finditer(text)]
    runs = (
        np.flatnonzero(np.diff(marginals >= 0.5, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        (offsets[start][0], offsets[stop - 1][1], marginals[start:stop].max().round(9))
        for start, stop in runs
    ]
