"""Token tagging with a conditional random field (CRF) over word, affix and neighbouring-word features."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortforge.llm.batches import RaggedArray, slice_by_size, split_words, utf8_bytes
from cohortforge.llm.crf import crf_loss_and_gradients, forward_backward, minimize

# A token is a run of ASCII letters, digits and non-ASCII characters.
TOKEN_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
TOKEN_BYTE_TABLE = np.array(
    [byte if TOKEN_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)],
    np.uint8,
)
# Non-ASCII punctuation to strip from both ends of a token.
PUNCTUATION_MARKS = "¡«»¿–—‘’‚“”„…"

L2_PENALTY = 0.1
MAX_ITERATIONS = 30
TOKENS_PER_BATCH = 2**16


class FeatureTemplate(NamedTuple):
    """A feature defined as characters ``start`` to ``stop`` of the token at relative position ``shift``."""

    shift: int
    start: int
    stop: int | None

    def of(self, words: pa.Array) -> pa.Array:
        """Extract the feature value from each word."""
        is_whole_word = (self.start, self.stop) == (0, None)
        return (
            words
            if is_whole_word
            else pc.utf8_slice_codeunits(words, self.start, self.stop)
        )


STEM_TEMPLATES = tuple(FeatureTemplate(0, 0, stop) for stop in (3, 4, 5, 6, 7, None))
FEATURE_TEMPLATES = (
    *STEM_TEMPLATES,
    FeatureTemplate(0, -4, None),
    FeatureTemplate(-1, 0, None),
    FeatureTemplate(1, 0, None),
)


class Tokens(NamedTuple):
    """Dictionary-encoded texts: a lowercase vocabulary, and each text as a sequence of word IDs."""

    words: pa.Array
    texts: RaggedArray

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask of the tokens that start a text."""
        mask = np.zeros(len(self.texts.values) + 1, bool)
        mask[self.texts.bounds] = True
        return mask[:-1]

    def neighbours(self) -> dict[int, np.ndarray]:
        """Return each token's previous, current and next word ID, keyed by shift, with -1 beyond text boundaries."""
        word_ids = self.texts.values
        is_first = self.is_first
        return {
            -1: np.where(is_first, -1, np.roll(word_ids, 1)),
            0: word_ids,
            1: np.roll(np.where(is_first, -1, word_ids), -1),
        }


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize each text, in the same order as the matches of `TOKEN_PATTERN`."""
    data, offsets = utf8_bytes(texts)
    space_delimited = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(TOKEN_BYTE_TABLE.take(data))
    )
    raw_words, raw_word_ids = split_words(space_delimited)
    words = pc.utf8_trim(
        pc.utf8_lower(raw_words), PUNCTUATION_MARKS
    ).dictionary_encode()
    return Tokens(
        words.dictionary,
        RaggedArray(words.indices.to_numpy()[raw_word_ids.values], raw_word_ids.bounds),
    )


class Tagger(NamedTuple):
    """A fitted CRF: each template's feature vocabulary, and the feature weights followed by four transition weights."""

    features: list[pa.Array]
    weights: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of a positive tag, given its whole text."""
        emissions = _compute_emissions(
            self.weights,
            _lookup_feature_indices(self.features, tokens.words),
            tokens.neighbours(),
        )
        is_first = tokens.is_first
        transitions = self.weights[-4:].reshape(2, 2)
        batch_marginals = [
            forward_backward(emissions[batch], is_first[batch], transitions).marginals
            for batch in _parts(tokens)
        ]
        return np.concatenate([np.zeros(0), *batch_marginals])


def fit_tagger(tokens: Tokens, tags: np.ndarray) -> Tagger:
    """Maximise the L2-penalised likelihood of boolean ``tags``, using features seen on at least two positive tokens."""
    neighbours = tokens.neighbours()
    is_first = tokens.is_first
    batches = _parts(tokens)
    features, support = [], []
    for template in FEATURE_TEMPLATES:
        word_ids = neighbours[template.shift][tags]
        values, counts = pc.value_counts(
            template.of(tokens.words.take(word_ids[word_ids >= 0]))
        ).flatten()
        features.append(values.filter(pc.greater(counts, 1)))
        support.append(counts.filter(pc.greater(counts, 1)).to_numpy())
    feature_indices = _lookup_feature_indices(features, tokens.words)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = _compute_emissions(weights, feature_indices, neighbours)
        transitions = weights[-4:].reshape(2, 2)
        loss = L2_PENALTY / 2 * np.square(weights - initial_weights).sum()
        gradient = L2_PENALTY * (weights - initial_weights)
        token_grads = np.empty(len(tags))
        for batch in batches:
            crf_inputs = emissions[batch], is_first[batch], transitions
            batch_loss, token_grads[batch], transition_grads = crf_loss_and_gradients(
                *crf_inputs, tags[batch]
            )
            loss += batch_loss
            gradient[-4:] += transition_grads.ravel()
        word_grads = {
            shift: np.bincount(word_ids + 1, token_grads, len(tokens.words) + 1)[1:]
            for shift, word_ids in neighbours.items()
        }
        for template, (word_ids, weight_indices) in zip(
            FEATURE_TEMPLATES, feature_indices
        ):
            gradient += np.bincount(
                weight_indices, word_grads[template.shift][word_ids], len(weights)
            )
        return loss, gradient

    counts = np.concatenate([*support, np.full(4, tags.sum() + 1)])
    initial_weights = np.zeros(len(counts))
    initial_weights[-3] = initial_weights[-1] = np.log(
        (tags.sum() + 1) / (len(tags) + 1000)
    )
    return Tagger(
        features, minimize(objective, initial_weights, 1 / counts, MAX_ITERATIONS)
    )


def _parts(tokens: Tokens) -> list[slice]:
    """Split the tokens at text boundaries into batches small enough to fit in the CPU cache."""
    offsets = tokens.texts.bounds
    return [
        slice(offsets[batch.start], offsets[batch.stop])
        for batch in slice_by_size(tokens.texts.lengths, TOKENS_PER_BATCH)
    ]


def _lookup_feature_indices(
    features: list[pa.Array], words: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each template, return the IDs of the words with a known feature and the corresponding weight indices."""
    feature_indices, offset = [], 0
    for template, known_features in zip(FEATURE_TEMPLATES, features):
        indices = (
            pc.index_in(template.of(words), known_features).fill_null(-1).to_numpy()
        )
        feature_indices.append(
            (np.flatnonzero(indices >= 0), indices[indices >= 0] + offset)
        )
        offset += len(known_features)
    return feature_indices


def _compute_emissions(
    weights: np.ndarray,
    feature_indices: list[tuple[np.ndarray, np.ndarray]],
    neighbours: dict[int, np.ndarray],
) -> np.ndarray:
    # The extra last entry is a zero-score sentinel for positions beyond a text boundary (word ID -1).
    word_scores = {
        shift: np.zeros(neighbours[0].max(initial=0) + 2) for shift in neighbours
    }
    for template, (word_ids, weight_indices) in zip(FEATURE_TEMPLATES, feature_indices):
        word_scores[template.shift][word_ids] += weights[weight_indices]
    return sum(scores[neighbours[shift]] for shift, scores in word_scores.items())
