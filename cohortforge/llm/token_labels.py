"""Token-level labels, derived from annotated spans or inferred from document-level labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortforge.llm.batches import to_python_list, lengths_to_offsets
from cohortforge.llm.shingles import distinct
from cohortforge.llm.tagger import STEM_TEMPLATES, TOKEN_PATTERN, Tokens

# A stem flags tokens as toxic if its log-likelihood ratio is at least 11 (odds of e**11 against chance) and it is
# at least MIN_LIFT times as frequent in toxic text as in clean text. The full word must reach half that lift.
MIN_SIGNIFICANCE = 11.0
MIN_LIFT = 8.0
# Cap each text's contribution to a stem's count, so that no single text can make the stem significant.
MAX_WORDS_PER_STEM = 3
# A toxic text counts as explained once it contains this many distinct flagged words.
MIN_EXPLANATORY_WORDS = 2


class _StemCounts(NamedTuple):
    """A word-to-stem mapping with distinct word counts per stem: summed over clean texts, and per toxic text."""

    stems: np.ndarray
    in_clean: np.ndarray
    toxic_stems: np.ndarray
    toxic_texts: np.ndarray
    toxic_counts: np.ndarray

    def within(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each stem's count in the toxic texts selected by ``text_mask``."""
        return np.bincount(
            self.toxic_stems,
            self.toxic_counts * text_mask[self.toxic_texts],
            len(self.in_clean),
        )

    def leans(
        self, text_mask: np.ndarray, word_share: float, min_lift: float
    ) -> np.ndarray:
        """Return whether each word's stem reaches ``min_lift`` in the selected texts (``word_share`` of the words)."""
        return (
            self.within(text_mask) / word_share
            >= min_lift * self.in_clean / (1 - word_share)
        )[self.stems]

    def surprises(self, text_mask: np.ndarray, word_share: float) -> np.ndarray:
        """Return whether each word's stem occurs in several selected texts and is significantly over-represented."""
        in_toxic = self.within(text_mask)
        toxic_rate = (in_toxic + 1e-9) / (in_toxic + self.in_clean + 2e-9)
        log_likelihood_ratio = in_toxic * np.log(
            toxic_rate / word_share
        ) + self.in_clean * np.log((1 - toxic_rate) / (1 - word_share))
        return (
            (log_likelihood_ratio >= MIN_SIGNIFICANCE)
            & (toxic_rate > word_share)
            & (in_toxic > MAX_WORDS_PER_STEM)
        )[self.stems]


def spans_to_tags(texts: pa.Array, spans: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that overlap a span of their text. Spans have zero-based ``start`` and ``end``."""
    tags = [np.zeros(0, bool)]
    for text, text_spans in zip(to_python_list(texts), spans.to_pylist()):
        covered = np.zeros(len(text), bool)
        for span in text_spans or ():
            covered[span["start"] : span["end"]] = True
        starts, ends = (
            np.array([match.span() for match in TOKEN_PATTERN.finditer(text)], np.intp)
            .reshape(-1, 2)
            .T
        )
        prefix_sums = lengths_to_offsets(covered)
        tags.append(prefix_sums[ends] > prefix_sums[starts])
    return np.concatenate(tags)


def infer_tags(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Infer which tokens of the toxic texts are toxic, from word and stem frequencies in toxic and clean texts.

    Each iteration removes the texts explained by the flagged words and retests the remainder. This detects
    toxic words in low-resource languages, whose signal would otherwise be masked by the common languages.
    """
    word_text_keys = distinct(
        tokens.texts.values.astype(np.int64) * len(is_toxic) + tokens.texts.owners
    )
    word_ids, text_ids = np.divmod(word_text_keys, max(len(is_toxic), 1))
    words_per_text = np.bincount(text_ids, minlength=len(is_toxic))

    def compute_word_share(text_mask: np.ndarray) -> float:
        return (words_per_text[text_mask].sum() + 1) / (
            words_per_text[text_mask | ~is_toxic].sum() + 2
        )

    stem_counts = [
        _count_stems(template.of(tokens.words), word_ids, text_ids, is_toxic)
        for template in STEM_TEMPLATES
    ]
    # The last stem template is the whole word.
    has_word_lift = stem_counts[-1].leans(
        is_toxic, compute_word_share(is_toxic), MIN_LIFT / 2
    )
    candidate_masks = [
        has_word_lift & counts.leans(is_toxic, compute_word_share(is_toxic), MIN_LIFT)
        for counts in stem_counts
    ]
    is_flagged = np.zeros(len(tokens.words), bool)
    unexplained = is_toxic
    while True:
        for counts, is_candidate in zip(stem_counts, candidate_masks):
            is_flagged |= is_candidate & counts.surprises(
                unexplained, compute_word_share(unexplained)
            )
        explained = unexplained & (
            np.bincount(text_ids, is_flagged[word_ids], len(is_toxic))
            >= MIN_EXPLANATORY_WORDS
        )
        if not explained.any():
            return is_flagged[tokens.texts.values] & np.repeat(
                is_toxic, tokens.texts.lengths
            )
        unexplained = unexplained & ~explained


def _count_stems(
    word_stems: pa.Array,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> _StemCounts:
    """Aggregate stem counts from distinct (word, text) pairs."""
    stem_ids = word_stems.dictionary_encode().indices.to_numpy()
    keys, counts = np.unique(
        stem_ids[word_ids].astype(np.int64) * len(is_toxic) + text_ids,
        return_counts=True,
    )
    pair_stem_ids, pair_text_ids = np.divmod(keys, max(len(is_toxic), 1))
    counts, is_toxic_pair = (
        np.minimum(counts, MAX_WORDS_PER_STEM),
        is_toxic[pair_text_ids],
    )
    in_clean = np.bincount(
        pair_stem_ids, counts * ~is_toxic_pair, stem_ids.max(initial=-1) + 1
    )
    return _StemCounts(
        stem_ids,
        in_clean,
        *(
            column[is_toxic_pair].astype(np.int32)
            for column in (pair_stem_ids, pair_text_ids, counts)
        ),
    )
