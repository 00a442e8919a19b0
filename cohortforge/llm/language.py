"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest substrings (phrases) found in a language's reference text.
The phrase count times the bits needed to encode a phrase estimates the text's cross-entropy under
that language, and the language with the lowest is predicted. Prediction is a single pass with no shuffle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring, xxhash64

from cohortforge.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    map_texts,
    utf8_bytes,
)
from cohortforge.llm.corpus import sample_texts
from cohortforge.llm.suffix_automaton import PADDING, SuffixAutomaton, build_automaton

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SPACE = ord(" ")
# Parsing is vectorized over lanes of this many bytes. Each lane starts a new phrase for every language.
LANE_BYTES = 256
PASSAGES_PER_REFERENCE = 64

# Map ASCII non-letters to spaces (word separators) and leave all other bytes unchanged.
BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


class LanguageModel(NamedTuple):
    """A language's name, with the length and suffix automaton of its reference text."""

    name: str
    length: int
    automaton: SuffixAutomaton


def fit_languages(
    docs: DataFrame, reference_bytes: int = 2**16, model_bytes: int = 2**22
) -> list[LanguageModel]:
    """Fit one model per language from documents with ``text`` and ``lang``, sorted by language name.

    Each reference text is built from passages of randomly sampled documents. It is capped at both
    ``reference_bytes`` and an equal share of ``model_bytes``, so the total model size is bounded for
    any number of languages. Rows with a null language or no letters are ignored, and duplicates
    count once.
    """
    labelled_docs = docs.where(col("lang").isNotNull())
    byte_budget = min(
        reference_bytes,
        model_bytes // max(labelled_docs.select("lang").distinct().count(), 1),
    )
    passage_length = max(byte_budget // PASSAGES_PER_REFERENCE, 1)
    start = (
        pmod(
            xxhash64("text"), greatest(F.length("text") - passage_length + 1, lit(1))
        ).cast("int")
        + 1
    )
    passages = labelled_docs.select(
        col("lang").alias("label"),
        substring("text", start, passage_length).alias("text"),
    )
    sample = sample_texts(
        passages.where(col("text").rlike(LETTER_PATTERN)), lit(byte_budget)
    )
    schema = "name string, length int, sources array<int>, symbols array<int>, targets array<int>"
    model_table = (
        sample.groupBy("label")
        .applyInArrow(_build_language_model, schema)
        .toArrow()
        .sort_by("name")
    )
    return [
        LanguageModel(
            name.as_py(),
            length.as_py(),
            SuffixAutomaton(*(column.values.to_numpy() for column in edges)),
        )
        for name, length, *edges in zip(*model_table.columns)
    ]


def identify_languages(docs: DataFrame, languages: list[LanguageModel]) -> DataFrame:
    """Add ``lang_pred`` with its ``score`` (0 to 1) and ``bits_per_byte``, computed from the full ``text`` only.

    Returns ``und`` with score 0 and null bits if the text is null or has no letters, or if ``languages``
    is empty. Ties resolve to the first language. All rows are preserved, including duplicates, and
    existing columns with the output names are overwritten.
    """
    # Broadcast the models as plain tuples, since broadcast variables do not ship class definitions.
    models_broadcast = docs.sparkSession.sparkContext.broadcast(
        [(name, length, tuple(edges)) for name, length, edges in languages]
    )

    def make_kernel():
        return partial(
            _identify_batch,
            [
                LanguageModel(name, length, SuffixAutomaton(*edges))
                for name, length, edges in models_broadcast.value
            ],
        )

    prediction = map_texts(
        make_kernel, "lang_pred string, score double, bits_per_byte double"
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def normalize(texts: pa.Array) -> RaggedArray:
    """Convert each text to lower-case UTF-8 bytes, collapsing each run of ASCII non-letters to one space."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    symbols = BYTE_NORMALIZATION_TABLE.take(data)
    keep_mask = symbols != SPACE
    keep_mask[1:] |= symbols[:-1] != SPACE
    keep_mask[offsets[offsets < len(keep_mask)]] = True
    return RaggedArray(
        symbols[keep_mask],
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
    )


def count_phrases(texts: RaggedArray, languages: list[LanguageModel]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per language and one column per normalized text."""
    lane_offsets = lengths_to_offsets(-(-texts.lengths // LANE_BYTES))
    padded = np.full(lane_offsets[-1] * LANE_BYTES, PADDING, np.uint8)
    for start, symbols in zip((lane_offsets * LANE_BYTES).tolist(), texts.each()):
        padded[start : start + len(symbols)] = symbols
    lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
    return np.stack(
        [
            np.diff(
                lengths_to_offsets(language.automaton.count_phrases(lanes))[
                    lane_offsets
                ]
            )
            for language in languages
        ]
    )


def _build_language_model(sample: pa.Table) -> pa.Table:
    reference = normalize(
        pa.array([" ".join(sample.sort_by("draw")["text"].to_pylist())])
    ).values.tobytes()
    edges = {
        name: [column] for name, column in build_automaton(reference)._asdict().items()
    }
    return pa.table(
        {
            "name": sample["label"][:1],
            "length": pa.array([len(reference)], pa.int32()),
            **edges,
        }
    )


def _identify_batch(languages: list[LanguageModel], texts: pa.Array) -> pa.Array:
    labels = pa.array([*(language.name for language in languages), UNDETERMINED])
    is_classifiable = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    label_index = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    entropy = np.zeros(len(texts))
    if is_classifiable.any():
        normalized = normalize(texts.filter(is_classifiable))
        bits_per_phrase = np.log2([[language.length + 1] for language in languages])
        bits = count_phrases(normalized, languages) * bits_per_phrase
        label_index[is_classifiable] = bits.argmin(axis=0)
        # Base-2 softmax: needing one fewer phrase doubles a language's odds.
        score[is_classifiable] = 1 / np.exp2(
            (bits.min(axis=0) - bits) / bits_per_phrase.mean()
        ).sum(axis=0)
        entropy[is_classifiable] = bits.min(axis=0) / normalized.lengths
    columns = [
        labels.take(label_index),
        pa.array(score),
        pa.array(entropy, mask=~is_classifiable),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])
