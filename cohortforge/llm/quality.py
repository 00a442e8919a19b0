"""Quality rules: plain counts of a text, and its fertility under published tokenizer vocabularies.

Vocabularies were learned from ordinary prose, so markup, shouting, tables and damaged encodings
cost them more tokens per character, more raw bytes, or tokens of less variety. What is ordinary
depends on language and length, so rejection bands are measured on the corpus itself for each.
Texts are read once, and only their measures are stored and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    median,
    min_by,
    percentile,
    posexplode,
    size,
    struct,
    when,
)

from cohortforge.llm.batches import (
    WORD_PATTERN,
    RaggedArray,
    map_texts,
    dictionary_encode_lists,
    cache_per_worker,
    split_words,
)
from cohortforge.llm.corpus import row_key, row_struct
from cohortforge.llm.shingles import HASH_MULTIPLIER, distinct, hash_words, rolling_hash
from cohortforge.llm.vocabularies import Vocabulary, load_vocabulary
from cohortforge.operators.joins import join_name_lookup
from cohortforge.sources.storage import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# The scripts that get bands of their own.
SCRIPTS = (
    "Latin",
    "Arabic",
    "Cyrillic",
    "Devanagari",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Thai",
)
# Each measure, with the least room that its band leaves below and above the median; None for no limit.
METRIC_BOUNDS = {
    "chars_per_token": (0.35, 0.6),
    "byte_fallback_share": (None, 0.05),
    "token_entropy": (0.75, None),
}
# The fewest texts whose quartiles a single outlier cannot move.
MIN_TEXTS_FOR_QUARTILES = 5


@dataclass(frozen=True)
class QualityRules:
    """What a text must meet.

    Attributes:
        vocabulary_paths: SentencePiece ``.model`` or ``.tiktoken`` files that every executor can read.
        min_words: A shorter text fails.
        max_repeat_percent: So does one with more of its words in repeated windows of eight.
        fence: A band reaches this many interquartile ranges beyond the quartiles.
        min_texts: With fewer texts in a length class, a language or script borrows its bands there.
    """

    vocabulary_paths: Sequence[str]
    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 2.5
    min_texts: int = 20

    @property
    def measure_names(self) -> list[str]:
        """Every measure under every vocabulary, as ``<file stem>.<measure>``."""
        return [
            f"{PurePath(path).stem}.{measure}"
            for path in self.vocabulary_paths
            for measure in METRIC_BOUNDS
        ]


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The measures of every whole ``text`` and the verdict on it. Runs jobs when called.

    Returns for each row its ``doc_id``, ``lang`` and main ``script``; ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; ``base_failed`` by length or repetition;
    ``fertility``, a map of the measures; ``reasons``, the measures outside their bands; and ``kept``.

    Bands come from all texts that did not fail, copies counting once. Each of those texts is held to
    the first of these that has enough texts:

    1. The nearest length class of its language or script, starting with its own. The language wins ties.
    2. Its language, and then its script, over all lengths. `QUARTILE_TEXTS` are enough for the script,
       because ordinary prose in one script can lie far outside the bands of another.
    3. The whole corpus in the nearest length class, and then over all lengths, however few its texts.

    A value on the edge of a band is inside. A null or wordless text counts 0 throughout. Repeated rows
    are each judged, other columns are ignored, and an empty table gives an empty one.
    """
    measured = materialize(
        compute_text_metrics(docs, rules).withColumn(
            "base_failed", _fails_base_rules(rules)
        )
    )
    length_class = floor(log2(col("n_words") + 1)).alias("length_class")
    measured = measured.withColumn("stratum", struct("lang", "script", length_class))
    fitted = _fit_outlier_bounds(measured.where(~col("base_failed")), rules)
    chosen = materialize(
        _select_outlier_bounds(measured.select("stratum").distinct(), fitted, rules)
    )
    measured = join_name_lookup(measured, chosen, "stratum", "left")
    band = col("bands")
    names = lit(rules.measure_names).cast("array<string>")
    reasons = F.filter(
        names,
        lambda _, place: ~col("measures")[place].between(
            band[place][0], band[place][1]
        ),
    )
    return measured.select(
        "doc_id",
        "lang",
        "script",
        *COUNT_COLUMNS,
        "base_failed",
        map_from_arrays(names, "measures").alias("fertility"),
        reasons.alias("reasons"),
    ).withColumn("kept", ~col("base_failed") & (size("reasons") == 0))


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns unchanged. Runs jobs when called.

    Only the keys of rejected rows meet the texts. Ids may be null or repeated.
    """
    key = struct(row_key(), "lang")
    judged = evaluate_quality(docs.select(key.alias("doc_id"), "lang", "text"), rules)
    rejected = materialize(
        judged.where(~col("kept")).select(col("doc_id").alias("key")).distinct()
    )
    return join_name_lookup(
        docs.select(key.alias("key"), row_struct()), rejected, "key", "left_anti"
    ).select("row.*")


def compute_text_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Each row's ``doc_id``, ``lang``, counts, ``script`` and ``measures``, in the order of ``measure_names``."""
    paths = list(rules.vocabulary_paths)
    found = map_texts(
        cache_per_worker(
            docs.sparkSession,
            lambda: partial(
                _compute_batch_metrics, [load_vocabulary(path) for path in paths]
            ),
        ),
        ", ".join(
            [
                *(f"{name} bigint" for name in COUNT_COLUMNS),
                "script string",
                "measures array<double>",
            ]
        ),
    )
    return docs.select("doc_id", "lang", found.alias("found")).select(
        "doc_id", "lang", "found.*"
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    words = col("n_words")
    return (words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * words
    )


def _explode_group_levels() -> Column:
    """A row for a stratum's language, its script and the corpus: the ``breadth`` 0, 1 or 2, and the ``group``."""
    own = (
        concat(lit(f"{kind} "), col("stratum")[kind].cast("string"))
        for kind in ("lang", "script")
    )
    return posexplode(array(*own, lit("corpus"))).alias("breadth", "group")


def _fit_outlier_bounds(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Tukey's fences for each group in each length class, and under a null class over all lengths.

    Rounding makes the exact quartiles a small histogram that tasks combine.
    """
    texts = measured.select("stratum", *COUNT_COLUMNS, "measures").distinct()
    margins = list(METRIC_BOUNDS.values()) * len(rules.vocabulary_paths)
    bands = []
    for place, (below, above) in enumerate(margins):
        quartiles = percentile(F.round(col("measures")[place], 2), [0.25, 0.5, 0.75])
        reach = (quartiles[2] - quartiles[0]) * rules.fence
        low = (
            lit(-np.inf)
            if below is None
            else least(quartiles[0] - reach, quartiles[1] - below)
        )
        high = (
            lit(np.inf)
            if above is None
            else greatest(quartiles[2] + reach, quartiles[1] + above)
        )
        bands.append(array(low, high))
    own_class = col("stratum.length_class")
    members = texts.select("stratum", "measures", _explode_group_levels()).where(
        col("group").isNotNull()
    )
    members = members.withColumn("length_class", explode(array(own_class, lit(None))))
    return members.groupBy("group", "length_class").agg(
        count("*").alias("texts"),
        median(own_class).alias("usual_class"),
        array(*bands).alias("bands"),
    )


def _select_outlier_bounds(
    strata: DataFrame, fitted: DataFrame, rules: QualityRules
) -> DataFrame:
    """The ``bands`` that each ``stratum`` is held to, in the order that `judge_quality` gives."""
    pooled = col("length_class").isNull()
    of_corpus = col("group") == "corpus"
    rare_script = col("group").startswith("script ") & (
        col("texts") >= MIN_TEXTS_FOR_QUARTILES
    )
    usable = fitted.where(
        (col("texts") >= rules.min_texts) | (pooled & (rare_script | of_corpus))
    )
    shorter_by = col("usual_class") - col("stratum.length_class")
    bands = []
    for place, name in enumerate(rules.measure_names):
        # Halving a text costs it up to a bit of entropy, which bands from longer texts must allow for.
        allowance = (
            greatest(shorter_by, lit(0)) if name.endswith(".token_entropy") else 0
        )
        bands.append(array(col("bands")[place][0] - allowance, col("bands")[place][1]))
    order = struct(
        of_corpus, pooled, when(~pooled, F.abs(shorter_by)), "breadth", "length_class"
    )
    offers = strata.select("stratum", _explode_group_levels()).join(usable, "group")
    return offers.groupBy("stratum").agg(min_by(array(*bands), order).alias("bands"))


def _compute_batch_metrics(vocabularies: list[Vocabulary], texts: pa.Array) -> pa.Array:
    words, numbered = split_words(texts)
    word_lengths = pc.utf8_length(words).to_numpy()[numbered.values]
    chars = numbered.sums(word_lengths)
    measures = np.hstack(
        [
            _compute_fertility(vocabulary, words, numbered, chars)
            for vocabulary in vocabularies
        ]
    )
    columns = [
        numbered.lengths,
        chars,
        numbered.sums(
            pc.count_substring_regex(words, SYMBOL_PATTERN).to_numpy()[numbered.values]
        ),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, numbered),
        _detect_scripts(words, numbered, word_lengths),
        pa.array(measures.tolist(), pa.list_(pa.float64())),
    ]
    return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "script", "measures"])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    pieces = pc.split_pattern(texts, "\n")
    _, lines = dictionary_encode_lists(
        pieces, pc.match_substring_regex(pieces.flatten(), WORD_PATTERN)
    )
    return lines.lengths - np.bincount(
        distinct(lines.owners << 32 | lines.values) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: pa.Array, texts: RaggedArray) -> np.ndarray:
    """The words of each text that lie in a window which the same text has twice or more."""
    owners = texts.owners
    windows = rolling_hash(hash_words(words)[texts.values], REPEAT_WINDOW)
    starts = np.flatnonzero(owners[: len(windows)] == owners[REPEAT_WINDOW - 1 :])
    keys = windows[starts] + owners[starts].astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    twins = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = starts[order[np.concatenate([twins, twins + 1])]]
    covered = np.zeros(len(owners), bool)
    for step in range(REPEAT_WINDOW):
        covered[repeated + step] = True
    return texts.sums(covered)


def _detect_scripts(
    words: pa.Array, texts: RaggedArray, word_lengths: np.ndarray
) -> pa.Array:
    """The script of the words that hold most of each text's characters."""
    names = [*SCRIPTS, "Other"]
    scripts = np.zeros(len(words), np.intp)
    foreign = np.flatnonzero(
        pc.match_substring_regex(words, r"[^\p{Latin}\p{Common}\p{Inherited}]")
    )
    scripts[foreign] = len(SCRIPTS)
    for number, script in enumerate(SCRIPTS[1:], 1):
        scripts[
            foreign[
                np.flatnonzero(
                    pc.match_substring_regex(words.take(foreign), rf"\p{{{script}}}")
                )
            ]
        ] = number
    cells = texts.owners * len(names) + scripts[texts.values]
    chars = np.bincount(cells, word_lengths, len(texts.lengths) * len(names))
    return pa.array(names).take(chars.reshape(-1, len(names)).argmax(axis=1))


def _compute_fertility(
    vocabulary: Vocabulary, words: pa.Array, texts: RaggedArray, chars: np.ndarray
) -> np.ndarray:
    """Each text's characters per token, share of byte fallbacks, and entropy of its tokens in bits."""
    tokens = vocabulary.encoder.encode(words, texts)
    totals = np.maximum(tokens.lengths, 1)
    kinds, counts = np.unique(tokens.owners << 32 | tokens.values, return_counts=True)
    entropy = (
        np.log2(totals)
        - np.bincount(kinds >> 32, counts * np.log2(counts), len(totals)) / totals
    )
    return np.column_stack(
        [
            chars / totals,
            tokens.sums(vocabulary.is_fallback[tokens.values]) / totals,
            entropy,
        ]
    )
