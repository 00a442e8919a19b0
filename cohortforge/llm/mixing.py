"""Mix sources to target weights using entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Document sampling rates stay as close to 1, in relative entropy, as the per-source word targets
and the copy limit allow. The solution is an exponential tilt,
``rate = min(max_copies, exp(tilt * size))``, with one multiplier per source: upsampling favours
long documents, and downsampling favours short ones. The multipliers are found with Newton's
method on the convex dual, and the rates are then rounded to integer copy counts.

Only aggregates by source and size are shuffled, and no per-source data is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    nullifzero,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cohortforge.errors import FitError
from cohortforge.llm.batches import WORD_PATTERN
from cohortforge.llm.corpus import row_struct
from cohortforge.operators.joins import join_name_lookup
from cohortforge.operators.numbering import add_row_numbers
from cohortforge.sources.storage import Store, materialize, scratch_tables

MAX_NEWTON_STEPS = 100
# Relative tolerance between expected and target word counts. Rounding corrects the residual.
TOLERANCE = 1e-4
# Documents are rounded up in priority buckets, each holding at most about 0.1% of a source's documents.
PRIORITY_BUCKETS_PER_LOG_ODDS = 256
MAX_LOG_ODDS = 16


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix.

    Attributes:
        volume: Output word count, as a multiple of the total input word count.
        max_copies: Maximum number of copies of a single document.
        seed: Random seed that determines which documents are rounded up.
    """

    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "The volume cannot be negative, and at least one copy must be allowed."
            )


def plan_mix(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document. Triggers Spark jobs.

    ``weights`` has ``source`` and ``weight`` columns. Weights of duplicate sources are summed, and
    sources without a positive weight are not sampled. The volume is allocated by weight. Each target
    is capped at ``max_copies`` times the source's word count, and the excess goes to the other sources.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``rate``,
    ``copies`` (the rate rounded up or down) and ``taken`` (words sampled) for every row. A null source
    is treated as a regular source. Null or empty text has size 0 and gets one copy, unless its source's
    target is 0. Rounding is deterministic, and identical for rows with the same source, id and size.
    Other columns are ignored, and empty input produces empty output.
    """
    doc_sizes = materialize(docs.select(*_doc_size_columns()))
    planned = _with_copy_counts(doc_sizes, _fit(doc_sizes, weights, config), config)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return planned.select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        sampled_words,
    )


def mix_documents(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from `plan_mix`. Triggers Spark jobs."""
    with scratch_tables(docs.sparkSession) as store:
        sources = _fit(store(docs.select(*_doc_size_columns())), weights, config)
    planned = _with_copy_counts(
        docs.select(row_struct(), *_doc_size_columns()), sources, config
    )
    return planned.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last. Triggers Spark jobs."""
    sources = docs.select(
        struct(isnull("source").alias("is_null"), "source").alias("order")
    ).distinct()
    weight = get(
        lit([float(weight) for weight in pattern]),
        (col("place") % len(pattern)).cast("int"),
    )
    return add_row_numbers(sources, "order", "place").select(
        "order.source", weight.alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _doc_size_columns() -> list[Column]:
    return [
        col("doc_id"),
        _source_join_key(),
        zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size"),
    ]


def _fit(doc_sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Fit one row of sampling parameters per source, from which copy counts can be derived without a shuffle."""
    with scratch_tables(doc_sizes.sparkSession) as store:
        size_histogram = store(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
        )
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            size_histogram.groupBy("key")
            .agg(
                F.sum("words").alias("source_size"),
                F.min(nullifzero("size")).alias("shortest"),
            )
            .join(source_weights, "key", "left")
            .withColumn("weight", greatest("weight", lit(0.0)))
        )
        tilts = _solve_tilts(
            size_histogram, _with_targets(store(sources), config), config, store
        )
        return materialize(_select_round_up_buckets(doc_sizes, tilts, config))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the remaining volume."""
    capacity = col("source_size") * float(config.max_copies)
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = col("weight") * words_per_weight < capacity
        remaining_volume = F.sum(
            col("source_size") * float(config.volume)
            - when(is_uncapped, 0).otherwise(capacity)
        )
        uncapped_weight = F.sum(when(is_uncapped, col("weight")))
        words, weight, uncapped_count = sources.agg(
            remaining_volume, uncapped_weight, count_if(is_uncapped)
        ).first()
        if not weight or uncapped_count == prev_uncapped_count:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            )
        words_per_weight = max(words_per_weight, words / weight)
        prev_uncapped_count = uncapped_count


def _sampling_rate(config: MixConfig) -> Column:
    exponent = col("tilt") * col("size")
    capped = when(
        exponent >= math.log(config.max_copies), float(config.max_copies)
    ).otherwise(exp(exponent))
    return when(col("target") > 0, capped).otherwise(0.0)


def _solve_tilts(
    size_histogram: DataFrame, sources: DataFrame, config: MixConfig, store: Store
) -> DataFrame:
    """Solve for all sources' tilts with Newton's method, using one aggregation over the histogram per iteration.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal. Steps
    are taken on the log of the expected word count, which is nearly linear in the tilt. A step that would
    leave the bracketing interval falls back to bisection.
    """
    target, tilt = col("target"), col("tilt")
    ratio = try_divide(target, col("source_size"))
    log_max_copies = lit(math.log(config.max_copies))
    state = sources.select(
        "key",
        "source_size",
        "target",
        when(ratio >= config.max_copies, log_max_copies).otherwise(0.0).alias("tilt"),
        (least(log(ratio), lit(0.0)) / col("shortest")).alias("low"),
        (log_max_copies / col("shortest")).alias("high"),
    )
    sampled_words = col("words") * _sampling_rate(config)
    slope = when(tilt * col("size") <= log_max_copies, sampled_words * col("size"))
    agg_exprs = F.sum(sampled_words).alias("expected"), F.sum(slope).alias("slope")
    expected = col("expected")
    converged = F.abs(expected - target) <= target * TOLERANCE
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + log(try_divide(target, expected)) * try_divide(
        expected, col("slope")
    )
    next_tilt = (
        when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_NEWTON_STEPS):
        evaluated = store(
            size_histogram.join(state, "key").groupBy(*state.columns).agg(*agg_exprs)
        )
        if evaluated.where(~converged).isEmpty():
            return evaluated.select("key", "source_size", "target", "tilt")
        state = evaluated.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(*state.columns)
    raise FitError(f"The mix did not settle in {MAX_NEWTON_STEPS} steps.")


def _with_priority_buckets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``rate`` and ``lot``, the document's priority bucket for rounding up (null if the rate is an integer).

    Uses Pareto order sampling (Rosén, 1997): the probability that a document is rounded up is
    close to the fractional part of its rate.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    fraction = nullifzero(col("rate") - floor("rate"))
    log_odds = log(uniform / (1 - uniform)) - log(fraction / (1 - fraction))
    bucket = floor(
        greatest(lit(-MAX_LOG_ODDS), least(log_odds, lit(MAX_LOG_ODDS)))
        * PRIORITY_BUCKETS_PER_LOG_ODDS
    )
    with_rates = join_name_lookup(doc_sizes, sources, "key").withColumn(
        "rate", _sampling_rate(config)
    )
    return with_rates.withColumn("lot", when(fraction.isNotNull(), bucket))


def _select_round_up_buckets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Select each source's buckets to round up: all before ``first_refused``, plus those listed in ``late``.

    Buckets are accepted greedily in priority order if they fit the word budget left after rounding
    down. The smallest rejected bucket is also included if it brings the total closer to the target.
    """
    bucket_totals = (
        _with_priority_buckets(doc_sizes, sources, config)
        .groupBy(*sources.columns, "lot")
        .agg(
            F.sum("size").alias("words"),
            F.sum(floor("rate") * col("size")).alias("certain"),
        )
    )
    queue_entry = when(col("lot").isNotNull(), struct("lot", "words"))
    queues = bucket_totals.groupBy(*sources.columns).agg(
        F.sum("certain").alias("certain"),
        array_sort(collect_list(queue_entry)).alias("queue"),
    )
    null_bucket = lit(None).cast("bigint")
    initial_state = struct(
        (col("target") - col("certain")).alias("left"),
        null_bucket.alias("first_refused"),
        array().cast("array<bigint>").alias("late"),
        lit(None).cast("struct<words: bigint, lot: bigint>").alias("smallest"),
    )

    def merge_bucket(acc: Column, entry: Column) -> Column:
        bucket, words = entry["lot"], entry["words"]
        late_buckets = when(acc["first_refused"].isNull(), acc["late"]).otherwise(
            array_append(acc["late"], bucket)
        )
        accepted = acc.withField("left", acc["left"] - words).withField(
            "late", late_buckets
        )
        rejected = acc.withField(
            "first_refused", coalesce(acc["first_refused"], bucket)
        )
        smallest = least(
            acc["smallest"], struct(words.alias("words"), bucket.alias("lot"))
        )
        return when(words <= acc["left"], accepted).otherwise(
            rejected.withField("smallest", smallest)
        )

    final_state = col("end")
    extra_bucket = when(
        final_state["smallest"]["words"] < 2 * final_state["left"],
        final_state["smallest"]["lot"],
    )
    return queues.withColumn(
        "end", aggregate("queue", initial_state, merge_bucket)
    ).select(
        *sources.columns,
        "end.first_refused",
        array_compact(array_append(final_state["late"], extra_bucket)).alias("late"),
    )


def _with_copy_counts(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    bucket = col("lot")
    rounded_up = (bucket < coalesce("first_refused", bucket + 1)) | array_contains(
        "late", bucket
    )
    return _with_priority_buckets(doc_sizes, sources, config).withColumn(
        "copies", floor("rate") + when(rounded_up, 1).otherwise(0)
    )
