"""Join and grouping helpers that preserve parallelism when keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

# Coalescing to more than the current number of partitions moves no data.
ALL_PARTITIONS = 2**31 - 1
MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 1_000
# The Bloom filter has one 64-bit word per few keys. At its maximum size, more keys only raise the false positive rate.
KEYS_PER_WORD, MAX_SIEVE_WORDS = 8, 2**21


def look_up(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table that was aggregated by the join key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions of ``rows`` across tasks. Splitting requires both sides to come
    directly from a shuffle, which an aggregate on the join key does not: Spark would reuse its
    partitioning and leave the hot key in one task. Coalescing discards that output partitioning.
    Unlike salting, this needs no estimate of which keys are skewed or by how much.
    """
    return rows.join(lookup.coalesce(ALL_PARTITIONS), on, how)


def join_name_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a name list or vocabulary that is cheap to read. Triggers a Spark job to measure its size.

    Event names are low-cardinality and skewed, so broadcasting pays off well above Spark's
    auto-broadcast threshold. Above `MAX_BROADCAST_BYTES` this falls back to `look_up`.
    """
    size_bytes = lookup.agg(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()[0]
    return (
        rows.join(broadcast(lookup), on, how)
        if size_bytes <= MAX_BROADCAST_BYTES
        else look_up(rows, lookup, on, how)
    )


def flag_probable_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a ``flag`` column that is true for all rows matching ``keys``, plus some false positives. Triggers a Spark job.

    The keys, which must be cheap to read, are broadcast as a Bloom filter of bounded size.
    Unflagged rows can skip the shuffle of an exact join.
    """
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    num_words = min(
        keys.agg(approx_count_distinct(key_hash)).first()[0] // KEYS_PER_WORD + 1,
        MAX_SIEVE_WORDS,
    )
    word_index = shiftrightunsigned("_code", 12) % num_words
    bitmask = expr(
        "shiftleft(1L, int(_code & 63)) | shiftleft(1L, int(shiftright(_code, 6) & 63))"
    )
    bloom_filter = (
        keys.select(key_hash.alias("_code"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    joined_df = rows.withColumn("_code", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    return joined_df.select(
        *rows.columns, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag)
    )


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join distinct rows to a lookup table, salting each key in proportion to its row count.

    Use this when each match is expensive to process, so a hot key overloads a task long before
    AQE considers its partition skewed. Only the lookup rows for hot keys are replicated.
    """
    salt_counts = rows.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = salt_counts.where(col("_salts") > 1)
    num_salts = coalesce("_salts", lit(1))
    salted_df = look_up(rows, hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*rows.columns), num_salts)
    )
    replicated_df = look_up(lookup, hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def group_by_patient(rows: DataFrame, *extra_keys: str) -> GroupedData:
    """Group rows that are already unique per patient and name, for collecting into lists.

    Group size is then bounded by the vocabulary size, regardless of the patient's event count.
    Map-side partial aggregation does not shrink lists, so the rows are repartitioned first.
    Results grouped with ``extra_keys`` can be regrouped by patient without a second shuffle.
    """
    return rows.repartition("patient_id").groupBy("patient_id", *extra_keys)
