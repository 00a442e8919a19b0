"""Helpers for reading corpus tables, keying and deduplicating rows, and drawing size-bounded samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cohortforge.operators.joins import join_name_lookup
from cohortforge.sources import files
from cohortforge.sources.storage import materialize

# On-disk size of text that is enough to keep one core busy.
BYTES_PER_CORE = 2 * 2**20
BUCKETS_PER_DOUBLING = 16


def read_corpus(
    spark: SparkSession, directory: str, table: str = "documents"
) -> DataFrame:
    """Read ``directory/<table>.parquet``. Tables too small for Spark to split are repartitioned to use idle cores."""
    path = f"{directory}/{table}.parquet"
    df = spark.read.parquet(path)
    num_partitions = files.size(spark, path) // BYTES_PER_CORE + 1
    return (
        df.repartition(num_partitions)
        if 1 < num_partitions <= spark.sparkContext.defaultParallelism
        else df
    )


def row_key() -> Column:
    """Return a join key that identifies a document across scans: its id and the hash of its text.

    Ids may therefore be null or non-unique. Rows with equal keys are treated as duplicates of one row.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def row_struct() -> Column:
    """Pack all columns into a struct so that input column names cannot collide with intermediate ones."""
    return struct("*").alias("row")


def mark_duplicates(
    df: DataFrame,
    group_col: str,
    row_id: Column,
    survivor_agg: Callable[[Column], Column],
) -> DataFrame:
    """Add ``group_size``, ``keep_id`` and ``kept`` to a materialized DataFrame. Triggers Spark jobs.

    ``row_id`` is a struct that is unique per row and has a ``doc_id`` field. The aggregate
    ``survivor_agg`` selects the row to keep. Only groups with more than one row are joined back.
    """
    groups = df.groupBy(group_col).agg(
        count("*").alias("group_size"), survivor_agg(row_id).alias("keeper")
    )
    survivor = coalesce("keeper", row_id)
    return join_name_lookup(
        df, materialize(groups.where(col("group_size") > 1)), group_col, "left"
    ).withColumns(
        {
            "group_size": coalesce("group_size", lit(1)),
            "keep_id": survivor["doc_id"],
            "kept": survivor == row_id,
        }
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents using per-row ``row_key`` and ``kept`` decisions. Triggers Spark jobs.

    Only the keys of dropped rows are joined to the documents. If any row with a given key is
    dropped, at most one row with that key is kept.
    """
    key_flags = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    affected_keys = materialize(key_flags.where(~col("all_stay")))
    keyed_docs = docs.select(row_key(), row_struct())
    kept_docs = join_name_lookup(
        keyed_docs, affected_keys.select("row_key"), "row_key", "left_anti"
    )
    duplicate_keys = affected_keys.where("one_stays").select("row_key")
    if not duplicate_keys.isEmpty():
        kept_docs = kept_docs.union(
            join_name_lookup(
                keyed_docs, duplicate_keys, "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return kept_docs.select("row.*")


def sample_texts(df: DataFrame, max_bytes: Column) -> DataFrame:
    """Sample up to ``max_bytes`` of distinct texts per non-null ``label``. Triggers Spark jobs.

    Texts are selected in hash order, so duplicates count once and the sample is independent of
    ids and partitioning. Texts longer than a quarter of ``max_bytes`` are skipped. Each label's
    cutoff is first found from a histogram of the hashes, so no task sorts more than a sample.
    """
    text_size = octet_length("text")
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    hashed = df.where(
        col("label").isNotNull() & text_size.between(1, max_bytes / 4)
    ).select(
        "label",
        "text",
        text_size.alias("size"),
        text_hash.alias("draw"),
        floor(log2(text_hash + 1.0) * BUCKETS_PER_DOUBLING).alias("rung"),
    )
    label_window = Window.partitionBy("label")
    histogram = (
        hashed.drop("text")
        .distinct()
        .groupBy("label", "rung")
        .agg(F.sum("size").alias("size"))
    )
    cumulative = histogram.withColumn(
        "before", F.sum("size").over(label_window.orderBy("rung")) - col("size")
    )
    cutoffs = materialize(
        cumulative.where(col("before") < max_bytes)
        .groupBy("label")
        .agg(F.max("rung").alias("last_rung"))
    )
    candidates = (
        join_name_lookup(hashed, cutoffs, "label")
        .where(col("rung") <= col("last_rung"))
        .distinct()
    )
    with_running_total = candidates.withColumn(
        "filled", F.sum("size").over(label_window.orderBy("draw"))
    )
    return with_running_total.where(col("filled") <= max_bytes).select(
        "label", "text", "draw"
    )
