"""Remove boilerplate lines that appear on too large a share of a host's pages, using only Spark SQL.

Detection is per host: a licence on every page of one site is boilerplate there, but remains content on
a site that quotes it once. Lines are counted by host and 64-bit hash, with partial aggregation before
the shuffle, so neither a very large host nor a very common line causes skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from cohortforge.llm.corpus import row_struct
from cohortforge.operators.joins import look_up, join_name_lookup
from cohortforge.sources.storage import materialize

MAX_SHARE, MIN_PAGES = 0.05, 3
SPACES = " \t\r\x0b\x0c"
# Each host's boilerplate is hashed into buckets of about this many lines to keep membership checks cheap.
LINES_PER_BUCKET = 256


def drop_boilerplate(
    pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove lines of ``text`` that appear on more than ``max_share`` of their ``host``'s pages.

    A line must also appear on at least ``min_pages`` pages, which protects very small sites. Text is
    split on line feeds and lines are trimmed for comparison; a line counts once per page, and blank
    lines are always kept. Adds ``n_lines`` and ``n_dropped``, overwriting existing columns with
    those names. Triggers Spark jobs.

    Every row counts as a page and is preserved, including duplicates. A null text stays null, has zero
    lines and counts towards its host's page total. Pages with a null host keep all their lines, and
    lines exactly at ``max_share`` are kept. Empty input gives empty output.
    """
    if not 0 < max_share <= 1:
        raise ValueError("The share must be above 0 and at most 1.")
    lines, kept_lines = col("lines"), col("kept")

    def should_keep(line: Column) -> Column:
        bucket = get(
            "buckets", pmod(_hash_line(line), array_size("buckets")).cast("int")
        )
        return ~coalesce(array_contains(bucket, _hash_line(line)), lit(False))

    split_pages = pages.select(row_struct(), "host", split("text", "\n").alias("lines"))
    boilerplate_by_host = materialize(
        _bucket_by_host(find_boilerplate(pages, max_share, min_pages))
    )
    cleaned_pages = join_name_lookup(
        split_pages, boilerplate_by_host, "host", "left"
    ).withColumn("kept", F.filter(lines, should_keep))
    derived_columns = {
        "text": array_join(kept_lines, "\n"),
        "n_lines": zeroifnull(array_size(lines)).cast("bigint"),
        "n_dropped": zeroifnull(array_size(lines) - array_size(kept_lines)).cast(
            "bigint"
        ),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in derived_columns
    ]
    return cleaned_pages.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in derived_columns.items()),
    )


def find_boilerplate(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Return one row per ``host`` and boilerplate ``line_hash``, with its page count (``pages``) and the host total (``host_pages``)."""
    pages_with_host = pages.select("host", "text").where(col("host").isNotNull())
    line_hashes = array_remove(
        array_distinct(transform(split("text", "\n"), _hash_line)), _hash_line(lit(""))
    )
    grouped_lines = pages_with_host.select(
        "host", explode(line_hashes).alias("line_hash")
    ).groupBy("host", "line_hash")
    frequent_lines = grouped_lines.agg(count("*").alias("pages")).where(
        col("pages") >= min_pages
    )
    host_totals = pages_with_host.groupBy("host").agg(count("*").alias("host_pages"))
    return look_up(frequent_lines, host_totals, "host").where(
        col("pages") / col("host_pages") > max_share
    )


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(SPACES)))


def _bucket_by_host(boilerplate: DataFrame) -> DataFrame:
    """Collect bucketed line hashes into one row per host, bounded by average lines per page / ``max_share`` for any host size."""
    with_bucket_count = boilerplate.withColumn(
        "count", ceil(count("*").over(Window.partitionBy("host")) / LINES_PER_BUCKET)
    )
    by_bucket = with_bucket_count.groupBy(
        "host", "count", pmod("line_hash", "count").alias("bucket")
    )
    bucket_map = map_from_entries(collect_list(struct("bucket", "hashes"))).alias(
        "filled"
    )
    host_buckets = (
        by_bucket.agg(collect_list("line_hash").alias("hashes"))
        .groupBy("host", "count")
        .agg(bucket_map)
    )
    buckets = transform(
        sequence(lit(0), col("count") - 1),
        lambda bucket: try_element_at("filled", bucket),
    )
    return host_buckets.select("host", buckets.alias("buckets"))
