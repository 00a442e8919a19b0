"""Parsing of externally supplied CSV files whose headers may differ from file to file.

The input has one row per file, with ``file_name`` and ``file_text`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    lower,
    nullif,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from cohortforge.functions.csv_text import is_well_quoted, split_fields, split_lines
from cohortforge.functions.numbers import is_decimal, is_integer
from cohortforge.functions.times import epoch_seconds, parse_instant, parse_local_date

LINES_PER_BLOCK = 1_000
BIGINT_DIGITS = 18


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` into a single row holding its name and contents."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("file_text")
    )


def scan_columns(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data line, with the requested columns as raw strings and a ``ragged`` flag.

    Header matching is case-insensitive and uses the first occurrence of a duplicate name. A value is
    null if it is empty, the line is too short or the file lacks the column. ``ragged`` flags lines
    whose field count differs from the header's.
    """
    return scan_lines(files_df, columns).drop("line_text", "well_quoted")


def scan_lines(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `scan_columns`, plus the raw ``line_text`` and a ``well_quoted`` flag covering the line and its header."""
    value_cols = [
        nullif(
            get("fields", array_position("header", name.lower()).cast("int") - 1),
            lit(""),
        ).alias(name)
        for name in columns
    ]
    return (
        _lines(files_df)
        .where(~col("is_header"))
        .select("file_name", *value_cols, "ragged", "line_text", "well_quoted")
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value of each column across all files.

    Also counts values with leading zeros, which a numeric cast would drop. Ragged lines are
    excluded because their fields may be misaligned with the header.
    """
    cells_df = (
        _lines(files_df)
        .where(~col("ragged"))
        .select("*", posexplode("header").alias("position", "column_name"))
        .where(array_position("header", col("column_name")) == col("position") + 1)
    )
    field = nullif(get("fields", "position"), lit(""))
    value = col("value")
    profile_df = (
        cells_df.select(
            "column_name", "is_header", when(~col("is_header"), field).alias("value")
        )
        .groupBy("column_name")
        .agg(
            count_if("is_header").alias("files"),
            count(value).alias("filled_values"),
            bool_and(is_integer(value, BIGINT_DIGITS)).alias("integers"),
            bool_and(is_decimal(value)).alias("decimals"),
            count(parse_instant(value)).alias("instants"),
            count_if(value.rlike(r"\A0[0-9]++\z")).alias("leading_zero_values"),
        )
    )
    inferred_type = (
        when(col("filled_values") == 0, "string")
        .when(col("integers"), "integer")
        .when(col("decimals"), "double")
        .when(col("instants") == col("filled_values"), "timestamp")
        .otherwise("string")
    )
    return profile_df.select(
        "column_name",
        "files",
        "filled_values",
        inferred_type.alias("inferred_type"),
        "leading_zero_values",
    )


def add_event_times(df: DataFrame, column: str) -> DataFrame:
    """Add ``event_ts``, ``written_date`` and ``epoch_seconds``, parsed from an ISO 8601 string column.

    The local date is stored separately from the timestamp because an evening in the Americas can fall
    on the next day in UTC. All three are null unless the string is a valid timestamp with a UTC offset.
    """
    raw_ts = col(column)
    return df.withColumn("event_ts", parse_instant(raw_ts)).withColumns(
        {
            "written_date": when(col("event_ts").isNotNull(), parse_local_date(raw_ts)),
            "epoch_seconds": epoch_seconds("event_ts"),
        }
    )


def _lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per line, with the parsed fields and the file's lowercased header.

    Files are split into blocks and repartitioned before any fields are parsed, so one very
    large file does not cause a straggler task.
    """
    lines = col("lines")
    block_starts = sequence(lit(1), greatest(size(lines), lit(1)), lit(LINES_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice(lines, start, LINES_PER_BLOCK)
    )
    return (
        files_df.select("file_name", split_lines(col("file_text")).alias("lines"))
        .select(
            "file_name",
            get(lines, 0).alias("header"),
            posexplode(blocks).alias("block_no", "block"),
        )
        .repartition("file_name", "block_no")
        .withColumns(
            {
                "header": split_fields(lower("header")),
                "well_quoted": is_well_quoted(col("header")),
            }
        )
        .select(
            "file_name",
            "header",
            "well_quoted",
            "block_no",
            posexplode("block").alias("line_no", "line"),
        )
        .select(
            "file_name",
            "header",
            ((col("block_no") == 0) & (col("line_no") == 0)).alias("is_header"),
            split_fields(col("line")).alias("fields"),
            col("line").alias("line_text"),
            (col("well_quoted") & is_well_quoted(col("line"))).alias("well_quoted"),
        )
        .withColumn("ragged", size("fields") != size("header"))
    )
