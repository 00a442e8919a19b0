"""Readers for the four raw clinical feeds, stored as Parquet tables or CSV extracts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from operator import or_
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from cohortforge.errors import MissingColumnError, MissingInputError
from cohortforge.functions.times import parse_utc_time
from cohortforge.session import run_concurrently
from cohortforge.sources import files
from cohortforge.sources.csv_splits import CORRUPT_RECORD_COLUMN, CsvFiles
from cohortforge.sources.storage import (
    COMPRESSION_OPTIONS,
    make_scratch_folder,
    write_table,
)
from cohortforge.sources.tables import SCHEMAS, read_table

# Columns required to load each feed.
REQUIRED_COLUMNS = {
    "encounters": ("encounter_id", "member_id", "encounter_datetime"),
    "encounter_dx": ("encounter_id", "code_id"),
    "lab_results": ("member_id", "date_resulted", "result_name", "numeric_result"),
    "medication_orders": ("member_id", "order_date", "drug_name"),
}

UNREADABLE_TIME = "unreadable_time"


@dataclass(frozen=True)
class CsvLayout:
    """File names and line separator of a data provider's CSV extracts.

    Attributes:
        file_names: File or folder name by feed, overriding the default ``<feed>.csv``.
        line_end: Line separator. A carriage return before the default line feed is ignored.
    """

    file_names: Mapping[str, str] = field(default_factory=dict)
    line_end: str = "\n"

    def file_of(self, feed: str) -> str:
        """Return the name of a feed's file or folder."""
        return self.file_names.get(feed, f"{feed}.csv")


DEFAULT_CSV_LAYOUT = CsvLayout()


class Feeds(NamedTuple):
    """The raw feed DataFrames, before cleaning."""

    encounters: DataFrame
    encounter_dx: DataFrame
    lab_results: DataFrame
    medication_orders: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the feeds belong to."""
        return self.encounters.sparkSession

    def run_each(self, action: Callable[[str, DataFrame], DataFrame]) -> Feeds:
        """Run ``action(feed, df)`` on the four feeds concurrently."""
        return Feeds(
            *run_concurrently(
                self.spark, *(partial(action, *item) for item in self._asdict().items())
            )
        )

    def where(self, condition: Column) -> Feeds:
        """Filter every feed by a condition."""
        return Feeds(*(df.where(condition) for df in self))

    def split_at(self, cutoff: datetime) -> tuple[Feeds, Feeds]:
        """Split the feeds into rows received before the cutoff and rows received at or after it."""
        before_cutoff = col("received_at") < lit(cutoff)
        return self.where(before_cutoff), self.where(~before_cutoff)

    def sql(self, query: str) -> DataFrame:
        """Register each feed as a temporary view under its own name, then run a SQL query."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(query)


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the feeds from the Parquet tables in a folder."""
    return Feeds(*(read_table(spark, folder, feed) for feed in Feeds._fields))


class ParsedFeeds(NamedTuple):
    """Valid rows from CSV extracts, plus the ``feed``, ``file_name``, ``reason`` and ``text`` of each parse error."""

    feeds: Feeds
    flaws: DataFrame


def parse_csv_feeds(
    spark: SparkSession,
    source: str,
    layout: CsvLayout = DEFAULT_CSV_LAYOUT,
    copies: str | None = None,
    whole: bool = True,
) -> ParsedFeeds:
    """Parse the CSV extracts once, stage them as Parquet, and register a view under each file's base name.

    The staged tables are written to ``copies`` (a scratch folder by default) and contain a row of nulls
    for every malformed line. If ``whole`` is false, only the `REQUIRED_COLUMNS` are read.
    """
    copies = copies or make_scratch_folder(spark, "feeds")

    def parse_feed(feed: str) -> tuple[DataFrame, DataFrame]:
        df = scan_csv_feed(
            spark, f"{source}/{layout.file_of(feed)}", feed, layout.line_end, whole
        )
        staged = write_table(df, copies, f"{feed}.parquet", **COMPRESSION_OPTIONS)
        error = col(CORRUPT_RECORD_COLUMN)
        valid = staged.where(
            error["reason"].isNull() | (error["reason"] == UNREADABLE_TIME)
        ).drop(CORRUPT_RECORD_COLUMN)
        base_name = PurePosixPath(layout.file_of(feed)).name.partition(".")[0]
        valid.createOrReplaceTempView(f"`{base_name}`")
        return valid, staged.where(error["reason"].isNotNull()).select(
            lit(feed).alias("feed"), f"{CORRUPT_RECORD_COLUMN}.*"
        )

    feed_dfs, error_dfs = zip(
        *run_concurrently(spark, *(partial(parse_feed, feed) for feed in Feeds._fields))
    )
    return ParsedFeeds(Feeds(*feed_dfs), reduce(DataFrame.union, error_dfs))


def read_csv_feeds(
    spark: SparkSession,
    source: str,
    output: str,
    layout: CsvLayout = DEFAULT_CSV_LAYOUT,
    whole: bool = False,
) -> Feeds:
    """The feeds of `parse_csv_feeds`, with their flaws stored as ``output/flawed_lines``."""
    feeds, errors_df = parse_csv_feeds(spark, source, layout, whole=whole)
    write_table(errors_df, output, "flawed_lines")
    return feeds


def scan_csv_feed(
    spark: SparkSession, path: str, feed: str, line_end: str = "\n", whole: bool = True
) -> DataFrame:
    """Read one feed from a CSV file or folder, returning one row per record. Triggers Spark jobs when called.

    Columns are resolved from each file's header, regardless of order and case, and extra columns are kept
    as strings. Types are explicit, since schema inference would turn the code ``250.00`` into 250.0 and the
    ID ``007`` into 7. A line with malformed quoting or the wrong field count is null in every column except
    `CORRUPT_RECORD_COLUMN`. An unparseable timestamp becomes null, and `CORRUPT_RECORD_COLUMN` then holds
    the raw fields of the otherwise valid row.
    """
    if not files.exists(spark, path):
        raise MissingInputError(
            f"The {feed} feed is missing: there is nothing at {path}."
        )
    csv_files = CsvFiles(spark, path, line_end)
    for file_name, header in (csv_files.headers or {path: ()}).items():
        if missing := [
            column for column in REQUIRED_COLUMNS[feed] if column not in header
        ]:
            raise MissingColumnError(
                f"The {feed} feed lacks the columns {missing} in {file_name}."
            )
    all_columns = dict.fromkeys(
        column for _, header in sorted(csv_files.headers.items()) for column in header
    )
    df = csv_files.read(list(all_columns if whole else REQUIRED_COLUMNS[feed]))

    ts_columns = [
        column for column in df.columns if SCHEMAS[feed].get(column) == "timestamp"
    ]
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    df = df.withColumns(
        {f"_{column}": parse_utc_time(col(column), time_zone) for column in ts_columns}
    )
    has_bad_ts = reduce(
        or_,
        (col(column).isNotNull() & col(f"_{column}").isNull() for column in ts_columns),
        lit(False),
    )
    raw_json = to_json(struct(*dict.fromkeys([*REQUIRED_COLUMNS[feed], *ts_columns])))
    error_fields = lit(PurePosixPath(path).name).alias("file_name"), lit(
        UNREADABLE_TIME
    ).alias("reason")
    error = when(has_bad_ts, struct(*error_fields, raw_json.alias("text"))).otherwise(
        col(CORRUPT_RECORD_COLUMN)
    )
    typed_df = df.withColumns(
        {CORRUPT_RECORD_COLUMN: error}
        | {column: col(f"_{column}") for column in ts_columns}
    )
    return typed_df.drop(*(f"_{column}" for column in ts_columns))
