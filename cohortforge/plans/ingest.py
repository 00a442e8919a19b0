"""Ingest the raw feeds into event tables and quarantine rejected rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from cohortforge.errors import InvalidRowsError
from cohortforge.operators.events import (
    clean_labs,
    clean_medications,
    join_diagnoses,
    union_events,
)
from cohortforge.operators.quality import (
    ORPHAN,
    count_feed_rows,
    count_rejects,
    rejected_rows,
)
from cohortforge.session import run_concurrently
from cohortforge.sources.feeds import (
    UNREADABLE_TIME,
    DEFAULT_CSV_LAYOUT,
    CsvLayout,
    Feeds,
    parse_csv_feeds,
)
from cohortforge.sources.storage import (
    COMPRESSION_OPTIONS,
    compact_times,
    read_completed_table,
    write_table,
)

# Pending lab results and codes whose encounter has not arrived yet are expected, even in strict mode.
EXPECTED_REJECT_REASONS = ("no_result", ORPHAN)


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    layout: CsvLayout = DEFAULT_CSV_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV feeds in ``source`` into ``diagnoses``, ``labs`` and ``medications`` in ``output``.

    The files are parsed once, into Parquet copies under ``output/feeds`` that the built-in queries
    can read. Also writes ``quarantine`` (rejected rows), ``flawed_lines`` (malformed lines and lines
    with an unparseable timestamp) and ``ingest_report`` (one row of counts per event table), and
    returns the report. In strict mode, parse errors or invalid rows fail the load before any event
    table is written.
    """
    write_compressed = partial(write_table, **COMPRESSION_OPTIONS)
    with compact_times(spark):
        feeds, parse_errors = parse_csv_feeds(
            spark, source, layout, copies=f"{output}/feeds"
        )
        parse_errors, rejects = run_concurrently(
            spark,
            lambda: write_compressed(parse_errors, output, "flawed_lines"),
            lambda: quarantine(feeds, output, strict),
        )
        if strict:
            _raise_on_invalid_rows(
                parse_errors.groupBy("feed", "reason").count(), f"{output}/flawed_lines"
            )
        diagnoses, labs, medications = run_concurrently(
            spark,
            lambda: write_compressed(
                join_diagnoses(feeds.encounters, feeds.encounter_dx),
                output,
                "diagnoses",
            ),
            lambda: write_compressed(clean_labs(feeds.lab_results), output, "labs"),
            lambda: write_compressed(
                clean_medications(feeds.medication_orders), output, "medications"
            ),
        )
    malformed = parse_errors.where(col("reason") != UNREADABLE_TIME)
    tables_by_feed = {
        "encounter_dx": ("diagnoses", diagnoses),
        "lab_results": ("labs", labs),
        "medication_orders": ("medications", medications),
    }
    summaries = (
        _describe_event_table(
            *table,
            getattr(feeds, feed),
            getattr(rejects, feed),
            malformed.where(col("feed") == feed),
        )
        for feed, table in tables_by_feed.items()
    )
    return write_table(reduce(DataFrame.union, summaries), output, "ingest_report")


def read_ingested_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the event tables written by `ingest_files`, as input for downstream jobs."""
    return union_events(
        **{
            name: read_completed_table(spark, folder, name)
            for name in ("diagnoses", "medications", "labs")
        }
    )


def quarantine(feeds: Feeds, output: str, strict: bool = False) -> Feeds:
    """Write each feed's rejected rows to ``output/quarantine/<feed>`` and return them.

    In strict mode, raises `InvalidRowsError` after writing if any reason is not in `EXPECTED_REJECT_REASONS`.
    """
    rejects = rejected_rows(feeds).run_each(
        lambda feed, df: write_table(df, f"{output}/quarantine", feed)
    )
    if strict:
        _raise_on_invalid_rows(
            count_rejects(rejects).where(~col("reason").isin(*EXPECTED_REJECT_REASONS)),
            f"{output}/quarantine",
        )
    return rejects


def validate_feeds(feeds: Feeds, output: str, strict: bool = False) -> DataFrame:
    """Quarantine rejected rows and return their counts by feed and reason, with each feed's total row count."""
    counts = count_rejects(quarantine(feeds, output, strict))
    return counts.join(count_feed_rows(feeds), "feed")


def _raise_on_invalid_rows(counts: DataFrame, path: str) -> None:
    if error_counts := sorted(counts.collect()):
        summary = ", ".join(
            f"{row_count} {reason} in {feed}"
            for feed, reason, row_count in error_counts
        )
        raise InvalidRowsError(f"Invalid rows: {summary}. They are in {path}.")


def _describe_event_table(
    name: str,
    events: DataFrame,
    raw: DataFrame,
    rejects: DataFrame,
    malformed: DataFrame,
) -> DataFrame:
    event_stats = events.agg(
        count("*").alias("loaded_rows"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    # Count distinct patients separately so that only IDs are shuffled, without a count and two timestamps each.
    patient_count = events.agg(count_distinct("patient_id")).scalar()
    return event_stats.select(
        lit(name).alias("event_table"),
        raw.select()
        .union(malformed.select())
        .agg(count("*"))
        .scalar()
        .alias("raw_rows"),
        rejects.select()
        .union(malformed.select())
        .agg(count("*"))
        .scalar()
        .alias("rejected_rows"),
        "loaded_rows",
        patient_count.alias("patients"),
        "first_ts",
        "last_ts",
    )
