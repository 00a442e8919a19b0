"""Ingest medication order files from external clinics, each with its own header layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from cohortforge.functions.text import normalize_name
from cohortforge.session import run_concurrently
from cohortforge.sources import csv_files
from cohortforge.sources.feeds import REQUIRED_COLUMNS
from cohortforge.sources.storage import write_table

REJECT_REASONS = ("malformed", "no_patient", "no_name")


def ingest_orders(files: DataFrame, output: str) -> DataFrame:
    """Load whole order files into medication events, recording every data line as loaded or rejected.

    Writes four tables to ``output``: ``order_lines`` (parsed lines), ``outside_medications`` (loaded
    events), ``order_quarantine`` (the raw text of each rejected line, with its file name and the first
    matching reason in `REJECT_REASONS`) and ``order_report`` (one row per file), and returns the report.
    Orders with a missing or unparseable timestamp are still loaded, and each kind is counted in the report.
    """
    reject_reason = (
        when(col("ragged") | ~col("well_quoted"), "malformed")
        .when(col("member_id").isNull(), "no_patient")
        .when(col("drug_name").isNull(), "no_name")
    )
    parsed = csv_files.add_event_times(
        csv_files.scan_lines(files, REQUIRED_COLUMNS["medication_orders"]), "order_date"
    )
    lines = write_table(
        parsed.withColumn("reason", reject_reason).drop("well_quoted"),
        output,
        "order_lines",
    )
    valid = lines.where(col("reason").isNull()).select(
        col("member_id").alias("patient_id"),
        "event_ts",
        normalize_name("drug_name").alias("medicine"),
        "file_name",
    )
    rejected = lines.where(col("reason").isNotNull()).select(
        "file_name", "reason", "line_text"
    )
    events, _ = run_concurrently(
        files.sparkSession,
        lambda: write_table(valid, output, "outside_medications"),
        lambda: write_table(rejected, output, "order_quarantine"),
    )
    return write_table(_describe_files(files, lines, events), output, "order_report")


def _describe_files(files: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Compute per-file counts in one aggregation over a union of line-, patient- and medication-level rows."""
    loaded_without_ts = col("reason").isNull() & col("event_ts").isNull()
    ts_bounds = F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    metric_dfs = (
        lines.select(
            "file_name",
            coalesce("reason", lit("loaded")).alias("fate"),
            when(loaded_without_ts, col("order_date").isNull()).alias("undated"),
        ),
        events.groupBy("file_name", "patient_id").agg(*ts_bounds),
        events.groupBy("file_name", "medicine").count(),
    )
    combined = files.select("file_name")
    for metric_df in metric_dfs:
        combined = combined.unionByName(metric_df, allowMissingColumns=True)
    return combined.groupBy("file_name").agg(
        count("fate").alias("data_lines"),
        *(count_if(col("fate") == reason).alias(reason) for reason in REJECT_REASONS),
        zeroifnull(F.sum("count")).alias("loaded"),
        count("patient_id").alias("patients"),
        count("medicine").alias("medicines"),
        count_if("undated").alias("undated"),
        count_if(~col("undated")).alias("unreadable_times"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
