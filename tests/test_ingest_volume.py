"""Tests for shuffle volume and output size during feed ingestion."""

from __future__ import annotations

import pyarrow.parquet as pq

from cohortforge.operators import quality
from cohortforge.operators.joins import look_up
from cohortforge.plans.ingest import ingest_files
from cohortforge.sources.feeds import read_feeds
from tests.compare import to_row_counts
from tests.odd_tables import utc, write_csv_feeds, write_tables

TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"


def test_matched_codes_are_filtered_out_before_the_orphan_join(
    spark, tmp_path, monkeypatch
):
    encounters = [(f"E{i}", "ada") for i in range(500)] + [("memberless", "")]
    codes = [(f"E{i % 500}", "250") for i in range(2_000)]
    codes += [
        ("lost", "250"),
        ("lost", "250"),
        ("lost", ""),
        ("memberless", "401"),
        ("E1", None),
        (None, "250"),
    ]
    join_input_counts = []
    monkeypatch.setattr(
        quality,
        "look_up",
        lambda df, *args: join_input_counts.append(df.count()) or look_up(df, *args),
    )
    feeds = read_feeds(
        spark, write_tables(tmp_path, {"encounters": encounters, "encounter_dx": codes})
    )
    assert to_row_counts(
        quality.rejected_rows(feeds).encounter_dx.select(
            "encounter_id", "code_id", "reason"
        )
    ) == {
        ("lost", "250", "orphan"): 2,
        ("lost", "", "no_code"): 1,
        ("memberless", "401", "orphan"): 1,
        ("E1", None, "no_code"): 1,
        (None, "250", "no_encounter_id"): 1,
    }
    assert max(join_input_counts) < len(codes) / 10


def test_event_tables_use_int64_timestamps_and_zstd_with_default_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    event_time = utc(2012, 7, 1, 10, 0, 0, 123_456)
    session.conf.unset(TIMESTAMP_TYPE_SETTING)
    source = write_csv_feeds(
        tmp_path / "in",
        {"medication_orders": [("ada", event_time, "Insulin", event_time)]},
    )
    report = ingest_files(session, source, str(tmp_path))
    assert ("medications", 1, 0, 1, 1, event_time, event_time) in to_row_counts(report)
    footers = map(pq.read_metadata, tmp_path.glob("medications/*.parquet"))
    timestamp_columns = [
        footer.row_group(0).column(1) for footer in footers if footer.num_rows
    ]
    assert {
        (column.physical_type, column.compression) for column in timestamp_columns
    } == {("INT64", "ZSTD")}
    assert session.conf.get(TIMESTAMP_TYPE_SETTING, None) is None
