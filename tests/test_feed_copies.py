"""Tests for the Parquet copies that jobs create from CSV extracts."""

from __future__ import annotations

import gzip

import pyarrow.parquet as pq

from cohortforge.sources.feeds import REQUIRED_COLUMNS, parse_csv_feeds
from tests.compare import to_row_counts


def test_gzipped_extracts_are_copied_to_zstd_parquet(spark, tmp_path):
    for feed, columns in REQUIRED_COLUMNS.items():
        records = '007,"two\nlines"\n' if feed == "encounter_dx" else ""
        (tmp_path / f"{feed}.csv").mkdir()
        (tmp_path / f"{feed}.csv/a.csv.gz").write_bytes(
            gzip.compress(f"{','.join(columns)}\n{records}".encode())
        )
    feeds, corrupt_df = parse_csv_feeds(
        spark, str(tmp_path), copies=f"{tmp_path}/copies"
    )
    assert to_row_counts(feeds.encounter_dx) == {("007", "two\nlines"): 1}
    assert corrupt_df.isEmpty()
    footers = map(pq.read_metadata, tmp_path.glob("copies/*/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
