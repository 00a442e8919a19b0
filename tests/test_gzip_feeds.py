"""Tests for reading gzipped CSV feeds in a single pass."""

from __future__ import annotations

import gzip

import pytest

from cohortforge.sources import csv_splits
from cohortforge.sources.csv_splits import CORRUPT_RECORD_COLUMN
from cohortforge.sources.feeds import scan_csv_feed
from tests.compare import to_row_counts


def read_code_rows(spark, input_dir):
    df = scan_csv_feed(spark, str(input_dir), "encounter_dx")
    return to_row_counts(
        df.select(
            "encounter_id",
            "code_id",
            f"{CORRUPT_RECORD_COLUMN}.file_name",
            f"{CORRUPT_RECORD_COLUMN}.text",
        )
    )


def test_reads_gzip_files_in_a_single_pass_without_dropping_lines(
    spark, tmp_path, monkeypatch
):
    # The unclosed quote is synthetic test data.
    file_contents = {
        "a 1.csv.gz": '\ufeff\r\ncode_id,encounter_id\r\n"two\nlines",E1\r\n',
        "b 2.csv.gz": 'encounter_id,code_id\nE2,"250\nE3,401',
    }
    for file_name, content in file_contents.items():
        (tmp_path / file_name).write_bytes(gzip.compress(content.encode()))
    monkeypatch.delattr(csv_splits, "survey_splits")
    assert read_code_rows(spark, tmp_path) == {
        ("E1", "two\nlines", None, None): 1,
        (None, None, "b%202.csv.gz", 'E2,"250'): 1,
        ("E3", "401", None, None): 1,
    }


@pytest.mark.parametrize(
    "members",
    [
        [b"\n" * 70_000 + b"encounter_id,code_id\nE1,250\n"],
        [b"encounter_id,co", b"de_id\nE1,250\n"],
    ],
    ids=["after many empty lines", "across two gzip members"],
)
def test_finds_header_beyond_the_start_of_a_gzip_file(spark, tmp_path, members):
    (tmp_path / "a.csv.gz").write_bytes(b"".join(map(gzip.compress, members)))
    assert read_code_rows(spark, tmp_path) == {("E1", "250", None, None): 1}
