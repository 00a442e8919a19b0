"""Tests for reading CSV feeds: header-based column resolution, input splits and corrupt record handling."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest

from cohortforge.errors import InvalidRowsError, MissingColumnError, MissingInputError
from cohortforge.plans.ingest import ingest_files
from cohortforge.sources.csv_splits import CORRUPT_RECORD_COLUMN
from cohortforge.sources.feeds import CsvLayout, parse_csv_feeds, scan_csv_feed
from tests.compare import to_row_counts
from tests.odd_tables import utc, write_csv_feeds
from tests.test_sources import write

LAB_HEADER = "member_id,date_resulted,result_name,numeric_result\n"


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_resolves_columns_by_name_and_preserves_raw_values(spark, tmp_path, zone):
    spark = spark.newSession()
    spark.conf.set("spark.sql.session.timeZone", zone)
    content = (
        "\ufeffDrug_Name,Ward,ORDER_DATE,Member_ID\n"
        '" a,""b""\nc\\",3,2012-01-01T23:30:00-05:00,007\n'
        "#2,,2012-07-01 10:00:00, 8 \n"
        "250.00,,last spring,9\n"
        '5" needle,,2012-07-02,10'
    )
    orders_df = scan_csv_feed(
        spark, write(tmp_path / "orders.csv", content), "medication_orders"
    )
    assert list(
        to_row_counts(
            orders_df.select(
                "member_id",
                "order_date",
                "drug_name",
                "ward",
                f"{CORRUPT_RECORD_COLUMN}.reason",
            )
        )
    ) == [
        ("007", utc(2012, 1, 2, 4, 30), ' a,"b"\nc\\', "3", None),
        (" 8 ", utc(2012, 7, 1, 10), "#2", None, None),
        ("9", None, "250.00", None, "unreadable_time"),
        ("10", utc(2012, 7, 2), '5" needle', None, None),
    ]


def test_registers_feeds_as_views_by_file_base_name(spark, tmp_path):
    write_csv_feeds(tmp_path, {})
    write(tmp_path / "dx-2014.csv", "Encounter_ID,Code_ID\nE1,250.00\n")
    parse_csv_feeds(spark, str(tmp_path), CsvLayout({"encounter_dx": "dx-2014.csv"}))
    assert (
        spark.sql(
            "SELECT code_id FROM `dx-2014` ANTI JOIN encounters USING (encounter_id)"
        ).first()[0]
        == "250.00"
    )


def test_errors_name_the_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="encounters.csv"):
        parse_csv_feeds(spark, str(tmp_path))
    with pytest.raises(MissingColumnError, match="code_id.*dx.csv"):
        scan_csv_feed(
            spark,
            write(tmp_path / "dx.csv", "Encounter_ID,Code\nE1,250\n"),
            "encounter_dx",
        )
    with pytest.raises(MissingColumnError, match="encounter_id"):
        scan_csv_feed(spark, write(tmp_path / "nothing.csv", ""), "encounter_dx")


def test_files_of_one_feed_may_have_different_headers(spark, tmp_path):
    write(tmp_path / "a.csv", "encounter_id,code_id\nE1,250\n")
    write(tmp_path / "b.csv", "\r\ncode_id,rank,encounter_id\r\n401,1,E2\r\n")
    df = scan_csv_feed(spark, str(tmp_path), "encounter_dx")
    assert set(to_row_counts(df.drop(CORRUPT_RECORD_COLUMN))) == {
        ("E1", "250", None),
        ("E2", "401", "1"),
    }


def test_carriage_return_line_endings_must_be_configured(spark, tmp_path):
    path = write(tmp_path / "dx.csv", 'encounter_id,code_id,note\rE1,250,"a\rb"\r')
    with pytest.raises(InvalidRowsError, match="carriage returns"):
        scan_csv_feed(spark, path, "encounter_dx")
    assert scan_csv_feed(spark, path, "encounter_dx", line_end="\r").collect() == [
        ("E1", "250", "a\rb", None)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_file_in_parallel_when_fields_span_split_boundaries(
    spark, tmp_path, line_end
):
    rng, buffer = random.Random(1), io.StringIO()
    notes = [
        "".join(rng.choices('a,"\n\r é', k=rng.choice([1, 5, 60]))) for _ in range(150)
    ]
    rows = [(f"E{i}", note) for i, note in enumerate([*notes, "line\n" * 400, "last"])]
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("encounter_id", "code_id"), *rows]
    )
    path = write(tmp_path / "dx.csv", buffer.getvalue())
    actual_df = scan_csv_feed(session_with_split_size(spark, 300), path, "encounter_dx")
    assert actual_df.rdd.getNumPartitions() > 15
    assert to_row_counts(actual_df) == Counter((*row, None) for row in rows)


@pytest.mark.parametrize("split_bytes", [4_000, 2**27])
@pytest.mark.parametrize(
    "ending",
    ["", 'last,,"Glucose, serum",1\n'],
    ids=["never closed", "closed by another"],
)
def test_unclosed_quote_corrupts_only_its_own_line(
    spark, tmp_path, split_bytes, ending
):
    # The first data line is intentionally malformed.
    valid_lines = "".join(f"p{i},,Glucose,90\n" for i in range(1000))
    path = write(
        tmp_path / "labs.csv", f'{LAB_HEADER}ada,,"Glucose,90\n{valid_lines}{ending}'
    )
    rows = scan_csv_feed(
        session_with_split_size(spark, split_bytes), path, "lab_results"
    ).collect()
    assert (
        len({row.member_id for row in rows} - {None})
        == len(rows) - 1
        == 1000 + bool(ending)
    )
    assert [
        row[CORRUPT_RECORD_COLUMN] for row in rows if row[CORRUPT_RECORD_COLUMN]
    ] == [("labs.csv", "broken_quoting", 'ada,,"Glucose,90')]


def test_quote_unclosed_for_a_megabyte_fails_the_job(spark, tmp_path):
    path = write(
        tmp_path / "labs.csv",
        f'{LAB_HEADER}ada,,"Glucose,90\n' + "ben,,Glucose,90\n" * 100_000,
    )
    with pytest.raises(Exception, match="A quote in labs.csv is not closed"):
        scan_csv_feed(spark, path, "lab_results").collect()


def test_ingest_reports_malformed_lines_and_timestamps_and_fails_in_strict_mode(
    spark, tmp_path
):
    source = write_csv_feeds(tmp_path / "in", {})
    output = str(tmp_path / "out")
    # Intentionally malformed: an unquoted thousands separator and an unsupported date format.
    write(
        tmp_path / "in" / "lab_results.csv",
        f"{LAB_HEADER}ada,,Glucose,1,200\nben,01/05/2012,Glucose,90\n",
    )
    with pytest.raises(
        InvalidRowsError, match="1 unreadable_time in lab_results, 1 wrong_field_count"
    ):
        ingest_files(spark, source, output, strict=True)
    report = ingest_files(spark, source, output).where("event_table = 'labs'").first()
    assert (report.raw_rows, report.rejected_rows, report.loaded_rows) == (2, 1, 1)
    corrupt_lines = dict(
        spark.read.parquet(f"{output}/flawed_lines").select("reason", "text").collect()
    )
    assert (
        corrupt_lines["wrong_field_count"] == "ada,,Glucose,1,200"
        and "01/05/2012" in corrupt_lines["unreadable_time"]
    )
