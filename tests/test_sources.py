"""Tests for reading CSV feeds, lists and exports, and for the output tables and scratch storage that jobs write."""

from __future__ import annotations

from pathlib import Path

import pytest

from cohortforge.errors import BatchOrderError, MissingSharedDirectoryError
from cohortforge.sources import batch_tables, csv_files, exports, lists, storage
from cohortforge.sources.batch_tables import AppendTable, KeyedTable
from cohortforge.sources.tables import create_small_df
from tests.compare import to_row_counts

COUNT_SCHEMA = "name string, count int"


def write(path: Path, content: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def test_scan_columns_uses_per_file_headers(spark, tmp_path):
    write(tmp_path / "a.csv", "id,drug\n007,x\n")
    write(tmp_path / "b.csv", "DRUG\r\ny,surplus\r\n")
    lines_df = csv_files.scan_columns(
        csv_files.read_whole_files(spark, str(tmp_path)), ["id", "drug"]
    )
    assert set(to_row_counts(lines_df)) == {
        ("a.csv", "007", "x", False),
        ("b.csv", None, "y", True),
    }


def test_scan_columns_preserves_all_lines_across_blocks(spark):
    ids = [str(i) for i in range(3 * csv_files.LINES_PER_BLOCK)]
    file_df = create_small_df(
        spark,
        [("long.csv", "\n".join(["id", *ids]))],
        "file_name string, file_text string",
    )
    assert sorted(
        row.id for row in csv_files.scan_columns(file_df, ["id"]).collect()
    ) == sorted(ids)


def test_read_candidates_handles_mixed_line_endings(spark, tmp_path):
    path = write(tmp_path / "list.txt", 'V77.1\r250\r\nInsulin,"x" \n\n250')
    candidates_df = lists.read_candidates(spark, {"mixed": path})
    assert to_row_counts(candidates_df) == {
        ("mixed", entry): 1 for entry in ("v77.1", "250", 'insulin,"x" ')
    }


def test_read_rules_loads_one_directory_per_phenotype(spark, tmp_path):
    write(tmp_path / "high pressure+" / "include_dx.csv", 'V81.*,"Any, screened"\r\n')
    write(tmp_path / "high pressure+" / "first_rx.csv", '"Salt,Low "\r\n')
    expected_rules = {
        ("high pressure+", "include_dx", "V81.", True, None, None),
        ("high pressure+", "first_rx", "salt,low", False, None, None),
    }
    assert set(to_row_counts(lists.read_rules(spark, str(tmp_path)))) == expected_rules
    write(
        tmp_path / "lab_limits.csv",
        "phenotype,result_name,threshold,is_inclusive\ngout,Urate ,7,true\n",
    )
    lab_limit_rule = ("gout", "lab_limit", "urate", False, 7.0, True)
    assert set(
        to_row_counts(lists.read_rules(spark, str(tmp_path)))
    ) == expected_rules | {lab_limit_rule}


def test_parse_labels_splits_valid_and_malformed_lines(spark, tmp_path):
    # The last three lines are intentionally malformed.
    lines_df = exports.read_lines(
        spark, write(tmp_path / "labels.tsv", '"a\t 02\r\nb\t3\tmore\n\nc\t2.0\n\t1\n')
    )
    records_df, malformed_df = exports.parse_labels(lines_df)
    assert set(to_row_counts(records_df)) == {
        ("labels.tsv", '"a', 2),
        ("labels.tsv", "b", 3),
    }
    assert [row.line_text for row in malformed_df.collect()] == ["", "c\t2.0", "\t1"]


def test_append_table_ignores_uncommitted_batches_and_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNT_SCHEMA)
    storage.write_table(
        create_small_df(spark, [("left by a stopped write", 0)], COUNT_SCHEMA),
        table.path,
        "batch=1",
    )
    assert table.read().isEmpty()
    for count in (1, 2):
        table.append(1, create_small_df(spark, [("a", count)], COUNT_SCHEMA))
    assert to_row_counts(table.read()) == {("a", 1): 1}


@pytest.mark.parametrize("buckets", [1, 16])
def test_keyed_table_supports_time_travel_across_snapshots(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SNAPSHOT", 2)
    session = spark.newSession()
    session.conf.set(batch_tables.BUCKETS_SETTING, buckets)
    table = KeyedTable(session, str(tmp_path), COUNT_SCHEMA, ["name"])
    versions = {0: {}}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {"c": 3}, {}, {"b": 5, "d": 5}], start=1
    ):
        table.upsert(batch_id, create_small_df(session, changes.items(), COUNT_SCHEMA))
        versions[batch_id] = versions[batch_id - 1] | changes
    for batch_id, expected in versions.items():
        assert to_row_counts(table.read(as_of=batch_id)) == dict.fromkeys(
            expected.items(), 1
        )
    assert "changes/batch=1/" not in str(table.read().inputFiles())
    assert KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["name"]).buckets == buckets
    expected_with_old = {("a", None, 1), ("b", 5, 1), ("c", 3, None), ("d", 5, None)}
    assert (
        set(to_row_counts(table.read_with_old("count", as_of=1))) == expected_with_old
    )


def test_snapshot_rewrites_only_changed_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["name"])
    table.upsert(
        1, create_small_df(spark, [(str(i), 0) for i in range(200)], COUNT_SCHEMA)
    )
    table.upsert(2, create_small_df(spark, [("7", 1)], COUNT_SCHEMA))
    assert len(list(tmp_path.glob("snapshots/batch=2/bucket=*"))) == 1
    assert to_row_counts(table.read()) == {(str(i), int(i == 7)): 1 for i in range(200)}


def test_write_export_rejects_unserializable_rows(spark, tmp_path):
    valid_rows = [(" 007 ", '"a", b ', 0.1 + 0.2), ("8", "c", -1.5e300)]
    invalid_rows = {
        ("9\t", "a", 1.0): "separator_in_id",
        ("8", "", 1.0): "empty_feature",
        ("8", "a\rb", 1.0): "separator_in_feature",
        ("8", "d", float("inf")): "value_not_finite",
    }
    features_df = create_small_df(
        spark,
        [*valid_rows, *invalid_rows],
        "patient_id string, feature string, value double",
    )
    labels_df = create_small_df(spark, [("8", 2)], "patient_id string, label int")
    names = exports.ExportNames("y", "x")
    for _ in range(2):
        rejected_df = exports.write_export(labels_df, features_df, str(tmp_path), names)
    parsed_labels, parsed_features = exports.read_export(spark, str(tmp_path), names)
    assert to_row_counts(parsed_features.records.drop("file_name")) == dict.fromkeys(
        valid_rows, 1
    )
    assert to_row_counts(parsed_labels.records.drop("file_name")) == {("8", 2): 1}
    assert {row[:3]: row.reason for row in rejected_df.collect()} == invalid_rows
    with pytest.raises(ValueError, match="plain file names"):
        exports.write_export(
            labels_df, features_df, str(tmp_path), exports.ExportNames("..", "x")
        )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.scratch_tables(spark) as materialize:
        scratch_files = [
            Path(file.removeprefix("file:"))
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert scratch_files and all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)


def test_keyed_table_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["name"])
    df = create_small_df(spark, [("a", 1)], COUNT_SCHEMA)
    table.upsert(20140102, df)
    with pytest.raises(BatchOrderError):
        table.upsert(20140101, df)


def test_materialize_uses_configured_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(storage.CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in storage.materialize(session.range(3)).inputFiles()
    )


def test_make_scratch_folder_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(MissingSharedDirectoryError):
        storage.make_scratch_folder(spark, "test")
