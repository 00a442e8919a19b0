"""Smoke tests for every CLI command."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from cohortforge.cli import STREAMS, main
from cohortforge.queries.catalog import QUERIES
from cohortforge.queries.outside_files import COLUMN_TYPES_SQL, ORDER_TIMES_SQL
from cohortforge.queries.phenotyping import LABELS_BY_PROFILE_SQL, LABELS_SQL
from cohortforge.sources.feeds import Feeds
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables, write_input_files, write_parquet


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Create a folder with the edge-case tables as batch and streaming inputs, plus one criteria file."""
    folder = tmp_path_factory.mktemp("source")
    tables = make_edge_case_tables()
    for table in (*Feeds._fields, "feature_lines"):
        write_parquet(folder / table / "all.parquet", table, tables[table])
    (folder / "rules" / "pressure").mkdir(parents=True)
    (folder / "rules" / "pressure" / "include_dx.csv").write_text("401.*\n")
    return write_input_files(folder, tables)


def test_query_runs_on_ingested_feeds(spark, source, odd, tmp_path, capsys):
    assert main(["ingest", source, str(tmp_path)], spark) == 0
    assert "medications" in capsys.readouterr().out
    assert (
        main(["query", "phenotype_labels", f"{tmp_path}/feeds", str(tmp_path)], spark)
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/phenotype_labels"), run_sql(LABELS_SQL, odd)
    )


def test_query_writes_malformed_lines_to_output_folder(spark, odd, tmp_path):
    assert main(["query", "load_label_tsv", odd, str(tmp_path)], spark) == 0
    line_numbers_df = spark.read.parquet(
        f"{tmp_path}/load_label_tsv", f"{tmp_path}/malformed/labels"
    ).select("line_no")
    assert sorted(line_numbers_df.collect()) == [
        (line_no,) for line_no, _ in make_edge_case_tables()["label_lines"]
    ]


def test_orders_output_matches_reference_sql(spark, odd, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in make_edge_case_tables()["order_files"]:
        (tmp_path / "in" / name).write_bytes(text.encode())
    assert main(["orders", f"{tmp_path}/in", str(tmp_path)], spark) == 0
    order_lines_df = spark.read.parquet(f"{tmp_path}/order_lines")
    assert_same_rows(
        order_lines_df.drop("drug_name", "ragged", "line_text", "reason"),
        run_sql(ORDER_TIMES_SQL, odd),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/column_types"), run_sql(COLUMN_TYPES_SQL, odd)
    )


def test_label_applies_profile_option(spark, source, odd, tmp_path):
    assert main(["label", source, str(tmp_path), "--profile", "published"], spark) == 0
    expected = run_sql(
        f"SELECT patient_id, published_label AS label FROM ({LABELS_BY_PROFILE_SQL})",
        odd,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/labels").drop("cohort"), expected)


def test_stages_run_sequentially_with_stored_tables_and_custom_file_names(
    spark, source, tmp_path
):
    store_dir = str(tmp_path)
    file_options = ["--labels-file", "classes.txt", "--features-file", "values.txt"]
    commands = [
        ["ingest", source, store_dir],
        ["label", store_dir, store_dir, "--stored"],
        [
            "features",
            store_dir,
            store_dir,
            "--stored",
            "--lab-list",
            f"{source}/candidates/lab.txt",
        ],
        ["cluster", store_dir, store_dir, "--fit-tasks", "2"],
        ["share", store_dir, store_dir, "--stored", *file_options],
        ["sample", store_dir, store_dir, "--one-in", "1", *file_options],
    ]
    assert [main(command, spark) for command in commands] == [0] * len(commands)
    assert (
        spark.read.parquet(f"{store_dir}/purity_report").where("purity > 0").count()
        == 2
    )
    assert spark.read.parquet(
        f"{store_dir}/malformed/features", f"{store_dir}/malformed/labels"
    ).isEmpty()


def test_score_uses_model_saved_by_train(spark, source, tmp_path):
    assert (
        main(
            [
                "train",
                source,
                f"{tmp_path}/model",
                "--clusters",
                "2",
                "--components",
                "4",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(["score", source, str(tmp_path), "--model", f"{tmp_path}/model"], spark)
        == 0
    )
    scores = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert {(row.kmeans_cluster, len(row.point)) for row in scores} == {(0, 4), (1, 4)}


@pytest.mark.parametrize(
    ("command", "options", "table"),
    [
        (
            ["phenotypes"],
            ["--rules", "{source}/rules"],
            "phenotype_labels/phenotype=pressure",
        ),
        (["export"], [], "cohort_events/cohort=control"),
        (["features"], [], "vectors"),
        (["experiment"], ["--diabetes-candidates"], "purity_report"),
        (["sample"], [], "sample_report"),
        (["deliver"], ["--number", "20140101"], "labels/changes/batch=20140101"),
        (["sql", "SELECT DISTINCT units FROM lab_results"], [], "answer"),
    ],
)
def test_command_writes_output_table(spark, source, tmp_path, command, options, table):
    assert (
        main(
            [
                *command,
                source,
                str(tmp_path),
                *(option.format(source=source) for option in options),
            ],
            spark,
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()


@pytest.mark.parametrize("job", STREAMS)
def test_stream_processes_available_files_and_terminates(
    spark, source, odd, tmp_path, job
):
    assert main(["stream", job, source, str(tmp_path), "--tables", odd], spark) == 0
    assert list(tmp_path.glob("checkpoints/*/commits/0"))
    assert not spark.streams.active


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, source, tmp_path, capsys
):
    assert (
        main(
            ["label", source, str(tmp_path), "--file", "lab_results=labs_2014.csv"],
            spark,
        )
        == 1
    )
    assert "labs_2014.csv" in capsys.readouterr().err


def test_every_query_accepts_folder_and_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, query in QUERIES.items():
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "folder"]
        assert query.__doc__ and f"`{name}`" in readme
