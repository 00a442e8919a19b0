"""End-to-end tests for batch jobs, from CSV files or incremental batches to tables, including crashes and reruns."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from cohortforge.errors import InvalidRowsError, LabelCheckError, MissingInputError
from cohortforge.operators.events import FAMILIES, LAB, MEDICATION, build_feed_events
from cohortforge.operators.vectors import explode_vectors
from cohortforge.plans import cohorts, experiment, feature_store, ingest
from cohortforge.plans.incremental import FeatureTable, LabelTable
from cohortforge.queries import features, loading, outside_files
from cohortforge.queries.clustering import cluster_and_score
from cohortforge.queries.cohorts import COHORT_EVENTS_SQL, COHORT_SIZES_SQL
from cohortforge.queries.phenotyping import LABELS_SQL
from cohortforge.sources import batch_tables
from cohortforge.sources.feeds import Feeds, read_csv_feeds, read_feeds
from cohortforge.sources.lists import read_candidates
from cohortforge.sources.tables import create_small_df
from tests.compare import assert_same_rows, to_row_counts, run_sql
from tests.failures import SimulatedCrash, stop_at
from tests.odd_tables import make_edge_case_tables, utc, write_input_files, write_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_input_files(tmp_path_factory.mktemp("files"), make_edge_case_tables())


@pytest.fixture(scope="module")
def events(spark, source, tmp_path_factory):
    return build_feed_events(
        read_csv_feeds(spark, source, str(tmp_path_factory.mktemp("flaws")))
    )


def read_candidate_lists(spark, source: str, *families: str):
    return read_candidates(
        spark, {family: f"{source}/candidates/{family}.txt" for family in families}
    )


def simulate_partial_write(table_path: Path) -> None:
    """Create the leftover files of an interrupted write."""
    (table_path / "_temporary" / "0").mkdir(parents=True)
    (table_path / "part-00000.parquet").write_bytes(b"PAR1")


def test_ingest_writes_events_and_reconciles_row_counts(spark, source, odd, tmp_path):
    simulate_partial_write(tmp_path / "labs")
    for _ in range(2):
        report = {
            row.event_table: row
            for row in ingest.ingest_files(spark, source, str(tmp_path)).collect()
        }
    tables = {
        "diagnoses": ("encounter_dx", loading.DIAGNOSIS_EVENTS_SQL),
        "labs": ("lab_results", loading.LAB_EVENTS_SQL),
        "medications": ("medication_orders", loading.MEDICATION_EVENTS_SQL),
    }
    for table, (feed, sql) in tables.items():
        expected = run_sql(sql, odd)
        counts = report[table]
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{table}"), expected)
        reject_counts = run_sql(
            f"SELECT rejected_rows FROM ({loading.REJECT_COUNTS_SQL}) WHERE feed = '{feed}'",
            odd,
        )
        assert counts.rejected_rows == sum(reject_counts.column(0).to_pylist())
        assert counts.raw_rows == len(make_edge_case_tables()[feed])
        assert (counts.loaded_rows, counts.patients) == (
            len(expected),
            len(expected["patient_id"].unique()),
        )


def test_quarantine_preserves_full_rejected_rows(spark, tmp_path):
    now = utc(2014, 1, 1)
    pending_lab = ("ada", None, "Glucose", "", "mg/dL", 'to "follow",\nlater', now)
    tables = {
        "lab_results": [pending_lab, pending_lab],
        "encounter_dx": [("E1", "250.00", now)],
    }
    rejects = ingest.quarantine(
        read_feeds(spark, write_tables(tmp_path, tables)), str(tmp_path), strict=True
    )
    assert to_row_counts(rejects.lab_results) == {
        (*pending_lab, "lab_results", "no_result"): 2
    }
    assert to_row_counts(rejects.encounter_dx) == {
        ("E1", "250.00", now, "encounter_dx", "orphan"): 1
    }


def test_strict_ingest_fails_before_writing_event_tables(spark, source, tmp_path):
    with pytest.raises(InvalidRowsError, match="bad_number in lab_results"):
        ingest.ingest_files(spark, source, str(tmp_path), strict=True)
    assert {path.name for path in tmp_path.iterdir()} == {
        "feeds",
        "flawed_lines",
        "quarantine",
    }


def test_labels_are_partitioned_by_cohort(spark, events, odd, tmp_path):
    simulate_partial_write(tmp_path / "labels" / "cohort=case")
    assert_same_rows(
        cohorts.write_labels(events, str(tmp_path)), run_sql(COHORT_SIZES_SQL, odd)
    )
    expected_cases = run_sql(f"SELECT * FROM ({LABELS_SQL}) WHERE label = 1", odd)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/labels/cohort=case"), expected_cases
    )


@pytest.mark.parametrize(
    "labels",
    [[], [("ada", None)], [("ada", 1), ("ada", 1)], [("ada", 1), ("stranger", 2)]],
)
def test_label_validation_rejects_missing_duplicate_and_orphan_labels(spark, labels):
    patients_df = create_small_df(spark, [("ada",)], "patient_id string")
    with pytest.raises(LabelCheckError):
        cohorts.validate_one_label_per_patient(
            create_small_df(spark, labels, "patient_id string, label int"), patients_df
        )


def test_export_overwrites_previous_output(spark, usual, odd, tmp_path):
    for input_dir in (usual, odd):
        columns = cohorts.export_cohorts(
            read_feeds(spark, input_dir), str(tmp_path)
        ).columns
    assert {path.name for path in tmp_path.glob("cohort_events/cohort=*")} == {
        "cohort=case",
        "cohort=control",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cohort_events").select(columns),
        run_sql(COHORT_EVENTS_SQL, odd),
    )


def test_feature_store_contains_families_vocabulary_and_vectors(
    spark, events, odd, tmp_path
):
    simulate_partial_write(tmp_path / "vectors")
    report = (
        feature_store.write_feature_store(events, str(tmp_path))
        .toPandas()
        .set_index("dataset")
    )
    vector_entries = run_sql(features.VECTOR_ENTRIES_SQL, odd)
    lab_features = run_sql(features.LAB_FEATURES_SQL, odd)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/features/family=lab"), lab_features
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/vocabulary"),
        run_sql(features.VOCABULARY_SQL, odd),
    )
    assert_same_rows(
        explode_vectors(spark.read.parquet(f"{tmp_path}/vectors")), vector_entries
    )
    for dataset, pdf in {
        "lab": lab_features.to_pandas(),
        "vectors": vector_entries.to_pandas(),
    }.items():
        expected = [len(pdf), *pdf.iloc[:, :2].nunique(), pdf.value.sum()]
        assert report.loc[dataset].tolist() == pytest.approx(expected)


def test_experiment_fits_each_feature_set_on_its_own_patients(
    spark, source, events, odd, tmp_path
):
    simulate_partial_write(tmp_path / "purity_report")
    experiment.compare_feature_sets(
        events, str(tmp_path), read_candidate_lists(spark, source, *FAMILIES)
    )
    report = spark.read.parquet(f"{tmp_path}/purity_report").collect()
    all_features_purity = dict(
        cluster_and_score(spark, odd).select("algorithm", "purity").collect()
    )
    assert len({row[:2] for row in report}) == len(report) == 4
    for row in report:
        sql = (
            features.PATIENT_FEATURES_SQL
            if row.feature_set == "all"
            else features.CANDIDATE_FEATURES_SQL
        )
        labeled_pdf = run_sql(
            f"SELECT * FROM ({sql}) JOIN ({LABELS_SQL}) USING (patient_id)", odd
        ).to_pandas()
        assert (row.patients, row.features) == (
            labeled_pdf.patient_id.nunique(),
            labeled_pdf.feature.nunique(),
        )
        assert (
            row.largest_class == labeled_pdf.groupby("label").patient_id.nunique().max()
        )
        assert row.largest_class <= row.majority_total <= row.patients
        assert row.purity == round(row.majority_total / row.patients, 5)
        assert row.feature_set == "filtered" or row.purity == round(
            all_features_purity[row.algorithm], 5
        )


def test_staged_pipeline_matches_single_job_report(
    spark, source, events, tmp_path, monkeypatch
):
    store_dir = str(tmp_path / "store")
    candidates = read_candidate_lists(spark, source, *FAMILIES)
    expected = experiment.compare_feature_sets(events, str(tmp_path), candidates)
    with pytest.raises(MissingInputError, match="diagnoses"):
        ingest.read_ingested_events(spark, store_dir)
    ingest.ingest_files(spark, source, store_dir)
    monkeypatch.delattr("cohortforge.sources.feeds.scan_csv_feed")
    cohorts.write_labels(ingest.read_ingested_events(spark, store_dir), store_dir)
    with pytest.raises(MissingInputError, match="vectors"):
        experiment.cluster_stored_vectors(spark, store_dir, store_dir)
    for feature_set, candidate_lists in {"all": None, "filtered": candidates}.items():
        feature_store.write_feature_store(
            ingest.read_ingested_events(spark, store_dir), store_dir, candidate_lists
        )
        report = experiment.cluster_stored_vectors(spark, store_dir, store_dir).drop(
            "samples"
        )
        assert_same_rows(
            report,
            expected.where(col("feature_set") == feature_set).drop("feature_set"),
        )


def test_family_keeps_all_features_without_candidate_list_and_none_with_empty_list(
    spark, source, events, odd, tmp_path
):
    feature_store.write_feature_store(
        events,
        str(tmp_path),
        read_candidate_lists(spark, source, LAB),
        families=[LAB, MEDICATION],
    )
    lab_candidates_sql = (
        f"SELECT entry FROM ({outside_files.CANDIDATES_SQL}) WHERE list_name = 'lab'"
    )
    predicate = (
        f"family = 'diagnosis' OR family = 'lab' AND feature IN ({lab_candidates_sql})"
    )
    sql = f"SELECT patient_id, feature, max(value) AS value FROM ({features.FAMILY_FEATURES_SQL}) WHERE {predicate}"
    assert_same_rows(
        feature_store.read_feature_store(spark, str(tmp_path)),
        run_sql(f"{sql} GROUP BY ALL", odd),
    )


def test_sample_job_scores_every_label_row_of_sampled_patients(
    spark, source, odd, tmp_path
):
    report = experiment.cluster_exported_sample(spark, source, str(tmp_path)).collect()
    sampled_pdf = run_sql(outside_files.SAMPLED_FEATURES_SQL, odd).to_pandas()
    labels_pdf = run_sql(outside_files.EXPORTED_LABELS_SQL, odd).to_pandas()
    class_counts = labels_pdf[
        labels_pdf.patient_id.isin(sampled_pdf.patient_id)
    ].label.value_counts()
    assert sorted(row.algorithm for row in report) == ["gmm", "kmeans"]
    for row in report:
        assert row[1:5] == (
            sampled_pdf.patient_id.nunique(),
            sampled_pdf.feature.nunique(),
            class_counts.sum(),
            class_counts.max(),
        )
        assert row.purity == round(row.majority_total / row.samples, 5)
    assert spark.read.parquet(f"{tmp_path}/malformed/labels").count() == len(
        make_edge_case_tables()["label_lines"]
    ) - len(labels_pdf)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [(FeatureTable, features.FAMILY_FEATURES_SQL), (LabelTable, LABELS_SQL)],
    ids=["features", "labels"],
)
def test_incremental_batches_match_full_load_after_crash_and_replays(
    spark, odd, tmp_path, kind, sql
):
    table = kind(spark, str(tmp_path))
    batches = [
        Feeds(
            *(
                df.where(pmod(F.hash(*df.columns), 3) == bucket)
                for df in read_feeds(spark, odd)
            )
        )
        for bucket in range(3)
    ]
    table.apply(0, batches[0])
    with stop_at("changes", batch=1, finished=False), pytest.raises(SimulatedCrash):
        table.apply(1, batches[1])
    for batch_id in (1, 1, 2, 0):
        table.apply(batch_id, batches[batch_id])
    expected = run_sql(sql, odd)
    assert_same_rows(table.table.read().select(expected.column_names), expected)


def test_single_patient_batch_reads_small_fraction_of_existing_files(
    spark, usual, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(batch_tables.BUCKETS_SETTING, 16)
    table = FeatureTable(session, str(tmp_path))
    feeds = read_feeds(session, usual)
    table.apply(0, feeds)
    encounter = feeds.encounters.where("encounter_id <> '' AND member_id <> ''").first()
    late_batch_dir = write_tables(
        tmp_path / "late",
        {"encounter_dx": [(encounter.encounter_id, "V99", utc(2015, 6, 1))]},
    )

    scanned_files = set()
    original_read_folders = batch_tables.AppendTable.read_folders

    def spy_read_folders(self, folders):
        df = original_read_folders(self, folders)
        scanned_files.update(file for file in df.inputFiles() if "batch=0" in file)
        return df

    monkeypatch.setattr(batch_tables.AppendTable, "read_folders", spy_read_folders)
    table.apply(1, read_feeds(session, late_batch_dir))
    assert (
        0
        < len(scanned_files)
        <= len(list(tmp_path.glob("features/**/batch=0/*/*.parquet"))) / 10
    )
    assert (encounter.member_id, "V99", 1) in to_row_counts(
        table.table.changes(1).select("patient_id", "feature", "events")
    )
