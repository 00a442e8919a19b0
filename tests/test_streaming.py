"""Tests that each streaming job matches the equivalent batch query after a mid-batch failure and restart."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cohortforge.ml.model import ClusterModel
from cohortforge.operators.profiles import Patients
from cohortforge.operators.quality import find_invalid_rows
from cohortforge.queries import loading
from cohortforge.queries.features import (
    FAMILY_FEATURES_SQL,
    PATIENT_FEATURES_SQL,
    patient_features,
)
from cohortforge.queries.outside_files import EXPORTED_FEATURES_SQL
from cohortforge.queries.phenotyping import (
    IS_ABNORMAL,
    LABELS_SQL,
    LAB_THRESHOLD,
    NAMED_LABS_SQL,
)
from cohortforge.sources.feeds import Feeds, read_feeds
from cohortforge.sources.tables import read_table
from cohortforge.streaming.aggregates import AbnormalLabMonitor, FeatureStream
from cohortforge.streaming.clusters import ClusterScoring, OnlineKMeans
from cohortforge.streaming.ingest import DiagnosisIngest, LabIngest
from cohortforge.streaming.labels import LabelStream
from cohortforge.streaming.runner import read_arrivals, await_termination
from tests.compare import assert_same_rows, to_row_counts, run_sql
from tests.failures import stop_at
from tests.matrices import components, build_feature_matrix, standardize
from tests.odd_tables import make_edge_case_tables, utc, write_parquet, write_tables

parametrize_batch_finished = pytest.mark.parametrize(
    "finished", [False, True], ids=["unfinished", "finished"]
)


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory) -> Callable[[str], DataFrame]:
    """Return a function that streams an edge-case table as three micro-batches, not ordered by event time."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    tables = make_edge_case_tables()
    for table in (*Feeds._fields, "feature_lines"):
        for part in range(3):
            write_parquet(
                input_dir / table / f"{part}.parquet", table, tables[table][part::3]
            )
    return partial(read_arrivals, spark, str(input_dir), files_per_batch=1)


def expected_diagnoses_within_max_wait() -> Counter:
    tables = make_edge_case_tables()
    return Counter(
        (encounter_id, patient_id, event_ts, code)
        for encounter_id, patient_id, event_ts, encounter_load_time in tables[
            "encounters"
        ]
        for dx_encounter_id, code, dx_load_time in tables["encounter_dx"]
        if encounter_id and patient_id and code and encounter_id == dx_encounter_id
        if abs(dx_load_time - encounter_load_time) <= timedelta(days=30)
    )


def stop_and_resume(job, *inputs, table: str, finished: bool) -> None:
    with stop_at(table, batch=1, finished=finished), pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        await_termination(job.start(*inputs))
    await_termination(job.start(*inputs))


@parametrize_batch_finished
def test_lab_ingest_stores_or_quarantines_each_row_exactly_once(
    spark, arriving, odd, tmp_path, finished
):
    job = LabIngest(spark, str(tmp_path))
    stop_and_resume(job, arriving("lab_results"), table="labs", finished=finished)
    assert_same_rows(job.events(), run_sql(loading.LAB_EVENTS_SQL, odd))
    assert_same_rows(
        job.quarantine(),
        find_invalid_rows(read_table(spark, odd, "lab_results"), "lab_results"),
    )
    assert job.events().count() + job.quarantine().count() == len(
        make_edge_case_tables()["lab_results"]
    )


@parametrize_batch_finished
def test_diagnosis_ingest_joins_codes_to_encounters_in_any_arrival_order(
    spark, arriving, tmp_path, finished
):
    job = DiagnosisIngest(spark, str(tmp_path))
    stop_and_resume(
        job,
        arriving("encounters"),
        arriving("encounter_dx"),
        table="diagnoses",
        finished=finished,
    )
    assert to_row_counts(job.diagnoses()) == expected_diagnoses_within_max_wait()


def test_incremental_runs_join_rows_loaded_up_to_thirty_days_apart(spark, tmp_path):
    job = DiagnosisIngest(spark, str(tmp_path / "out"))
    tables = make_edge_case_tables()
    feeds = ("encounters", "encounter_dx")
    for run_index, load_time in enumerate(
        sorted({row[-1] for row in tables["encounter_dx"]})
    ):
        for feed in feeds:
            rows = [row for row in tables[feed] if row[-1] == load_time]
            write_parquet(tmp_path / feed / f"{run_index}.parquet", feed, rows)
        await_termination(
            job.start(*(read_arrivals(spark, str(tmp_path), feed) for feed in feeds))
        )
    assert to_row_counts(job.diagnoses()) == expected_diagnoses_within_max_wait()


@parametrize_batch_finished
def test_label_stream_retains_evidence_across_batches(
    spark, arriving, odd, tmp_path, monkeypatch, finished
):
    monkeypatch.setattr("cohortforge.streaming.labels.SCANS_BEFORE_BUCKETING", 1)
    job = LabelStream(spark, str(tmp_path))
    inputs = [read_table(spark, odd, "encounters"), *map(arriving, Feeds._fields[1:])]
    stop_and_resume(job, *inputs, table="labels/changes", finished=finished)
    assert_same_rows(job.labels(), run_sql(LABELS_SQL, odd))
    assert not job.table.compared_with(0).where("old_label < 3 AND label = 3").isEmpty()


@parametrize_batch_finished
def test_feature_stream_does_not_double_count_events(
    spark, arriving, odd, tmp_path, finished
):
    job = FeatureStream(spark, str(tmp_path))
    inputs = [arriving("lab_results"), arriving("medication_orders")]
    stop_and_resume(job, *inputs, table="features/changes", finished=finished)
    assert_same_rows(
        job.features(),
        run_sql(f"FROM ({FAMILY_FEATURES_SQL}) WHERE family <> 'diagnosis'", odd),
    )


@parametrize_batch_finished
def test_late_results_update_aggregates_for_their_event_date(
    spark, arriving, odd, tmp_path, finished
):
    job = AbnormalLabMonitor(spark, str(tmp_path))
    stop_and_resume(
        job, arriving("lab_results"), table="days/changes", finished=finished
    )
    expected_sql = f"""
        SELECT make_timestamp(epoch_us(event_ts))::DATE AS result_day, name AS result_name, count(*) AS results,
               count(*) FILTER ({IS_ABNORMAL}) AS abnormal, abnormal / results AS abnormal_share
        FROM ({NAMED_LABS_SQL}) WHERE event_ts IS NOT NULL AND {LAB_THRESHOLD} IS NOT NULL GROUP BY result_day, name
    """
    assert_same_rows(job.days(), run_sql(expected_sql, odd))


def test_file_with_year_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    job = LabIngest(spark, str(tmp_path / "out"))
    for patient_id, file_age in (
        ("ada", timedelta(0)),
        ("ben", timedelta(days=365)),
        ("cy", timedelta(0)),
    ):
        path = tmp_path / "lab_results" / f"{patient_id}.parquet"
        write_parquet(path, "lab_results", [(patient_id, None, "HbA1c", "5.5")])
        os.utime(path, (path.stat().st_mtime - file_age.total_seconds(),) * 2)
        await_termination(job.start(read_arrivals(spark, str(tmp_path), "lab_results")))
    assert sorted(row.patient_id for row in job.events().collect()) == [
        "ada",
        "ben",
        "cy",
    ]


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    job = AbnormalLabMonitor(spark, str(tmp_path / "out"))
    event_ts = utc(2014, 1, 1)
    write_parquet(
        tmp_path / "lab_results" / "first.parquet",
        "lab_results",
        [("ada", event_ts, "HbA1c", "5.5")],
    )
    write_parquet(
        tmp_path / "late.parquet", "lab_results", [("ben", event_ts, "HbA1c", "6.0")]
    )
    query = job.start(
        read_arrivals(spark, str(tmp_path), "lab_results"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert to_row_counts(job.days()) == {(event_ts.date(), "hba1c", 1, 0, 0.0): 1}
        (tmp_path / "lab_results" / "late.parquet").hardlink_to(
            tmp_path / "late.parquet"
        )
        query.processAllAvailable()
        assert to_row_counts(job.days()) == {(event_ts.date(), "hba1c", 2, 1, 0.5): 1}
    finally:
        query.stop()


def test_scoring_reuses_saved_model_on_restart_and_matches_batch_scoring(
    spark, arriving, odd, usual, tmp_path
):
    job = ClusterScoring(spark, str(tmp_path))
    lines_df = arriving("feature_lines")
    with stop_at("scores/changes", batch=1, finished=False), pytest.raises(
        StreamingQueryException
    ):
        await_termination(job.start(patient_features(spark, odd), lines_df))
    model = ClusterModel.load(spark, f"{tmp_path}/model")
    await_termination(job.start(patient_features(spark, usual), lines_df))

    training = build_feature_matrix(PATIENT_FEATURES_SQL, odd)
    max_values_sql = f"SELECT patient_id, feature, max(value) AS value FROM ({EXPORTED_FEATURES_SQL}) GROUP BY ALL"
    streamed = build_feature_matrix(max_values_sql, odd)
    loadings = components(standardize(training))[1]
    scaled = standardize(streamed, fitted_on=training)
    is_known = streamed.columns.isin(training.columns)
    points = scaled.to_numpy() @ (
        loadings * np.sign(loadings[np.abs(loadings).argmax(axis=0), range(10)])
    )
    distances = np.linalg.norm(points[:, None] - model.centres.coordinates, axis=2)
    scores = job.scores().toPandas().set_index("patient_id").sort_index()
    assert (
        scores.known_features.to_dict()
        == streamed.loc[:, is_known].count(axis=1).to_dict()
    )
    assert (
        scores.unknown_features.to_dict()
        == streamed.loc[:, ~is_known].count(axis=1).to_dict()
    )
    assert scores.cluster_id.tolist() == distances.argmin(axis=1).tolist()
    assert_allclose(scores.scaled_length, np.linalg.norm(scaled, axis=1))
    assert_allclose(scores.distance, distances.min(axis=1))


def test_online_kmeans_centroids_equal_cluster_means(spark, odd, tmp_path):
    tables = {feed: make_edge_case_tables()[feed] for feed in Feeds._fields}
    historical_feeds = read_feeds(
        spark,
        write_tables(
            tmp_path / "past", {feed: rows[::3] for feed, rows in tables.items()}
        ),
    )
    for feed, rows in tables.items():
        for part in (1, 2):
            write_parquet(tmp_path / feed / f"{part}.parquet", feed, rows[part::3])
    streaming_feeds = Feeds(
        *(
            read_arrivals(spark, str(tmp_path), feed, files_per_batch=1)
            for feed in tables
        )
    )
    job = OnlineKMeans(spark, str(tmp_path / "out"))
    stop_and_resume(
        job, historical_feeds, streaming_feeds, table="centres", finished=False
    )

    projection = ClusterModel.load(spark, f"{job.folder}/model").projection
    expected = (
        projection.fitted_points(Patients(patient_features(spark, odd)))
        .orderBy("patient_id")
        .toPandas()
    )
    assignments = job.places.read().orderBy("patient_id").toPandas()
    assert_allclose(np.stack(assignments.point), np.stack(expected.point), atol=1e-8)
    centroids = job.centres().orderBy("component").toPandas()
    assert not np.allclose(centroids.coordinate, centroids.initial_coordinate)
    for cluster_id, members in assignments.groupby("cluster_id"):
        centroid = centroids[centroids.cluster_id == cluster_id]
        assert set(centroid.patients) == {len(members)}
        assert_allclose(
            centroid.coordinate, np.stack(members.point).mean(axis=0), atol=1e-8
        )
