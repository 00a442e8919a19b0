"""Tests for the storage layout of the patient data used in model fitting."""

from __future__ import annotations

import pyarrow.parquet as pq

from cohortforge.operators.features import build_features
from cohortforge.operators.phenotype import label_patients
from cohortforge.operators.profiles import Patients, build_paired_patients
from cohortforge.queries.inputs import load_all_events
from cohortforge.queries.outside_files import load_candidates
from tests.compare import assert_same_rows


def test_candidate_filter_preserves_labels_with_fewer_rows_and_narrow_schema(
    spark, usual
):
    events = load_all_events(spark, usual)
    candidates = load_candidates(spark, usual)
    unfiltered, filtered = build_paired_patients(events, candidates)
    labels = label_patients(events)
    assert_same_rows(unfiltered.roster(), labels)
    assert_same_rows(filtered.features, build_features(events, candidates))
    assert_same_rows(
        filtered.roster(), labels.join(filtered.features, "patient_id", "left_semi")
    )
    assert filtered.rows.count() < unfiltered.rows.count()
    assert len(unfiltered.rows.columns) == 7


def test_stored_rows_and_profiles_use_zstd_compression(spark, odd):
    patients = Patients(build_features(load_all_events(spark, odd))).stored()
    files = [*patients.rows.inputFiles(), *patients.profiles.inputFiles()]
    footers = (pq.read_metadata(file.removeprefix("file://")) for file in files)
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
