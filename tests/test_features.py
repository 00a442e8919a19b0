"""Tests for features, vocabulary and vectors, using small hand-computed examples."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from cohortforge.operators import features, vectors
from cohortforge.operators.events import (
    DIAGNOSIS,
    LAB,
    MEDICATION,
    events_from_records,
    union_events,
)
from cohortforge.operators.numbering import add_row_numbers
from cohortforge.operators.profiles import build_paired_patients
from cohortforge.queries.features import patient_features
from cohortforge.sources.lists import create_candidates_df
from cohortforge.sources.storage import materialize
from cohortforge.sources.tables import create_small_df
from tests.compare import assert_same_rows, to_row_counts

FEATURE_SCHEMA = "patient_id string, feature string, value double"


def compute_feature_values(
    events, candidate_lists: dict | None = None
) -> dict[str, float]:
    candidates = (
        None
        if candidate_lists is None
        else create_candidates_df(events.sparkSession, candidate_lists)
    )
    return dict(
        features.build_features(events, candidates).select("feature", "value").collect()
    )


@pytest.mark.parametrize(
    ("family", "table"), [(DIAGNOSIS, "diagnoses"), (MEDICATION, "medications")]
)
def test_counts_diagnosis_and_medication_events(spark, family, table):
    events = union_events(
        **{
            table: events_from_records(
                spark, family, [("ada", None, name) for name in "aab"]
            )
        }
    )
    assert compute_feature_values(events) == {"a": 2.0, "b": 1.0}
    assert compute_feature_values(events, {family: ["a", "B", "c"]}) == {"a": 2.0}
    assert compute_feature_values(events, {family: [], LAB: ["a"]}) == {}


def test_averages_lab_results(spark):
    results = [("a", 42.0), ("a", 24.0), ("b", 7475.0), ("c", -1.0), ("c", 1.0)]
    records = [
        {"patient_id": "ada", "result_name": name, "value": value}
        for name, value in results
    ]
    events = union_events(labs=events_from_records(spark, LAB, records))
    assert compute_feature_values(events) == {"a": 33.0, "b": 7475.0, "c": 0.0}
    assert compute_feature_values(events, {LAB: ["a"]}) == {"a": 33.0}


def test_name_collision_keeps_max_value_unless_names_are_qualified(spark):
    events = union_events(
        medications=events_from_records(spark, MEDICATION, [("ada", None, "iron")] * 2),
        labs=events_from_records(spark, LAB, [("ada", None, "iron", 80.0)]),
    )
    assert compute_feature_values(events) == {"iron": 80.0}
    assert compute_feature_values(events, {MEDICATION: ["iron"]}) == {"iron": 2.0}
    assert compute_feature_values(features.qualify_names(events)) == {
        "lab:iron": 80.0,
        "medication:iron": 2.0,
    }
    paired_patients = build_paired_patients(
        events, create_candidates_df(spark, {MEDICATION: ["iron"]})
    )
    assert [patients.profiles.first().entries for patients in paired_patients] == [
        [("iron", 80.0)],
        [("iron", 2.0)],
    ]


def test_vectors_share_a_vocabulary_in_code_point_order(spark):
    rows = [
        ("ada", "b", 49.0),
        ("ada", "10", 24.0),
        ("ada", "a", 0.0),
        ("ben", "Z", 12.0),
        ("ben", "9", 1.0),
    ]
    features_df = create_small_df(spark, rows, FEATURE_SCHEMA)
    vocabulary_df = vectors.build_vocabulary(features_df)
    vectors_df = vectors.build_vectors(features_df, vocabulary_df)
    assert dict(vocabulary_df.collect()) == {"10": 0, "9": 1, "Z": 2, "a": 3, "b": 4}
    assert dict(vectors_df.collect()) == {
        "ada": Vectors.sparse(5, [0, 3, 4], [24.0, 0.0, 49.0]),
        "ben": Vectors.sparse(5, [1, 2], [1.0, 12.0]),
    }
    assert dict(vectors_df.select("patient_id", vector_to_array("features")).collect())[
        "ben"
    ] == [0, 1, 12, 0, 0]


def test_features_round_trip_through_materialized_vectors(spark, odd):
    features_df = materialize(patient_features(spark, odd))
    vocabulary_df = vectors.build_vocabulary(features_df)
    vectors_df = materialize(vectors.build_vectors(features_df, vocabulary_df))
    assert_same_rows(
        vectors.vectors_to_features(vectors_df, vocabulary_df), features_df
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"{number:x}" for number in random.Random(0).sample(range(10**6), 2000)]
    numbered_df = add_row_numbers(
        create_small_df(session, [(name,) for name in names], "name string"),
        "name",
        "position",
    )
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.collect()) == {
        name: position for position, name in enumerate(sorted(names))
    }


def test_samples_by_first_nine_digits_of_patient_id(spark):
    sampled_ids = ["000000000", "000000017-01", "0000000341"]
    excluded_ids = ["000000018", "17", "+00000017", "x00000017"]
    patients_df = create_small_df(
        spark,
        [(patient_id,) for patient_id in sampled_ids * 2 + excluded_ids],
        "patient_id string",
    )
    assert to_row_counts(features.sample_by_id(patients_df)) == {
        (patient_id,): 2 for patient_id in sampled_ids
    }
