"""Tests for building sparse vectors and reusing them for clustering without regrouping by patient."""

from __future__ import annotations

import math

from pyspark.ml.linalg import Vectors

from cohortforge.operators import profiles
from cohortforge.operators.vectors import build_vectors, build_vocabulary
from cohortforge.sources.storage import materialize
from cohortforge.sources.tables import create_small_df
from tests.test_plans import get_query_plan

FEATURE_SCHEMA = "patient_id string, feature string, value double"


def test_build_vectors_spans_arrow_batches_without_json_serialization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        ("ada", feature, value)
        for value in (-3.0, -0.1, None, -2.0)
        for feature in "dcba"
    ]
    rows += [
        (None, "b", 0.0),
        (None, "a", math.inf),
        ("ben", "c", 5e-324),
        ("cy", "d", math.nan),
        ("cy", "d", 1.0),
    ]
    features_df = create_small_df(session, rows, FEATURE_SCHEMA)
    vectors_df = build_vectors(features_df, materialize(build_vocabulary(features_df)))
    assert "json" not in get_query_plan(vectors_df).lower()
    vectors_by_patient = dict(vector_rows := vectors_df.collect())
    assert len(vector_rows) == 4 and math.isnan(vectors_by_patient.pop("cy")[3])
    assert vectors_by_patient == {
        "ada": Vectors.sparse(4, range(4), [-0.1] * 4),
        None: Vectors.sparse(4, [0, 1], [math.inf, 0.0]),
        "ben": Vectors.sparse(4, [2], [5e-324]),
    }


def test_profiles_from_materialized_vectors_avoid_shuffle(spark):
    features_df = create_small_df(
        spark,
        [("ada", "é", 2.0), ("ada", '5" \\', 0.0), ("ben", "Z", 1.0)],
        FEATURE_SCHEMA,
    )
    vocabulary_df = materialize(build_vocabulary(features_df))
    patients = profiles.patients_from_vectors(
        materialize(build_vectors(features_df, vocabulary_df)), vocabulary_df
    )
    assert "Exchange" not in get_query_plan(patients.profiles)
    assert dict(patients.profiles.collect()) == {
        "ada": [('5" \\', 0.0), ("é", 2.0)],
        "ben": [("Z", 1.0)],
    }
