"""Tests for the physical plan properties that queries need to run at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from cohortforge.ml.correlation import compute_correlations
from cohortforge.ml.pca import fit_projection
from cohortforge.ml.scaling import fit_scaling
from cohortforge.operators import joins
from cohortforge.operators.events import count_diagnoses
from cohortforge.operators.profiles import Patients
from cohortforge.operators.vectors import build_vectors, build_vocabulary
from cohortforge.queries import features, loading, patient_lists, phenotyping, scoring
from cohortforge.sources.feeds import read_feeds
from cohortforge.sources.storage import materialize
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.test_queries import SQL_BY_QUERY

# The JVM does not JIT-compile larger methods; they run interpreted, roughly ten times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def as_if_large(spark) -> SparkSession:
    """Return a session that simulates large inputs, with auto-broadcast disabled and a 1 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


def test_labelling_scans_each_feed_once_with_column_pruning_and_filter_pushdown(
    spark, usual
):
    plan = get_query_plan(phenotyping.phenotype_labels(spark, usual))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "encounter_id:string,code_id:string",
        "encounter_id:string,member_id:string",
        "member_id:string,order_date:timestamp,drug_name:string",
        "member_id:string,result_name:string,numeric_result:string",
    ]
    assert "PushedFilters: []" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (loading.load_labs, 0),
        (features.lab_features, 1),
        (features.patient_features, 5),
        (phenotyping.phenotype_labels, 5),
    ],
)
def test_core_queries_have_expected_shuffle_count(as_if_large, usual, query, shuffles):
    assert (
        get_query_plan(query(as_if_large, usual), "simple").count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        phenotyping.abnormal_labs,
        phenotyping.published_criteria_labels,
        phenotyping.yearly_phenotype_labels,
        features.candidate_features,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, usual, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(query(session, usual), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    ("query", "table", "hot_row"),
    [
        (loading.load_diagnoses, "encounter_dx", lambda i: ("E1", f"code {i}")),
        (
            phenotyping.phenotype_labels,
            "encounters",
            lambda i: ("UNLINKED", f"member {i}"),
        ),
        (
            loading.sql_member_activity,
            "encounters",
            lambda i: ("UNLINKED", f"member {i}"),
        ),
        (
            patient_lists.undiagnosed_abnormal_labs,
            "lab_results",
            lambda i: ("x", None, "HbA1c", str(i)),
        ),
        (scoring.cluster_purity, "patient_groupings", lambda i: (1, "x", i)),
    ],
)
def test_skew_join_splits_hot_key_across_tasks(
    as_if_large, tmp_path, query, table, hot_row
):
    tables = make_edge_case_tables()
    data_dir = write_tables(
        tmp_path, {**tables, table: [*tables[table], *map(hot_row, range(8_000))]}
    )
    result = query(as_if_large, data_dir)
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], data_dir))
    assert "skew=true" in get_query_plan(result)


def test_placeholder_encounter_id_yields_one_row_per_patient_and_code(spark, tmp_path):
    tables = {
        "encounters": [("E", "ada")] * 300,
        "encounter_dx": [("E", code) for code in "ab" * 200],
    }
    diagnoses = count_diagnoses(*read_feeds(spark, write_tables(tmp_path, tables))[:2])
    assert sorted(diagnoses.collect()) == [
        ("ada", None, "a", 60_000),
        ("ada", None, "b", 60_000),
    ]


def test_build_vectors_uses_one_shuffle(as_if_large, usual):
    features_df = materialize(features.patient_features(as_if_large, usual))
    assert (
        get_query_plan(
            build_vectors(features_df, build_vocabulary(features_df)), "simple"
        ).count("Exchange hashpartitioning")
        == 1
    )


def test_correlations_scan_patients_once(as_if_large, usual):
    patients = Patients(features.patient_features(as_if_large, usual)).stored()
    assert (
        get_query_plan(compute_correlations(patients, fit_scaling(patients))).count(
            "ReadSchema: struct<patient_id"
        )
        == 1
    )


def test_scoring_shuffles_raw_rows_instead_of_partial_aggregates(as_if_large, odd):
    patients = Patients(features.patient_features(as_if_large, odd)).stored()
    plan = get_query_plan(fit_projection(patients).apply(patients), "simple")
    assert re.findall(r"Exchange hashpartitioning\(.*\), (\w+)", plan) == [
        "REPARTITION_BY_COL"
    ]


def test_top_features_are_not_partitioned_by_low_cardinality_run_id(as_if_large, usual):
    assert not re.search(
        r"hashpartitioning\(run_id#\w+, \d",
        get_query_plan(scoring.cluster_top_features(as_if_large, usual)),
    )


def test_salted_join_distributes_hot_key_and_matches_regular_join(as_if_large):
    skewed_df = as_if_large.range(60_000).select(
        "id", greatest("id", lit(40_000)).alias("key")
    )
    lookup_df = as_if_large.range(0, 70_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    rows_per_partition = (
        joined_df.select(spark_partition_id()).toPandas().value_counts()
    )
    assert rows_per_partition.max() < rows_per_partition.sum() / 3


@pytest.mark.parametrize(
    "query", [features.candidate_features, features.feature_vectors]
)
def test_feature_names_are_broadcast_only_within_size_limit(
    as_if_large, odd, monkeypatch, query
):
    assert "BroadcastHashJoin" in get_query_plan(query(as_if_large, odd))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    result = query(as_if_large, odd)
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], odd))
    assert "Broadcast" not in get_query_plan(result)
