"""Tests for purity and chance-corrected scores on worked examples, and for sketch accuracy against exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit

from cohortforge.operators import sketches
from cohortforge.operators.events import union_events
from cohortforge.operators.purity import compute_agreement_scores, purity
from cohortforge.queries import estimates
from cohortforge.queries.loading import LAB_EVENTS_SQL
from cohortforge.queries.phenotyping import LABELS_SQL
from cohortforge.sources.tables import create_small_df
from tests.compare import run_sql


def create_samples_df(spark, contingency_table: list[list[int]]):
    rows = [
        cell for cell, count in np.ndenumerate(contingency_table) for _ in range(count)
    ]
    return create_small_df(spark, rows, "cluster_id int, label int")


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ([[0, 1, 5], [1, 4, 1], [3, 0, 2]], 12 / 17),
        ([[0, 53, 10], [0, 1, 60], [0, 16, 0]], 129 / 140),
    ],
)
def test_purity_is_equal_for_samples_and_aggregated_counts(spark, cells, expected):
    rows = [(*cell, count) for cell, count in np.ndenumerate(cells)]
    counts_df = create_small_df(
        spark, rows, "cluster_id int, label int, patients bigint"
    )
    assert purity(create_samples_df(spark, cells)).first().purity == expected
    assert purity(counts_df, weight="patients").first().purity == expected


def test_purity_is_null_for_empty_input(spark):
    assert tuple(purity(create_samples_df(spark, [[]])).first()) == (0, 0, 0, 0, None)


@pytest.mark.parametrize(
    ("cells", "adjusted_rand", "mutual_information"),
    [
        ([[0, 4], [3, 0]], 1.0, 1.0),
        ([[1, 1], [1, 1]], -0.5, 0.0),
        ([[1, 0], [1, 0], [0, 1], [0, 1]], 0.0, 2 * math.log(2) / math.log(8)),
        ([[5]], None, None),
    ],
)
def test_agreement_scores_do_not_reward_chance_agreement(
    spark, cells, adjusted_rand, mutual_information
):
    scores = (
        compute_agreement_scores(create_samples_df(spark, cells))
        .select("adjusted_rand", "mutual_information")
        .first()
    )
    assert tuple(scores) == pytest.approx((adjusted_rand, mutual_information))


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (estimates.approx_feature_prevalence, estimates.EXACT_PREVALENCE_SQL),
        (estimates.approx_patient_counts, estimates.EXACT_PATIENT_COUNTS_SQL),
    ],
    ids=["features", "periods"],
)
def test_approx_patient_counts_are_within_tolerance(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    approx, exact = (
        table.to_pandas().set_index(result.columns[:2])
        for table in (result.toArrow(), run_sql(sql, data_dir))
    )
    assert approx.events.to_dict() == exact.events.to_dict()
    assert approx.patients.to_dict() == pytest.approx(
        exact.patients.to_dict(), rel=0.05, abs=2
    )


def test_approx_patient_count_is_within_tolerance_with_high_cardinality_and_hot_key(
    spark,
):
    patient_id = greatest("id", lit(200_000)).cast("string").alias("patient_id")
    diagnoses = spark.range(600_000).select(
        patient_id, lit(None).alias("event_ts"), lit("a").alias("code")
    )
    estimate = sketches.estimate_feature_prevalence(
        union_events(diagnoses=diagnoses)
    ).first()
    assert (estimate.events, estimate.patients) == (
        600_000,
        pytest.approx(400_000, rel=0.03),
    )


@pytest.mark.parametrize("tables", ["usual", "odd"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lab_results = run_sql(
        f"SELECT * FROM ({LAB_EVENTS_SQL}) JOIN ({LABELS_SQL}) USING (patient_id)",
        data_dir,
    ).to_pandas()
    groups = lab_results.groupby(["label", "result_name"]).value
    quantile_rows = estimates.approx_cohort_lab_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        values = np.sort(groups.get_group((row.label, row.result_name)))
        assert (row.results, row.lowest, row.highest) == (
            len(values),
            values[0],
            values[-1],
        )
        for column, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )
