"""Tests for source mixing: targets against a pandas reference, and properties of the tilted, rounded sampling rates."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cohortforge.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    build_cyclic_weights,
)
from cohortforge.llm.queries import source_mix
from cohortforge.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    get_sample_folder,
    read_sample_table,
    split_words,
)
from tests.test_plans import get_query_plan

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: pd.Series, weights: pd.Series, volume: float, max_copies: int
) -> pd.Series:
    is_capped = sizes < 0
    while True:
        remaining_budget = volume * sizes.sum() - max_copies * sizes[is_capped].sum()
        targets = (weights * remaining_budget / weights[~is_capped].sum()).mask(
            is_capped, max_copies * sizes
        )
        if not (targets > max_copies * sizes).any():
            return targets
        is_capped |= targets > max_copies * sizes


def assert_balanced(
    plan: pd.DataFrame, weights: list[float], volume: float, max_copies: int
) -> None:
    by_source = plan.groupby("source")
    sizes = by_source["size"].sum()
    assert_allclose(
        by_source.target.first(),
        reference_targets(sizes, pd.Series(weights, sizes.index), volume, max_copies),
    )
    assert (
        plan.copies.between(np.floor(plan.rate), np.ceil(plan.rate)).all()
        and plan.copies.max() <= max_copies
    )
    for _, group in by_source:
        unclipped = group[
            group.rate.between(1e-200, max_copies, inclusive="neither")
            & (group["size"] > 0)
        ]
        tilts = np.log(unclipped.rate) / unclipped["size"]
        assert_allclose(tilts, tilts.mean())
        assert_allclose((group.rate * group["size"]).sum(), group.target, rtol=1e-4)
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2


@pytest.mark.parametrize(("volume", "max_copies"), [(1.5, 2), (0.3, 1), (2.5, 5)])
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(
    spark, volume, max_copies
):
    rng = random.Random(0)
    weights = [0.01, 3.0, 2.0, 9.0]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.5)), None, rng.choice("aaabbccd"))
        for n in range(1_500)
    ]
    plan_df = plan_mix(
        create_documents_df(spark, rows),
        create_small_df(spark, zip("abcd", weights), WEIGHT_SCHEMA),
        MixConfig(volume, max_copies),
    )
    assert_balanced(plan_df.toPandas(), weights, volume, max_copies)


def test_edge_case_rows_are_sampled_as_planned(spark):
    rows = [(1, None, None, None), (2, "", None, None), (None, "a b", None, None)]
    rows += [(3, "a " * 200_000, None, "unweighted")]
    rows += [(4, "a", None, "x"), (4, "a", None, "x"), (5, " ", None, "wordless")]
    docs = create_documents_df(spark, rows)
    weights_df = create_small_df(
        spark,
        [(None, 1.0), ("x", 1.0), ("x", None), ("wordless", 1.0), ("absent", 1.0)],
        WEIGHT_SCHEMA,
    )
    mixed_df = mix_documents(docs, weights_df, MixConfig())
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 1,
        2: 1,
        None: 2,
        4: 4,
    }


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark, [(1, "", None, source) for source in (None, "b", "é", "B", "", "b")]
    )
    assert dict(build_cyclic_weights(docs, (3, 1, 2)).collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


def test_empty_table(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, build_cyclic_weights(docs, [1]), MixConfig()).isEmpty()


def test_query_is_balanced_and_deterministic_without_python_udfs(spark):
    result_df = source_mix(spark, get_sample_folder())
    plan = result_df.toPandas().merge(read_sample_table("documents"))
    assert plan["size"].tolist() == [len(split_words(text)) for text in plan.text]
    assert_balanced(plan, ([3, 1, 2] * 7)[:20], 1.5, 2)
    assert_same_rows(result_df, source_mix(spark, get_sample_folder()))
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
