"""Tests for merging batches that update many keys of a table but leave most rows unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.operators import joins
from cohortforge.sources.batch_tables import KeyedTable
from tests.compare import assert_same_rows

KEY, OWNERS, ITEMS = ["owner", "item"], 10_000, 4


def counts(spark, start: int, end: int, step: int = 1) -> DataFrame:
    return spark.range(start, end, step).selectExpr(
        f"id div {ITEMS} AS owner", f"id % {ITEMS} AS item", "id AS count"
    )


def added(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("count").alias("count"))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark, str(tmp_path), "owner bigint, item bigint, count bigint", KEY
    )
    table.upsert(1, counts(spark, 0, OWNERS * ITEMS))
    return table


def test_lookup_of_many_keys_prunes_most_unmatched_rows(spark, table):
    pruned_pdf = table.rows([1], near=spark.range(1_500).toDF("owner")).toPandas()
    assert (pruned_pdf.owner < 1_500).sum() == 1_500 * ITEMS
    assert len(pruned_pdf) < OWNERS * ITEMS / 4


@pytest.mark.parametrize("words", [1, 2**21])
def test_merge_returns_all_rows_of_affected_owners_but_stores_only_changes(
    spark, table, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", words)
    initial_df = table.read()
    updates_df = counts(spark, 30_000, 42_000, 7)
    stored_counts = []

    def spy_store(rows: DataFrame) -> DataFrame:
        stored_counts.append(rows.count())
        return rows

    table.merge(2, updates_df, added)
    expected = added(initial_df.union(updates_df).union(updates_df))
    for _ in range(2):
        assert_same_rows(
            table.merge_and_read(3, updates_df, added, spy_store),
            expected.join(updates_df, "owner", "left_semi"),
        )
    assert_same_rows(table.read(), expected)
    assert max(stored_counts) == table.changes(3).count() == updates_df.count()


def test_read_with_old_aggregates_only_keys_that_may_have_changed(
    spark, table, monkeypatch
):
    initial_df = table.read()
    updates_df = counts(spark, 30_000, 42_000, 7)
    aggregated_counts = []
    original_newest = table._newest
    table.merge(2, updates_df, added)

    def spy_newest(versions_df: DataFrame, **kwargs) -> DataFrame:
        aggregated_counts.append(versions_df.count())
        return original_newest(versions_df, **kwargs)

    monkeypatch.setattr(table, "_newest", spy_newest)
    expected = added(initial_df.union(updates_df)).join(
        initial_df.withColumnRenamed("count", "old_count"), KEY, "left"
    )
    assert_same_rows(table.read_with_old("count", as_of=1), expected)
    assert sum(aggregated_counts) < OWNERS * ITEMS / 4
