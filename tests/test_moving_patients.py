"""Tests for single-shuffle batch upserts and incremental updates of patient projections from changed features."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from cohortforge.ml.model import ClusterModel
from cohortforge.ml.pca import Projection
from cohortforge.operators.features import merge_families, merge_features
from cohortforge.operators.profiles import Patients
from cohortforge.queries.features import patient_features
from cohortforge.sources import batch_tables, files
from cohortforge.sources.feeds import Feeds, read_feeds
from cohortforge.sources.tables import create_small_df
from cohortforge.streaming.clusters import OnlineKMeans
from cohortforge.streaming.runner import read_arrivals, await_termination
from tests.compare import assert_same_rows
from tests.odd_tables import write_parquet, write_tables


def make_lab_row(patient_id: str, name: str, value: float) -> tuple:
    """Build a synthetic lab result row."""
    return patient_id, None, name, str(value), None, None, None


def test_only_outliers_are_fully_reprojected(spark, tmp_path, monkeypatch):
    history = [
        make_lab_row(f"p{n}", name, n * n % 7 + len(name))
        for n in range(9)
        for name in ("iron", "urea")[: n % 2 + 1]
    ]
    first_batch = [
        make_lab_row("p0", "iron", 9),
        make_lab_row("p1", "iron", 1e30),
        make_lab_row("new", "urea", 3),
        make_lab_row("p2", "unheard of", 1),
    ]
    second_batch = [make_lab_row("p0", "urea", 0.5), make_lab_row("p1", "iron", -1e30)]
    order = ("p0", None, "urea", None)
    for batch_index, labs in enumerate((first_batch, second_batch)):
        rows_by_feed = {"lab_results": labs, "medication_orders": [order][batch_index:]}
        for feed in Feeds._fields:
            write_parquet(
                tmp_path / feed / f"{batch_index}.parquet",
                feed,
                rows_by_feed.get(feed, []),
            )
    projected_ids = []
    original_apply = Projection.apply

    def spy_apply(projection: Projection, patients: Patients):
        projected_ids.extend(row.patient_id for row in patients.roster().collect())
        return original_apply(projection, patients)

    monkeypatch.setattr(Projection, "apply", spy_apply)
    job = OnlineKMeans(spark, str(tmp_path / "out"))
    streams = Feeds(
        *(
            read_arrivals(spark, str(tmp_path), feed, files_per_batch=1)
            for feed in Feeds._fields
        )
    )
    await_termination(
        job.start(
            read_feeds(
                spark, write_tables(tmp_path / "past", {"lab_results": history})
            ),
            streams,
        )
    )
    assert projected_ids == ["p1"]

    full_data_dir = write_tables(
        tmp_path / "all",
        {
            "lab_results": history + first_batch + second_batch,
            "medication_orders": [order],
        },
    )
    projection = ClusterModel.load(spark, f"{job.folder}/model").projection
    expected = (
        original_apply(projection, Patients(patient_features(spark, full_data_dir)))
        .orderBy("patient_id")
        .toPandas()
    )
    actual = job.places.read().orderBy("patient_id").toPandas()
    assert actual.patient_id.tolist() == expected.patient_id.tolist()
    assert_allclose(np.stack(actual.point), np.stack(expected.point), atol=1e-10)


def test_feature_name_collision_across_families_keeps_max_value(spark):
    rows = [
        ("lab", "a", "iron", 0.5),
        ("medication", "a", "iron", 2.0),
        ("lab", "b", "iron", 1.0),
    ]
    schema = "family string, patient_id string, feature string, value double"
    features_df = create_small_df(spark, [*rows, ("lab", "a", "urea", 4.0)], schema)
    assert_same_rows(merge_families(features_df), merge_features(features_df))


@pytest.mark.parametrize(
    ("owners", "shuffles"), [(1_000, 1), (1, 2)], ids=["even", "hot"]
)
def test_upsert_aggregates_and_writes_in_one_shuffle_unless_keys_are_skewed(
    spark, tmp_path, monkeypatch, owners, shuffles
):
    plans = []
    original_write_table = batch_tables.write_table

    def spy_write_table(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(df, *args, **kwargs)

    monkeypatch.setattr(batch_tables, "write_table", spy_write_table)
    monkeypatch.setattr(batch_tables, "ROWS_PER_TASK", 70_000)
    input_df = spark.range(100_000).select((col("id") % owners).alias("owner"))
    table = batch_tables.KeyedTable(
        spark, str(tmp_path), "owner bigint, count bigint", ["owner"]
    )
    table.upsert(
        1,
        input_df,
        lambda partitioned_df: partitioned_df.groupBy("owner").count(),
        keys=input_df,
    )
    assert_same_rows(
        table.read(matching=input_df.distinct()), input_df.groupBy("owner").count()
    )
    assert [plan.count("Exchange") for plan in plans] == [shuffles]
    assert len(table.changes(1).inputFiles()) <= table.buckets


def test_merge_matches_keys_in_table_bucketed_with_legacy_hash(spark, tmp_path):
    input_df = spark.range(50).select(
        col("id").alias("owner"), col("id").alias("count")
    )
    slot = pmod(xxhash64("owner"), batch_tables.SLOTS).cast("int")
    legacy_df = input_df.withColumns({"slot": slot, "bucket": slot % 3})
    legacy_df.write.partitionBy("bucket").parquet(f"{tmp_path}/changes/batch=1")
    for marker in ("_buckets/3", "changes/_finished/1"):
        files.touch(spark, f"{tmp_path}/{marker}")
    table = batch_tables.KeyedTable(
        spark, str(tmp_path), "owner bigint, count bigint", ["owner"]
    )
    table.merge(
        2,
        input_df,
        lambda combined_df: combined_df.groupBy("owner").agg(
            F.sum("count").alias("count")
        ),
    )
    assert_same_rows(table.read(), input_df.withColumn("count", 2 * col("count")))
