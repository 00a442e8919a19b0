"""Streaming cluster assignment for patients, using fixed or incrementally updated centroids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from cohortforge.ml.kmeans import Centres, fit_centres, update_centres
from cohortforge.ml.model import ClusterModel, embed
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings
from cohortforge.operators.features import merge_families, merge_features
from cohortforge.operators.profiles import Patients
from cohortforge.plans.incremental import FeatureTable
from cohortforge.sources.batch_tables import AppendTable, KeyedTable
from cohortforge.sources.exports import parse_features
from cohortforge.sources.feeds import REQUIRED_COLUMNS, Feeds
from cohortforge.sources.storage import cached, scratch_tables
from cohortforge.sources.tables import create_small_df
from cohortforge.streaming.runner import make_multi_stream_writer, start

FEATURE_SCHEMA = "patient_id string, feature string, value double"
SCORE_SCHEMA = "patient_id string, known_features int, unknown_features int, scaled_length double, cluster_id int, distance double"
ASSIGNMENT_SCHEMA = "patient_id string, cluster_id int, point array<double>"
CENTRE_SCHEMA = "cluster_id int, patients bigint, centre array<double>"


class ClusterScoring:
    """Scores patients against a fixed model as their tab-separated feature lines arrive.

    A patient's lines may span micro-batches, so features are accumulated in a separate table and
    each batch rescores its patients using all of their features so far.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.features = KeyedTable(
            spark, f"{folder}/features", FEATURE_SCHEMA, ["patient_id", "feature"]
        )
        self.table = KeyedTable(spark, f"{folder}/scores", SCORE_SCHEMA, ["patient_id"])

    def start(
        self,
        training_df: DataFrame,
        feature_lines: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the scoring query. ``training_df`` is read only on the first run, to fit the model."""
        if not ClusterModel.is_saved(self.spark, f"{self.folder}/model"):
            _save_kmeans_model(
                Patients(training_df), f"{self.folder}/model", self.settings
            )
        model = ClusterModel.load(self.spark, f"{self.folder}/model")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.accepts(batch_id):
                with scratch_tables(self.spark) as store:
                    merged_df = self.features.merge_and_read(
                        batch_id, merge_features(batch_df), merge_features, store
                    )
                    scored_df = model.score(Patients(merged_df)).withColumnRenamed(
                        "kmeans_cluster", "cluster_id"
                    )
                    self.table.upsert(
                        batch_id, scored_df.drop("point", "projected_length")
                    )

        writer = parse_features(feature_lines).records.writeStream.foreachBatch(
            process_batch
        )
        return start(writer, f"{self.folder}/checkpoints/scores", interval)

    def scores(self) -> DataFrame:
        """Return each patient's current cluster, distance and feature counts."""
        return self.table.read()


class OnlineKMeans:
    """Incrementally updates k-means centroids as patient events arrive, without refitting.

    The vocabulary, scaling and components are frozen after the initial fit so that coordinates stay
    comparable. Each batch updates its patients' points from the changed features and assigns each to the
    nearest cluster. Their old points are subtracted from the centroids and the new ones added. Every centroid
    is therefore always the exact mean of its members, and a patient counts once however often they appear.

    The initial fit is step 0 and each batch is one further step. A step updates the ``features``, the
    cluster assignments (``places``) and the centroid ``history``, in that order. Each write is idempotent,
    so an interrupted step can be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.features = FeatureTable(spark, folder)
        self.places = KeyedTable(
            spark, f"{folder}/places", ASSIGNMENT_SCHEMA, ["patient_id"]
        )
        self.history = AppendTable(spark, f"{folder}/centres", CENTRE_SCHEMA)

    def start(
        self, training_feeds: Feeds, streaming_feeds: Feeds, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``streaming_feeds``. ``training_feeds`` is read only on the first run, to fit the model."""
        if not self.history.has(0):
            self._fit(training_feeds)
        model = ClusterModel.load(self.spark, f"{self.folder}/model")

        def process_batch(batch_id: int, *feed_dfs: DataFrame) -> None:
            if not self.history.has(batch_id + 1):
                self._follow(batch_id + 1, Feeds(*feed_dfs), model)

        streams = [
            df.select(*REQUIRED_COLUMNS[feed])
            for feed, df in streaming_feeds._asdict().items()
        ]
        return start(
            make_multi_stream_writer(streams, process_batch),
            f"{self.folder}/checkpoints/centres",
            interval,
        )

    def centres(self) -> DataFrame:
        """Return the current and initial centroid coordinates, one row per cluster and component."""
        steps = self.history.batches()

        def read_centroids(step_ids: list[int], prefix: str) -> DataFrame:
            exploded_df = self.history.read(step_ids).select(
                "cluster_id", "patients", posexplode("centre")
            )
            return exploded_df.select(
                "cluster_id",
                (col("pos") + 1).alias("component"),
                col("col").alias(f"{prefix}coordinate"),
                col("patients").alias(f"{prefix}patients"),
            )

        return read_centroids(steps[-1:], "").join(
            read_centroids(steps[:1], "initial_"), ["cluster_id", "component"]
        )

    def _fit(self, training_feeds: Feeds) -> None:
        self.features.apply(0, training_feeds)
        patients = Patients(
            merge_families(self.features.table.read(as_of=0)), is_stored=True
        )
        if not ClusterModel.is_saved(self.spark, f"{self.folder}/model"):
            _save_kmeans_model(patients, f"{self.folder}/model", self.settings)
        model = ClusterModel.load(self.spark, f"{self.folder}/model")
        initial_sizes = np.zeros(len(model.centres.coordinates), dtype=np.int64)
        empty_df = create_small_df(self.spark, [], ASSIGNMENT_SCHEMA)
        self._move(
            0,
            model.projection.fitted_points(patients),
            empty_df,
            model.centres.coordinates,
            initial_sizes,
        )

    def _follow(self, step: int, feeds: Feeds, model: ClusterModel) -> None:
        previous = sorted(self.history.read([step - 1]).collect())
        centroids = np.array([row.centre for row in previous])
        sizes = np.array([row.patients for row in previous])
        self.features.apply(step, feeds)
        changed_ids = self.features.table.changes(step).select("patient_id").distinct()
        assignments = self.places.read(
            as_of=step - 1, matching=changed_ids
        ).withColumnRenamed("point", "old_point")
        with cached(
            model.projection.move(assignments, self.features.changed_by(step))
        ) as updates:
            points = updates.where("point IS NOT NULL").select("patient_id", "point")
            ids_to_reproject = updates.where("point IS NULL").select("patient_id")
            if ids_to_reproject.count():
                patients = Patients(
                    merge_features(
                        self.features.table.read(as_of=step, matching=ids_to_reproject)
                    )
                )
                points = points.union(
                    model.projection.apply(patients).select(*points.columns)
                )
            removed = updates.where("old_point IS NOT NULL").selectExpr(
                "patient_id", "cluster_id", "old_point AS point"
            )
            self._move(step, points, removed, centroids, sizes)

    def _move(
        self,
        step: int,
        points: DataFrame,
        removed: DataFrame,
        centroids: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Assign ``points`` to their nearest clusters, subtract the ``removed`` points, and write the new centroids."""
        self.places.upsert(
            step,
            Centres(centroids)
            .assign(points)
            .select("patient_id", "cluster_id", "point"),
        )
        added = self.places.changes(step)
        signed_points = added.withColumn("sign", lit(1)).union(
            removed.withColumn("sign", lit(-1))
        )
        delta_aggs = [
            F.sum(col("sign") * col("point")[component])
            for component in range(centroids.shape[1])
        ]

        sums = centroids * sizes[:, None]
        sizes = sizes.copy()
        for cluster_id, size_delta, *sum_delta in (
            signed_points.groupBy("cluster_id")
            .agg(F.sum("sign"), *delta_aggs)
            .collect()
        ):
            sums[cluster_id] += sum_delta
            sizes[cluster_id] += size_delta
        rows = zip(
            range(len(centroids)),
            sizes.tolist(),
            update_centres(centroids, sums, sizes).tolist(),
        )
        self.history.append(step, create_small_df(self.spark, rows, CENTRE_SCHEMA))


def _save_kmeans_model(patients: Patients, folder: str, settings: Settings) -> None:
    projection, points = embed(patients, settings)
    ClusterModel(projection, fit_centres(points, settings)).save(
        points.sparkSession, folder
    )
