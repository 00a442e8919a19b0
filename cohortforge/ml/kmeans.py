"""k-means on projected points."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    get,
    inline_outer,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from cohortforge.functions.building import nested_literal
from cohortforge.ml.kernels import compute_distances, to_lists, to_matrix, to_structs
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings
from cohortforge.operators.purity import compute_class_balance, purity
from cohortforge.session import run_concurrently
from cohortforge.sources.tables import create_small_df

CENTRES_SCHEMA = (
    "cluster_id int, component int, coordinate double, patients bigint, cost double,"
    " iterations int, all_patients bigint, total_cost double"
)


@dataclass(frozen=True, eq=False)
class Centres:
    """Fitted k-means centres: a clusters-by-components ``coordinates`` matrix and the number of ``iterations`` run."""

    coordinates: np.ndarray
    iterations: int = 0

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest ``cluster_id``, the ``distance`` to it and the ``next_distance``.

        Ties resolve to the lowest ``cluster_id``. ``next_distance`` is the distance to the
        second-nearest centre, or null if there is only one centre.
        """

        def distance_to_centre(centre: Column, cluster_id: Column) -> Column:
            distance = sqrt(squared_norm(zip_with("point", centre, lambda x, y: x - y)))
            return struct(distance.alias("distance"), cluster_id.alias("cluster_id"))

        centres = nested_literal(self.coordinates.tolist(), "array<array<double>>")
        nearest = get("ranked", 0)
        second_nearest = get("ranked", 1)
        return points.withColumn(
            "ranked", sort_array(transform(centres, distance_to_centre))
        ).select(
            *points.columns,
            nearest["cluster_id"].alias("cluster_id"),
            nearest["distance"].alias("distance"),
            second_nearest["distance"].alias("next_distance"),
        )

    def describe(self, points: DataFrame) -> DataFrame:
        """Return each centre's coordinates with the size and cost of its cluster. Triggers a Spark job."""
        clusters = self.assign(points).groupBy("cluster_id")
        totals = clusters.agg(
            count("*"), F.sum(col("distance") ** 2), F.sum(squared_norm())
        )
        sizes = Counter()
        costs = Counter()
        total_cost = 0.0
        for cluster_id, size, cost, cost_from_origin in totals.collect():
            sizes[cluster_id], costs[cluster_id] = size, cost
            total_cost += cost_from_origin
        overall_stats = (self.iterations, sizes.total(), total_cost)
        rows = [
            (
                cluster_id,
                component + 1,
                coordinate,
                sizes[cluster_id],
                costs[cluster_id],
                *overall_stats,
            )
            for (cluster_id, component), coordinate in np.ndenumerate(self.coordinates)
        ]
        return create_small_df(points.sparkSession, rows, CENTRES_SCHEMA)


def squared_norm(point: Column | str = "point") -> Column:
    """Return a point's squared Euclidean norm."""
    return aggregate(point, lit(0.0), lambda acc, x: acc + x * x)


def fit_centres(points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Centres:
    """Fit k-means to the ``point`` column, using k-means|| (parallel k-means++) initialisation."""
    # The block solver, which Spark may otherwise pick, fails on fewer distinct points than centres.
    estimator = KMeans(
        k=settings.clusters,
        maxIter=settings.kmeans_iterations,
        seed=settings.seed,
        solver="row",
    )
    model = estimator.fit(points.select(array_to_vector("point").alias("features")))
    return Centres(np.array(model.clusterCenters()), model.summary.numIter)


def update_centres(
    centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Recompute each centre as the mean of its points from their sum and count. Empty clusters keep their centre."""
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes[:, None], 1), centres)


def sweep_cluster_counts(
    points: DataFrame, k_values: Iterable[int], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit k-means to labelled points for each ``k``, and compare the models by cost and purity.

    The models are fitted concurrently and then scored together in a single pass.
    """
    k_values = list(k_values)
    models = run_concurrently(
        points.sparkSession,
        *(
            partial(fit_centres, points, replace(settings, clusters=k))
            for k in k_values
        ),
    )
    centres = [model.coordinates for model in models]

    @arrow_udf("array<struct<k: int, cluster_id: int, cost: double>>")
    def assign_clusters(column: pa.Array) -> pa.Array:
        matrix = to_matrix(column, centres[0].shape[1])
        distances_per_k = [
            compute_distances(matrix, coordinates) for coordinates in centres
        ]
        assignments = to_structs(
            k=np.tile(np.int32(k_values), len(matrix)),
            cluster_id=np.column_stack(
                [distances.argmin(axis=1) for distances in distances_per_k]
            )
            .astype(np.int32)
            .ravel(),
            cost=np.column_stack(
                [distances.min(axis=1) ** 2 for distances in distances_per_k]
            ).ravel(),
        )
        return to_lists(assignments, len(k_values))

    samples = points.select(
        "label",
        squared_norm().alias("total_cost"),
        assign_clusters("point").alias("places"),
    ).select("label", "total_cost", inline_outer("places"))
    return purity(samples, by=["k"], totals=["cost", "total_cost"]).select(
        "k",
        col("samples").alias("patients"),
        "total_cost",
        compute_class_balance(points)
        .select("largest_class")
        .scalar()
        .alias("largest_class"),
        col("clusters").cast("int"),
        "cost",
        "purity",
    )
