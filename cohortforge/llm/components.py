"""Connected components of an edge list, using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cohortforge.operators.joins import look_up
from cohortforge.sources.storage import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``input_edges`` has two columns of node ids. No iteration increases the edge count or collects
    a node's adjacency list, and a path graph converges in a logarithmic number of iterations.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("root")
    edges = store(
        input_edges.select(*endpoints).where(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    joined = look_up(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        look_up(edges, _min_neighbours(edges), "node")
        .select(src_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    return (
        endpoints.groupBy("end")
        .agg((F.max("has_root") * count("*")).alias("links"))
        .where("links > 1")
        .isEmpty()
    )
