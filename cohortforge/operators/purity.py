"""Metrics for evaluating clusters against labels.

The input is a DataFrame of samples with a ``cluster_id`` and a ``label``. ``by`` lists the columns
that identify independent clusterings, and ``weight`` names a count column for pre-aggregated rows.
Samples are first aggregated into contingency cells, so large clusters or clusterings cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cohortforge.operators.joins import look_up


def count_contingency_cells(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``samples`` per cluster and label, excluding rows where either is null."""
    valid_samples = samples.where(
        col("cluster_id").isNotNull() & col("label").isNotNull()
    )
    return valid_samples.groupBy(*by, "cluster_id", "label").agg(
        count("*").alias("samples")
    )


def build_contingency_table(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the contingency cells with their ``share_of_cluster`` and ``share_of_label``.

    Cluster totals use a window, since a cluster has only one cell per label. A label has one cell
    per cluster and the number of clusters is unbounded, so label totals are aggregated and joined.
    """
    cells = count_contingency_cells(samples, by)
    label_totals = cells.groupBy(*by, "label").agg(
        F.sum("samples").alias("label_total")
    )
    cluster_total = F.sum("samples").over(Window.partitionBy(*by, "cluster_id"))
    return look_up(cells, label_totals, [*by, "label"]).select(
        *cells.columns,
        (col("samples") / cluster_total).alias("share_of_cluster"),
        (col("samples") / col("label_total")).alias("share_of_label"),
    )


def find_majority_labels(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's most common label and its share of the cluster; ties go to the lowest label."""
    sort_key = struct(-col("samples"), "label")
    return (
        count_contingency_cells(samples, by)
        .groupBy(*by, "cluster_id")
        .agg(
            F.sum("samples").alias("samples"),
            F.max("samples").alias("majority"),
            min_by("label", sort_key).alias("majority_label"),
        )
        .withColumn("majority_share", col("majority") / col("samples"))
    )


def purity(
    samples: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute purity: the fraction of samples that have their cluster's most common label.

    Returns ``ignored_rows, samples, clusters, majority_total, purity`` per clustering. A row is
    ignored if its cluster, label or weight is null or its weight is negative. A clustering with no
    valid samples still gets a row, with a null purity. Columns in ``totals`` are also summed.
    """
    total_aggs = [F.sum(column).alias(column) for column in totals]
    row_weight = lit(1) if weight is None else col(weight)
    is_valid = (
        col("cluster_id").isNotNull() & col("label").isNotNull() & (row_weight >= 0)
    ).eqNullSafe(True)
    cells = samples.groupBy(*by, "cluster_id", "label").agg(
        F.sum(when(is_valid, row_weight)).alias("cell"),
        count_if(~is_valid).alias("ignored"),
        *total_aggs,
    )
    clusters = cells.groupBy(*by, "cluster_id").agg(
        F.sum("cell").alias("size"),
        F.max("cell").alias("majority"),
        F.sum("ignored").alias("ignored"),
        *total_aggs,
    )
    return clusters.groupBy(*by).agg(
        zeroifnull(F.sum("ignored")).alias("ignored_rows"),
        zeroifnull(F.sum("size")).alias("samples"),
        count("size").alias("clusters"),
        zeroifnull(F.sum("majority")).alias("majority_total"),
        try_divide(F.sum("majority"), F.sum("size")).alias("purity"),
        *total_aggs,
    )


def compute_agreement_scores(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``adjusted_rand`` index and normalised ``mutual_information`` of clusters and labels.

    Purity approaches 1 as clusters get smaller, regardless of their contents. These metrics stay
    near 0 when clusters are independent of the labels, so they can compare clusterings of different
    sizes. Each is null when its denominator is zero. The index follows Hubert and Arabie (1985),
    and the mutual information is normalised by the arithmetic mean of the two entropies.
    """
    grouping_sets = {
        "cell": ["cluster_id", "label"],
        "cluster": ["cluster_id"],
        "label": ["label"],
    }
    group_counts = (
        count_contingency_cells(samples, by)
        .groupingSets(
            [[*by, *keys] for keys in grouping_sets.values()],
            *by,
            "cluster_id",
            "label",
        )
        .agg(F.sum("samples").alias("size"))
    )
    level = (
        when(col("label").isNull(), "cluster")
        .when(col("cluster_id").isNull(), "label")
        .otherwise("cell")
    )
    sizes = {name: when(level == name, col("size")) for name in grouping_sets}
    total = F.sum(sizes["cell"])
    pair_counts = {name: F.sum(n * (n - 1.0)) for name, n in sizes.items()}
    entropy = {
        name: when(count(n) > 1, log(total) - F.sum(n * log(n)) / total).otherwise(0.0)
        for name, n in sizes.items()
    }
    expected_index = pair_counts["cluster"] * try_divide(
        pair_counts["label"], total * (total - 1.0)
    )
    max_index = (pair_counts["cluster"] + pair_counts["label"]) / 2
    entropy_sum = entropy["cluster"] + entropy["label"]
    return group_counts.groupBy(*by).agg(
        total.alias("samples"),
        count(sizes["cluster"]).alias("clusters"),
        try_divide(
            pair_counts["cell"] - expected_index, max_index - expected_index
        ).alias("adjusted_rand"),
        try_divide(entropy_sum - entropy["cell"], entropy_sum / 2).alias(
            "mutual_information"
        ),
    )


def compute_class_balance(samples: DataFrame) -> DataFrame:
    """Return one row counting the labelled ``samples`` and the ``largest_class``, whose share is the minimum purity."""
    class_counts = samples.where(col("label").isNotNull()).groupBy("label").count()
    return class_counts.agg(
        zeroifnull(F.sum("count")).alias("samples"),
        zeroifnull(F.max("count")).alias("largest_class"),
    )
