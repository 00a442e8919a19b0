"""Assign consecutive row numbers in sort order without moving all data to a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from cohortforge.functions.building import nested_literal
from cohortforge.sources.storage import materialize


def add_row_numbers(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add zero-based row numbers, ordered by a unique column. Triggers Spark jobs.

    Rows are sorted within range partitions and materialized with an ID that is consecutive in each
    partition. Materializing fixes the sampled range bounds, so a recomputed task cannot change
    them. Only one summary row per partition is collected, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    cumulative_count = 0
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = cumulative_count - min_id
        cumulative_count += row_count
    row_number = col("_serial") + get(nested_literal(offsets, "array<bigint>"), "_part")
    return sorted_df.select(*df.columns, row_number.alias(output_col))
