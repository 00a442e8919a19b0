"""Pairwise feature correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cohortforge.ml.scaling import FittedFeatures, assign_feature_blocks, standard_score
from cohortforge.operators.joins import join_name_lookup
from cohortforge.operators.profiles import Patients


def compute_correlations(patients: Patients, fitted: FittedFeatures) -> DataFrame:
    """Return ``patients_with_both`` and the Pearson ``correlation`` for each pair ``feature_a < feature_b``.

    A patient's z-score is the feature's baseline (``base``) plus a delta (``step``) if the feature is
    present. Only the products of deltas need patient rows, so one pass sums them over co-occurring
    pairs, and the rest is derived from the baselines. The correlation is null if either feature is constant.
    """
    block, num_blocks = assign_feature_blocks(fitted)
    baseline = when(
        col("patients_with") < col("patients"), standard_score(lit(0.0))
    ).otherwise(0.0)
    feature_stats = fitted.table.select(
        "feature", "mean", "std", baseline.alias("base"), block
    )
    delta = (standard_score(col("value")) - col("base")).alias("step")
    deltas = join_name_lookup(patients.features, feature_stats, "feature").select(
        col("patient_id").alias("owner"),
        "block",
        struct("feature", delta).alias("item"),
    )
    pair_columns = col("a.feature").alias("feature_a"), col("b.feature").alias(
        "feature_b"
    )
    cooccurrences = (
        _generate_feature_pairs(deltas, num_blocks)
        .groupBy(*pair_columns)
        .agg(
            count("*").alias("both"),
            F.sum(col("a.step") * col("b.step")).alias("product"),
        )
    )

    vocabulary = feature_stats.select(
        lit("").alias("owner"), "block", struct("feature", "base", "std").alias("item")
    )
    dot_product = zeroifnull("product") - fitted.patients * col("a.base") * col(
        "b.base"
    )
    correlation = greatest(
        lit(-1.0), least(lit(1.0), dot_product / max(fitted.patients - 1, 1))
    )
    return (
        _generate_feature_pairs(vocabulary, num_blocks, every_block=True)
        .select(*pair_columns, "a", "b")
        .join(cooccurrences, ["feature_a", "feature_b"], "left")
        .select(
            "feature_a",
            "feature_b",
            zeroifnull("both").alias("patients_with_both"),
            when((col("a.std") > 0) & (col("b.std") > 0), correlation).alias(
                "correlation"
            ),
        )
    )


def _generate_feature_pairs(
    items: DataFrame, num_blocks: int, every_block: bool = False
) -> DataFrame:
    """Return all item pairs ``a`` and ``b`` with the same ``owner`` and ``a.feature < b.feature``.

    Items are grouped by block, and block pairs are repartitioned before being exploded, so a very long
    list is spread over many tasks. ``every_block`` assumes a single owner with items in every block.
    """
    left_blocks = (
        items.repartition("owner", "block")
        .groupBy("owner", "block")
        .agg(collect_list("item").alias("left"))
    )
    if num_blocks == 1:
        block_pairs = left_blocks.withColumn("right", col("left"))
    else:
        right_blocks = left_blocks.toDF("owner", "other_block", "right")
        if every_block:
            left_blocks = left_blocks.withColumn(
                "other_block", explode(sequence(lit(0), lit(num_blocks - 1)))
            )
        block_pairs = left_blocks.join(
            right_blocks, "other_block" if every_block else "owner"
        )
        block_pairs = block_pairs.repartition(
            int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    item_pairs = block_pairs.select(explode("left").alias("a"), "right").select(
        "a", explode("right").alias("b")
    )
    return item_pairs.where(col("a.feature") < col("b.feature"))
