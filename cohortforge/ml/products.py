"""Join-based row and column sums of the standardised patient matrix, for any vocabulary size.

The matrix is dense, but all patients who lack a feature share the same z-score for it. The sum over
absent entries is therefore computed as a grand total minus the contribution of the observed entries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from cohortforge.ml.scaling import standard_score
from cohortforge.operators.joins import look_up
from cohortforge.operators.profiles import Patients

# An absent feature's z-score exceeds this in magnitude only if nearly every patient has it. Such features
# are summed separately to avoid catastrophic cancellation for patients who have all of them.
EXTREME_SCORE_THRESHOLD = 100.0


def sum_by_patient(
    patients: Patients,
    feature_table: DataFrame,
    terms_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the roster with ``sums``: each term of ``terms_fn(score)`` summed over all of the model's features.

    Terms may reference columns of ``feature_table``. Also counts ``known_features`` and ``unknown_features``.
    """
    absent_score = standard_score(lit(0.0))
    feature_table = feature_table.withColumns(
        {
            "absent_score": absent_score,
            "extreme": F.abs(absent_score) > EXTREME_SCORE_THRESHOLD,
        }
    )
    is_extreme = col("extreme")
    absent_terms = terms_fn(col("absent_score"))
    observed_terms = terms_fn(col("score"))

    def sum_where(values: Sequence[Column], condition: Column) -> Column:
        return array(*(zeroifnull(F.sum(when(condition, value))) for value in values))

    totals = struct(
        sum_where(absent_terms, ~is_extreme).alias("usual"),
        sum_where(absent_terms, is_extreme).alias("extreme"),
        count_if(is_extreme).alias("count"),
    )
    scores = look_up(patients.rows, feature_table, "feature", "left").withColumn(
        "score", standard_score(col("value"))
    )
    is_known = col("value").isNotNull() & is_extreme.isNotNull()
    observed_sums = patients.summarize(
        scores.groupBy("patient_id"),
        known_features=count_if(is_known).cast("int"),
        unknown_features=(count("value") - count_if(is_known)).cast("int"),
        gains=sum_where(
            [
                term - when(is_extreme, 0.0).otherwise(absent)
                for term, absent in zip(observed_terms, absent_terms)
            ],
            is_known,
        ),
        extreme_held=sum_where(absent_terms, is_known & is_extreme),
        extreme_count=count_if(is_known & is_extreme),
    )

    def add_absent_terms(partial_sum: Column, index: Column) -> Column:
        absent_extreme_sum = col("totals.extreme")[index] - col("extreme_held")[index]
        has_absent_extreme = col("extreme_count") < col("totals.count")
        return (
            partial_sum
            + col("totals.usual")[index]
            + when(has_absent_extreme, absent_extreme_sum).otherwise(0.0)
        )

    summed = observed_sums.withColumn(
        "totals", feature_table.agg(totals).scalar()
    ).withColumn("sums", transform("gains", add_absent_terms))
    return summed.select(
        "patient_id", *patients.facts, "sums", "known_features", "unknown_features"
    )


def sum_by_feature(
    patients: Patients, feature_table: DataFrame, weights: DataFrame, num_weights: int
) -> DataFrame:
    """Return ``feature_table`` with ``sums``: each feature's weighted z-score sums over all training patients.

    ``weights`` must be materialised, with a ``weights`` array of length ``num_weights`` for every ``patient_id``.
    """
    weight_cols = [col("weights")[i] for i in range(num_weights)]
    scores = look_up(
        patients.features, feature_table.select("feature", "mean", "std"), "feature"
    )
    scores = scores.select(
        "patient_id", "feature", standard_score(col("value")).alias("score")
    )
    observed_sums = (
        look_up(scores, weights.select("patient_id", "weights"), "patient_id")
        .groupBy("feature")
        .agg(
            array(*(F.sum(weight * col("score")) for weight in weight_cols)).alias(
                "held_sums"
            ),
            array(*map(F.sum, weight_cols)).alias("held_weights"),
        )
    )
    absent_score = when(
        col("patients_with") < col("patients"), standard_score(lit(0.0))
    ).otherwise(0.0)

    def add_absent_terms(partial_sum: Column, index: Column) -> Column:
        return partial_sum + absent_score * (
            col("all_weights")[index] - col("held_weights")[index]
        )

    joined = feature_table.join(observed_sums, "feature").withColumn(
        "all_weights", weights.agg(array(*map(F.sum, weight_cols))).scalar()
    )
    return joined.select(
        *feature_table.columns, transform("held_sums", add_absent_terms).alias("sums")
    )
