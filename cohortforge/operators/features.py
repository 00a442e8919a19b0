"""Patient features: how often each code and drug occurs, and the mean of each lab test.

A *long* feature table has a row per ``(patient_id, feature, value)``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    greatest,
    least,
    lit,
    regexp_extract,
    when,
)

from cohortforge.operators.events import DIAGNOSIS, FAMILIES, LAB, MEDICATION
from cohortforge.operators.joins import join_name_lookup
from cohortforge.sources.storage import COMPRESSION_OPTIONS, materialize

FEATURE_AGG_KEY = ("patient_id", "family", "feature")
SAMPLE_ID_DIGITS = 9
SAMPLE_MODULUS = 17


def tally_events(events: DataFrame) -> DataFrame:
    """Per family, patient and feature: the ``events``, their ``total`` value and the feature ``value``.

    Takes stacked events, batch or streaming. Tallies of different deliveries can be added with
    `merge_tallies`.
    """
    return merge_tallies(
        events.withColumnsRenamed(
            {"name": "feature", "copies": "events", "value": "total"}
        )
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Add up tallies of the same key. A mean comes from the totals, never from other means."""
    events, total = F.sum("events"), F.sum("total")
    value = when(col("family") == LAB, total / events).otherwise(events.cast("double"))
    return tallies.groupBy(*FEATURE_AGG_KEY).agg(
        events.alias("events"), total.alias("total"), value.alias("value")
    )


def build_features(
    events: DataFrame,
    candidates: DataFrame | None = None,
    families: Collection[str] = FAMILIES,
) -> DataFrame:
    """The long feature table of stacked events, in one aggregation.

    Families share one namespace; where a patient has a name in several, the largest value counts.
    With ``candidates``, which are read at once, each of the ``families`` keeps only the names on its list.
    """
    kept = (
        events
        if candidates is None
        else filter_candidates(events, candidates, families)
    )
    return kept.groupBy("patient_id", col("name").alias("feature")).agg(
        aggregate_feature_value(lit(True)).alias("value")
    )


def aggregate_feature_value(counts: Column) -> Column:
    """Over those of one patient's events of one name that count: the code count, order count or lab mean."""
    count = {
        family: F.sum(when(counts & (col("family") == family), col("copies")))
        for family in FAMILIES
    }
    # Rounding must not carry a mean outside its results, or equal results would seem to vary.
    mean = least(greatest(F.sum("value") / count[LAB], F.min("value")), F.max("value"))
    return greatest(count[DIAGNOSIS], count[MEDICATION], when(count[LAB] > 0, mean))


def merge_features(features: DataFrame) -> DataFrame:
    """One row per patient and feature, with the largest of its values."""
    return features.groupBy("patient_id", "feature").agg(F.max("value").alias("value"))


def merge_families(tallies: DataFrame) -> DataFrame:
    """`merge_features` for stored tallies, with a result that is as cheap to read again. Runs jobs when called.

    Only the rows of names that occur in several families are shuffled and copied.
    """
    names = tallies.groupBy("feature").agg(
        (count_distinct("family") > 1).alias("is_shared")
    )
    shared = materialize(names.where("is_shared"))
    marked = join_name_lookup(
        tallies.select("patient_id", "feature", "value"), shared, "feature", "left"
    )
    merged = materialize(
        merge_features(marked.where("is_shared")), **COMPRESSION_OPTIONS
    )
    return merged.unionByName(marked.where("is_shared IS NULL").drop("is_shared"))


def filter_candidates(
    events: DataFrame, candidates: DataFrame, families: Collection[str] = FAMILIES
) -> DataFrame:
    """The stacked events whose name is, exactly, on the candidate list named after their family.

    Only the given ``families`` have a list, even if it is empty. The others keep all their events.
    """
    if set(families) >= set(FAMILIES):
        return join_name_lookup(
            events, _select_candidate_names(candidates), ["family", "name"], "left_semi"
        )
    return flag_candidates(events, candidates, families).where("listed").drop("listed")


def flag_candidates(
    events: DataFrame, candidates: DataFrame, families: Collection[str] = FAMILIES
) -> DataFrame:
    """Add ``listed``, which is true for the events that `keep_candidates` keeps and null for the rest."""
    listed = (
        _select_candidate_names(candidates).distinct().withColumn("listed", lit(True))
    )
    marked = join_name_lookup(events, listed, ["family", "name"], "left")
    return marked.withColumn(
        "listed", col("listed") | ~col("family").isin(list(families))
    )


def qualify_names(events: DataFrame) -> DataFrame:
    """Put each name's family in front of it, to keep a drug apart from a test of the same name."""
    return events.withColumn("name", concat_ws(":", "family", "name"))


def sample_by_id(rows: DataFrame, one_in: int = SAMPLE_MODULUS) -> DataFrame:
    """All rows of the patients whose id starts with nine digits that ``one_in`` divides.

    Unlike a random sample, this keeps patients whole and picks the same ones from every table.
    """
    number = regexp_extract(
        "patient_id", rf"\A[0-9]{{{SAMPLE_ID_DIGITS}}}", 0
    ).try_cast("bigint")
    return rows.where(number % one_in == 0)


def _select_candidate_names(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        col("list_name").alias("family"), col("entry").alias("name")
    )
