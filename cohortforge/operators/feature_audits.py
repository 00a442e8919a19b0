"""Audits of the features: their sizes, names that families share, and what candidate lists catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from cohortforge.functions.text import normalize_name
from cohortforge.operators.events import (
    FAMILIES,
    build_feed_events,
    get_distinct_feed_names,
)
from cohortforge.operators.features import tally_events
from cohortforge.operators.joins import join_name_lookup
from cohortforge.sources.feeds import Feeds
from cohortforge.sources.storage import materialize
from cohortforge.sources.tables import create_small_df


def compute_family_sizes(events: DataFrame) -> DataFrame:
    """Per family: its ``events``, its ``feature_rows`` and its distinct ``features``, all 0 if it loaded nothing."""
    tallies = tally_events(events)
    per_name = tallies.groupBy("family", "feature").agg(
        F.sum("events").alias("events"), count("*").alias("rows")
    )
    zeros = [(family, 0, 0) for family in FAMILIES]
    nothing = create_small_df(
        events.sparkSession, zeros, "family string, events int, rows int"
    )
    return (
        per_name.unionByName(nothing, allowMissingColumns=True)
        .groupBy("family")
        .agg(
            F.sum("events").alias("events"),
            F.sum("rows").alias("feature_rows"),
            count("feature").alias("features"),
        )
    )


def find_name_collisions(feeds: Feeds) -> DataFrame:
    """The names that several families use, with their patients in each and in several. Runs jobs when called."""
    shared = (
        get_distinct_feed_names(feeds)
        .groupBy("name")
        .count()
        .where(col("count") > 1)
        .select("name")
    )
    has = {family: col(family).cast("int") for family in FAMILIES}
    return (
        _filter_events_by_name(feeds, shared)
        .groupBy("patient_id", col("name").alias("feature"))
        .agg(*(bool_or(col("family") == family).alias(family) for family in FAMILIES))
        .groupBy("feature")
        .agg(
            *(count_if(family).alias(f"{family}_patients") for family in FAMILIES),
            count_if(sum(has.values()) > 1).alias("clashing_patients"),
            sum(map(F.max, has.values())).alias("families"),
        )
        .where(col("families") > 1)
        .drop("families")
    )


def compute_list_coverage(feeds: Feeds, candidates: DataFrame) -> DataFrame:
    """The events and patients that each list entry catches, and its near misses. Runs jobs when called.

    A near miss is an event that differs from the entry in nothing but case or surrounding white space.
    """
    entries = candidates.withColumns(
        {"family": col("list_name"), "spelling": normalize_name("entry")}
    )
    spellings = get_distinct_feed_names(feeds).withColumn(
        "spelling", normalize_name("name")
    )
    alike = spellings.join(entries, ["family", "spelling"], "left_semi").select(
        "family", "name"
    )
    counts = (
        _filter_events_by_name(feeds, alike)
        .groupBy("family", "name", "patient_id")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("family", "name")
        .agg(F.sum("copies").alias("name_events"), count("*").alias("name_patients"))
        .withColumn("spelling", normalize_name("name"))
    )
    exact = col("name") == col("entry")

    def total(condition: Column, column: str) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        entries.join(counts, ["family", "spelling"], "left")
        .groupBy("list_name", "entry")
        .agg(
            total(exact, "name_events").alias("events"),
            total(exact, "name_patients").alias("patients"),
            total(~exact, "name_events").alias("near_misses"),
        )
    )


def _filter_events_by_name(feeds: Feeds, names: DataFrame) -> DataFrame:
    """The events with the given names. A few names filter the feeds as they are read."""
    return join_name_lookup(
        build_feed_events(feeds), materialize(names), names.columns, "left_semi"
    )
