"""Data quality: what the loaders set aside and why, and audits of the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif, when

from cohortforge.functions.text import is_present, strip
from cohortforge.operators.events import (
    clean_codes,
    clean_labs,
    clean_visits,
    build_feed_events,
    is_usable,
    get_validation_rules,
)
from cohortforge.operators.joins import ALL_PARTITIONS, look_up, flag_probable_matches
from cohortforge.sources.feeds import Feeds
from cohortforge.sources.storage import materialize

ORPHAN = "orphan"

# Each feed is reduced to one row per member before the three meet. The hint serves the same end
# as in `look_up`: a placeholder encounter id shared by many members is split over tasks.
MEMBER_ACTIVITY_QUERY = f"""
WITH codes AS (
    SELECT /*+ COALESCE({ALL_PARTITIONS}) */ encounter_id, count(*) AS code_rows
    FROM encounter_dx WHERE encounter_id <> '' GROUP BY encounter_id
), visits AS (
    SELECT member_id, encounter_id, count(*) AS encounter_rows,
           min(encounter_datetime) AS first_ts, max(encounter_datetime) AS last_ts
    FROM encounters WHERE member_id <> '' GROUP BY member_id, encounter_id
), activity AS (
    SELECT member_id, encounter_rows, coalesce(code_rows, 0) AS code_rows,
           0 AS lab_rows, 0 AS order_rows, first_ts, last_ts
    FROM visits LEFT JOIN codes USING (encounter_id)
    UNION ALL
    SELECT member_id, 0, 0, 1, 0, date_resulted, date_resulted FROM lab_results WHERE member_id <> ''
    UNION ALL
    SELECT member_id, 0, 0, 0, 1, order_date, order_date FROM medication_orders WHERE member_id <> ''
)
SELECT member_id, sum(encounter_rows) AS encounter_rows, sum(code_rows) AS code_rows,
       sum(lab_rows) AS lab_rows, sum(order_rows) AS order_rows,
       min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM activity GROUP BY member_id
"""


def find_invalid_rows(rows: DataFrame, feed: str) -> DataFrame:
    """The rows of a batch or streaming feed that fail a check, whole, with ``feed`` and ``reason``."""
    return rows.where(~is_usable(feed)).withColumns(
        {"feed": lit(feed), "reason": _first_failure_reason(feed)}
    )


def rejected_rows(feeds: Feeds) -> Feeds:
    """For each feed, the rows that give no event, whole, with ``feed`` and ``reason``. Runs jobs when called.

    Besides failing a check of its own, a code row can be an orphan: no usable encounter has its id.
    Such ids are found first, so that the many linked rows stay out of the shuffle.
    """
    orphans = materialize(_find_orphan_ids(feeds))
    invalid = ~is_usable("encounter_dx")
    suspects = flag_probable_matches(feeds.encounter_dx, orphans, "_suspect").where(
        col("_suspect") | invalid
    )
    marked = look_up(
        suspects,
        orphans.toDF("_orphan_id"),
        col("encounter_id") == col("_orphan_id"),
        "left",
    )
    reason = coalesce(_first_failure_reason("encounter_dx"), lit(ORPHAN))
    unlinked = marked.where(col("_orphan_id").isNotNull() | invalid).drop(
        "_suspect", "_orphan_id"
    )
    return Feeds(
        encounters=find_invalid_rows(feeds.encounters, "encounters"),
        encounter_dx=unlinked.withColumns(
            {"feed": lit("encounter_dx"), "reason": reason}
        ),
        lab_results=find_invalid_rows(feeds.lab_results, "lab_results"),
        medication_orders=find_invalid_rows(
            feeds.medication_orders, "medication_orders"
        ),
    )


def count_rejects(rejects: Feeds) -> DataFrame:
    """The number of rejected rows per feed and reason."""
    reasons = reduce(
        DataFrame.union, (rows.select("feed", "reason") for rows in rejects)
    )
    return reasons.groupBy("feed", "reason").agg(count("*").alias("rejected_rows"))


def count_feed_rows(feeds: Feeds) -> DataFrame:
    """The number of rows per feed."""
    counts = (
        rows.agg(lit(feed).alias("feed"), count("*").alias("feed_rows"))
        for feed, rows in feeds._asdict().items()
    )
    return reduce(DataFrame.union, counts)


def audit_encounter_links(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """The encounter ids whose codes are lost or multiplied when they are linked, with the issue.

    The feeds are counted side by side rather than joined, so the audit stays cheap on exactly the
    ids that make the join expensive.
    """
    visits = encounters.where(is_present("encounter_id")).select(
        "encounter_id",
        nullif("member_id", lit("")).alias("member_id"),
        lit(True).alias("is_visit"),
    )
    codes = encounter_dx.where(is_present("encounter_id")).select(
        "encounter_id", is_present("code_id").alias("has_code")
    )
    per_member = (
        visits.unionByName(codes, allowMissingColumns=True)
        .groupBy("encounter_id", "member_id")
        .agg(
            count("is_visit").alias("visits"),
            count("has_code").alias("codes"),
            count_if("has_code").alias("usable_codes"),
        )
    )
    usable_visits = F.sum(
        when(col("member_id").isNotNull(), col("visits")).otherwise(0)
    )
    per_id = per_member.groupBy("encounter_id").agg(
        F.sum("visits").alias("encounter_rows"),
        F.sum("codes").alias("code_rows"),
        count("member_id").alias("members"),
        (usable_visits * F.sum("usable_codes")).alias("diagnoses"),
    )
    issue = (
        when(col("encounter_rows") == 0, "no_encounter")
        .when(col("members") == 0, "no_member")
        .when(col("members") > 1, "several_members")
        .when(col("encounter_rows") > 1, "repeated")
    )
    return per_id.where(issue.isNotNull() & (col("code_rows") > 0)).select(
        "encounter_id",
        issue.alias("issue"),
        "encounter_rows",
        "code_rows",
        "members",
        "diagnoses",
    )


def find_members_without_events(feeds: Feeds) -> DataFrame:
    """The members who had an encounter but no usable event, and therefore get no label."""
    seen = (
        feeds.encounters.where(is_present("member_id"))
        .groupBy("member_id")
        .agg(
            count("*").alias("encounter_rows"),
            F.max("encounter_datetime").alias("last_ts"),
        )
    )
    patients = (
        build_feed_events(feeds, told_apart=())
        .select(col("patient_id").alias("member_id"))
        .distinct()
    )
    return seen.join(patients, "member_id", "left_anti")


def audit_lab_units(lab_results: DataFrame) -> DataFrame:
    """The loaded ``results`` of each test per unit as written, with their ``share`` and ``mean_value``.

    Limits and features ignore units, so a test that comes in several needs a look before use.
    """
    units = nullif(strip("units"), lit("")).alias("units")
    per_unit = (
        clean_labs(lab_results, "units")
        .groupBy("result_name", "units")
        .agg(count("*").alias("results"), F.sum("value").alias("total"))
        .groupBy("result_name", units)
        .agg(
            F.sum("results").alias("results"),
            (F.sum("total") / F.sum("results")).alias("mean_value"),
        )
    )
    return per_unit.withColumn(
        "share",
        col("results") / F.sum("results").over(Window.partitionBy("result_name")),
    )


def _find_orphan_ids(feeds: Feeds) -> DataFrame:
    codes = clean_codes(feeds.encounter_dx).select(
        "encounter_id", lit(False).alias("known")
    )
    visits = clean_visits(feeds.encounters).select(
        "encounter_id", lit(True).alias("known")
    )
    ids = codes.union(visits).groupBy("encounter_id").agg(F.max("known").alias("known"))
    return ids.where(~col("known")).drop("known")


def _first_failure_reason(feed: str) -> Column:
    return coalesce(
        *(
            when(~passed, reason)
            for reason, passed in get_validation_rules(feed).items()
        )
    )
