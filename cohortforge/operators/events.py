"""Clean the raw feeds into diagnosis, medication and lab events.

IDs and codes are left unchanged; drug and test names are trimmed and lower-cased. Duplicate rows
and rows with a null timestamp are kept. The loaders support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, replace, when

from cohortforge.functions.building import built_once
from cohortforge.functions.numbers import parse_decimal, is_decimal
from cohortforge.functions.text import matches_any, is_present, normalize_name
from cohortforge.sources.feeds import Feeds

DIAGNOSIS, MEDICATION, LAB = FAMILIES = ("diagnosis", "medication", "lab")

EVENT_SCHEMAS = {
    DIAGNOSIS: "patient_id string, event_ts timestamp, code string",
    MEDICATION: "patient_id string, event_ts timestamp, medicine string",
    LAB: "patient_id string, event_ts timestamp, result_name string, value double",
}

# Required columns per feed, keyed by rejection reason, in priority order.
_REQUIRED_COLUMNS = {
    "encounters": {"no_encounter_id": "encounter_id", "no_patient": "member_id"},
    "encounter_dx": {"no_encounter_id": "encounter_id", "no_code": "code_id"},
    "lab_results": {
        "no_result": "numeric_result",
        "no_patient": "member_id",
        "no_name": "result_name",
    },
    "medication_orders": {"no_patient": "member_id", "no_name": "drug_name"},
}


def get_validation_rules(feed: str) -> dict[str, Column]:
    """Return a feed's validation rules, keyed by rejection reason, in priority order."""
    rules = {
        reason: is_present(column) for reason, column in _REQUIRED_COLUMNS[feed].items()
    }
    if feed == "lab_results":
        rules["bad_number"] = is_decimal(_strip_result_commas(), padded=True)
    return rules


@built_once
def is_usable(feed: str) -> Column:
    """Return whether a raw row passes all validation rules for its feed."""
    return reduce(and_, get_validation_rules(feed).values())


def clean_labs(lab_results: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return lab events with a normalised test name and a numeric value, plus ``extra_cols``."""
    return lab_results.where(is_usable("lab_results")).select(
        col("member_id").alias("patient_id"),
        col("date_resulted").alias("event_ts"),
        normalize_name("result_name").alias("result_name"),
        parse_decimal(_strip_result_commas()).alias("value"),
        *extra_cols,
    )


def clean_medications(medication_orders: DataFrame) -> DataFrame:
    """Return medication events with a normalised drug name."""
    return medication_orders.where(is_usable("medication_orders")).select(
        col("member_id").alias("patient_id"),
        col("order_date").alias("event_ts"),
        normalize_name("drug_name").alias("medicine"),
    )


def clean_visits(encounters: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return valid encounters as ``(encounter_id, patient_id, event_ts)``, plus ``extra_cols``."""
    return encounters.where(is_usable("encounters")).select(
        "encounter_id",
        col("member_id").alias("patient_id"),
        col("encounter_datetime").alias("event_ts"),
        *extra_cols,
    )


def clean_codes(encounter_dx: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return valid diagnosis code rows as ``(encounter_id, code)``, plus ``extra_cols``."""
    valid_df = encounter_dx.where(is_usable("encounter_dx"))
    return valid_df.select("encounter_id", col("code_id").alias("code"), *extra_cols)


def count_codes(
    encounter_dx: DataFrame, told_apart: Collection[str] | None = None
) -> DataFrame:
    """Count valid code rows per encounter and code, as ``copies``.

    Pre-aggregating leaves a placeholder ID with at most one row per distinct code, so an ID that
    is duplicated in both feeds cannot cause a many-to-many join explosion.

    Jobs that need only a few codes can list them in ``told_apart``. All other codes are set to
    null and aggregated into one row per encounter, which still records that there was a diagnosis.
    """
    code = col("code")
    code_key = (
        code
        if told_apart is None
        else when(matches_any(code, told_apart), code).alias("code")
    )
    return (
        clean_codes(encounter_dx)
        .groupBy("encounter_id", code_key)
        .agg(count("*").alias("copies"))
    )


def join_diagnoses(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Join code rows to encounters on ``encounter_id``, returning one diagnosis event per match.

    Both sides are shuffled straight from the scan, so adaptive query execution (AQE) can split a
    skewed key on either side.
    """
    joined_df = clean_codes(encounter_dx).join(clean_visits(encounters), "encounter_id")
    return joined_df.select("patient_id", "event_ts", "code")


def count_visits(encounters: DataFrame, dated: bool = False) -> DataFrame:
    """Count valid encounters per encounter ID and patient, as ``visits``, with a null ``event_ts``.

    A placeholder ID then joins to its codes once per patient instead of once per row. If ``dated``
    is true, the rows are not aggregated and keep their timestamps.
    """
    visits = clean_visits(encounters)
    if dated:
        return visits.withColumn("visits", lit(1))
    visit_counts = visits.groupBy("encounter_id", "patient_id").agg(
        count("*").alias("visits")
    )
    return visit_counts.withColumn("event_ts", lit(None).cast("timestamp"))


def join_counted_diagnoses(
    code_counts: DataFrame, visit_counts: DataFrame
) -> DataFrame:
    """Join code counts to visit counts, returning diagnosis events weighted by ``copies``."""
    copies = (col("copies") * col("visits")).alias("copies")
    return code_counts.join(visit_counts, "encounter_id").select(
        "patient_id", "event_ts", "code", copies
    )


def count_diagnoses(
    encounters: DataFrame,
    encounter_dx: DataFrame,
    told_apart: Collection[str] | None = None,
    dated: bool = False,
) -> DataFrame:
    """Return the `join_diagnoses` events, pre-aggregated by `count_codes` and `count_visits`, for aggregation jobs."""
    return join_counted_diagnoses(
        count_codes(encounter_dx, told_apart), count_visits(encounters, dated)
    )


def events_from_records(
    spark: SparkSession, family: str, records: Iterable[Any]
) -> DataFrame:
    """Create one family's events from in-memory tuples, dicts or objects that match its schema."""
    return spark.createDataFrame(list(records), EVENT_SCHEMAS[family])


def union_events(
    *,
    diagnoses: DataFrame | None = None,
    medications: DataFrame | None = None,
    labs: DataFrame | None = None,
) -> DataFrame:
    """Union the given families into the unified event table used by the phenotype and feature operators.

    A single table needs only one aggregation and no joins between families. Its columns are
    ``family, patient_id, event_ts, name, value, copies``. ``name`` is the code, drug or test, and
    ``value`` is null except for labs. ``copies`` is the number of events a row represents, which
    is 1 unless the diagnoses come from `count_diagnoses`.
    """
    null_value = lit(None).cast("double")
    default_copies = lit(1).cast("bigint")
    has_copies = diagnoses is not None and "copies" in diagnoses.columns
    family_specs = (
        (
            DIAGNOSIS,
            diagnoses,
            "code",
            null_value,
            col("copies") if has_copies else default_copies,
        ),
        (MEDICATION, medications, "medicine", null_value, default_copies),
        (LAB, labs, "result_name", col("value"), default_copies),
    )
    family_dfs = [
        events.select(
            lit(family).alias("family"),
            "patient_id",
            "event_ts",
            col(name_col).alias("name"),
            value.alias("value"),
            copies.alias("copies"),
        )
        for family, events, name_col, value, copies in family_specs
        if events is not None
    ]
    if not family_dfs:
        raise ValueError("Give at least one family of events.")
    return reduce(DataFrame.union, family_dfs)


def build_feed_events(
    feeds: Feeds, told_apart: Collection[str] | None = None, dated: bool = False
) -> DataFrame:
    """Build unified events from the raw feeds. Diagnoses are pre-aggregated and have timestamps only if ``dated``."""
    return union_events(
        diagnoses=count_diagnoses(
            feeds.encounters, feeds.encounter_dx, told_apart, dated
        ),
        medications=clean_medications(feeds.medication_orders),
        labs=clean_labs(feeds.lab_results),
    )


def get_distinct_feed_names(feeds: Feeds) -> DataFrame:
    """Return the distinct ``(family, name)`` pairs in the feeds, including those on invalid rows.

    Reads one column per feed, needs no joins, and normalises each distinct raw name only once.
    """

    def select_names(family: str, df: DataFrame, column: str) -> DataFrame:
        name = col(column) if family == DIAGNOSIS else normalize_name(column)
        raw_names = df.where(is_present(column)).select(column).distinct()
        return raw_names.select(lit(family).alias("family"), name.alias("name"))

    codes = select_names(DIAGNOSIS, feeds.encounter_dx, "code_id")
    drugs = select_names(MEDICATION, feeds.medication_orders, "drug_name")
    lab_tests = select_names(LAB, feeds.lab_results, "result_name")
    return codes.union(drugs).union(lab_tests).distinct()


def _strip_result_commas() -> Column:
    """A lab result without its commas, which are taken for thousands separators."""
    return replace("numeric_result", lit(","), lit(""))
