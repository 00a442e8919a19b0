"""Case and control rules, and operators that use them to label patients.

Every input to the rules is either a flag set by some event or the earliest timestamp of some
event. Merging this evidence is associative and commutative, so labelling is a single aggregation
with a map-side combine, regardless of how many events a patient has. For the same reason, stored
evidence can be updated incrementally from new events alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lower,
    try_element_at,
    when,
)

from cohortforge.criteria import DIABETES, Criteria, LabThreshold
from cohortforge.functions.building import built_once, nested_literal
from cohortforge.functions.text import contains_any, matches_any
from cohortforge.operators.events import DIAGNOSIS, LAB, MEDICATION, build_feed_events
from cohortforge.sources.feeds import Feeds

CASE, CONTROL, OTHER = 1, 2, 3
COHORT_NAMES = {CASE: "case", CONTROL: "control", OTHER: "other"}


class Evidence(NamedTuple):
    """Column expressions for the inputs that determine a label. Flags are never null.

    The first five flags indicate that an event matched the `Criteria` set of the same name. The
    two timestamps are the earliest non-null order times for first-line and second-line drugs.
    """

    include_dx: Column
    exclude_dx: Column
    related_dx: Column
    first_rx: Column
    second_rx: Column
    first_rx_ts: Column
    second_rx_ts: Column
    screened: Column
    abnormal: Column

    @classmethod
    @built_once
    def of_event(cls, criteria: Criteria) -> Evidence:
        """Build the evidence for a single row of unified events."""
        is_diagnosis, is_medication, is_lab = (
            col("family") == family for family in (DIAGNOSIS, MEDICATION, LAB)
        )
        code, name = col("name"), lower("name")
        return cls.of_flags(
            include_dx=is_diagnosis & matches_any(code, criteria.include_dx),
            exclude_dx=is_diagnosis & matches_any(code, criteria.exclude_dx),
            related_dx=is_diagnosis & matches_any(code, criteria.related_dx),
            first_rx=is_medication & matches_any(name, criteria.first_rx),
            second_rx=is_medication & matches_any(name, criteria.second_rx),
            screened=is_lab & contains_any(name, criteria.screen_lab),
            abnormal=is_lab
            & exceeds_limit(
                col("value"), get_strictest_limit(name, criteria.lab_limits)
            ),
        )

    @classmethod
    def of_flags(cls, **flags: Column) -> Evidence:
        """Build the evidence for an event at ``event_ts`` from its seven flag expressions."""
        non_null_flags = {name: flag.eqNullSafe(True) for name, flag in flags.items()}
        timestamps = {
            f"{rx_flag}_ts": when(flags[rx_flag], col("event_ts"))
            for rx_flag in ("first_rx", "second_rx")
        }
        return cls(**non_null_flags, **timestamps)

    @classmethod
    def of_columns(cls) -> Evidence:
        """Build the evidence from existing columns named after the fields."""
        return cls(*map(col, cls._fields))

    @classmethod
    def schema(cls) -> str:
        """Return the schema of the evidence columns as a DDL string."""
        return ", ".join(
            f"{name} {'timestamp' if _is_timestamp_field(name) else 'boolean'}"
            for name in cls._fields
        )

    def columns(self) -> list[Column]:
        """Return the expressions, aliased to their field names."""
        return [expr.alias(name) for name, expr in self._asdict().items()]

    def flags(self) -> dict[str, Column]:
        """Return the seven flags, keyed by name."""
        return {
            name: expr
            for name, expr in self._asdict().items()
            if not _is_timestamp_field(name)
        }

    def any_flag(self) -> Column:
        """Return whether any flag is set."""
        return reduce(or_, self.flags().values())

    def merged(self) -> Evidence:
        """Return aggregate expressions that merge the evidence in a group of rows."""
        return Evidence(
            *(
                F.min(expr) if _is_timestamp_field(name) else F.max(expr)
                for name, expr in self._asdict().items()
            )
        )

    def is_candidate(self) -> Column:
        """Return whether the patient has an inclusion diagnosis and no exclusion diagnosis."""
        return self.include_dx & ~self.exclude_dx

    def first_line_came_first(self) -> Column:
        """Return whether a first-line drug strictly preceded all second-line drugs; false if either timestamp is null."""
        return (self.first_rx_ts < self.second_rx_ts).eqNullSafe(True)

    def is_case(self) -> Column:
        """Return whether the patient is a candidate who lacks either drug line or had them in the expected order."""
        return self.is_candidate() & (
            ~self.second_rx | ~self.first_rx | self.first_line_came_first()
        )

    def screened_normal(self) -> Column:
        """Return whether the patient was screened and never had an abnormal lab result."""
        return self.screened & ~self.abnormal

    def is_control(self) -> Column:
        """Return whether the patient screened normal and has no related diagnosis. Medications are ignored."""
        return self.screened_normal() & ~self.related_dx

    def label(self) -> Column:
        """Return `CASE`, `CONTROL` or `OTHER`. `CASE` takes precedence if both rules match."""
        return (
            when(self.is_case(), CASE).when(self.is_control(), CONTROL).otherwise(OTHER)
        )


def get_strictest_limit(test_name: Column, limits: Sequence[LabThreshold]) -> Column:
    """Return a test's strictest limit as a ``(threshold, is_inclusive)`` struct, or null if it has none."""
    loosest_first = sorted(
        limits, key=lambda limit: (-limit.threshold, limit.is_inclusive)
    )
    strictest_by_test = {
        limit.result_name: {
            "threshold": limit.threshold,
            "is_inclusive": limit.is_inclusive,
        }
        for limit in loosest_first
    }
    limit_map = nested_literal(
        strictest_by_test,
        "map<string, struct<threshold: double, is_inclusive: boolean>>",
    )
    return try_element_at(limit_map, test_name)


def exceeds_limit(value: Column, limit: Column) -> Column:
    """Return whether a value is abnormal for the given limit, or null if there is no limit."""
    return when(limit["is_inclusive"], value >= limit["threshold"]).otherwise(
        value > limit["threshold"]
    )


def cohort_name(label: Column) -> Column:
    """Map a numeric label to ``case``, ``control`` or ``other``."""
    return coalesce(
        *(
            when(label == label_value, name)
            for label_value, name in COHORT_NAMES.items()
        )
    )


def aggregate_evidence(events: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Aggregate unified events into one row per patient with the `Evidence` columns."""
    return merge_evidence(
        events.select("patient_id", *Evidence.of_event(criteria).columns())
    )


def merge_evidence(evidence: DataFrame) -> DataFrame:
    """Merge evidence rows into one row per patient."""
    return evidence.groupBy("patient_id").agg(*Evidence.of_columns().merged().columns())


def add_label(evidence: DataFrame) -> DataFrame:
    """Add a ``label`` column derived from each row's evidence."""
    return evidence.withColumn("label", Evidence.of_columns().label())


def label_patients(events: DataFrame, criteria: Criteria = DIABETES) -> DataFrame:
    """Return exactly one ``(patient_id, label)`` row per patient in the unified events."""
    return add_label(aggregate_evidence(events, criteria)).select("patient_id", "label")


def label_feeds(feeds: Feeds, criteria: Criteria = DIABETES) -> DataFrame:
    """Return exactly one ``(patient_id, label)`` row per patient with a valid event in the raw feeds."""
    return label_patients(build_feed_events(feeds, criteria.codes), criteria)


def label_by_each_criteria(
    events: DataFrame, criteria_by_column: Mapping[str, Criteria]
) -> DataFrame:
    """Return one row per patient with a label column for each set of criteria, in a single pass."""
    label_cols = [
        Evidence.of_event(criteria).merged().label().alias(column)
        for column, criteria in criteria_by_column.items()
    ]
    return events.groupBy("patient_id").agg(*label_cols)


def label_by_year(
    events: DataFrame, first_year: int, last_year: int, criteria: Criteria = DIABETES
) -> DataFrame:
    """Return each patient's current and previous label as of each UTC year end, from their first event onward.

    Flags are monotonic, so the timestamp at which each was first set determines the label for every
    year. Events are therefore aggregated once instead of once per year. Events with a null
    timestamp are ignored.
    """
    event_ts = col("event_ts")
    flags = Evidence.of_event(criteria).flags()
    first_flagged_df = (
        events.where(event_ts.isNotNull())
        .select(
            "patient_id",
            event_ts,
            *(when(flag, event_ts).alias(name) for name, flag in flags.items()),
        )
        .groupBy("patient_id")
        .agg(
            F.min(event_ts).alias("first_seen"),
            *(F.min(name).alias(name) for name in flags),
        )
    )

    def label_before(cutoff: Column) -> Column:
        evidence = Evidence(
            **{name: (col(name) < cutoff).eqNullSafe(True) for name in flags},
            first_rx_ts=col("first_rx"),
            second_rx_ts=col("second_rx"),
        )
        return when(col("first_seen") < cutoff, evidence.label())

    year_ends = {
        year: f"{year + 1:04}-01-01T00:00:00Z"
        for year in range(first_year, last_year + 1)
    }
    years = nested_literal(
        [
            {"as_of_year": year, "end": end, "previous_end": year_ends.get(year - 1)}
            for year, end in year_ends.items()
        ],
        "array<struct<as_of_year: int, end: timestamp_ltz, previous_end: timestamp_ltz>>",
    )
    return (
        first_flagged_df.select("*", inline(years))
        .where(col("first_seen") < col("end"))
        .select(
            "as_of_year",
            "patient_id",
            label_before(col("end")).alias("label"),
            label_before(col("previous_end")).alias("previous_label"),
        )
    )


def count_label_transitions(yearly_labels: DataFrame) -> DataFrame:
    """Count the ``patients`` in each ``previous_label`` to ``label`` transition per year.

    ``share`` is their fraction of all patients with that previous label in that year.
    ``previous_label`` is null for new patients.
    """
    transitions = yearly_labels.groupBy("as_of_year", "previous_label", "label").agg(
        count("*").alias("patients")
    )
    previous_label_window = Window.partitionBy("as_of_year", "previous_label")
    return transitions.withColumn(
        "share", col("patients") / F.sum("patients").over(previous_label_window)
    )


def _is_timestamp_field(field: str) -> bool:
    return field.endswith("_ts")
