"""Labelling patients for every phenotype of a rule table, in one pass over the events.

The rules stay a table, so there can be any number of them. They are matched against the distinct
event names rather than the events, and by equi-joins only, prefix and substring rules included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    substring,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.operators.events import (
    DIAGNOSIS,
    LAB,
    MEDICATION,
    build_feed_events,
    get_distinct_feed_names,
)
from cohortforge.operators.joins import group_by_patient, join_name_lookup
from cohortforge.operators.phenotype import (
    CASE,
    CONTROL,
    OTHER,
    Evidence,
    exceeds_limit,
)
from cohortforge.sources.feeds import Feeds
from cohortforge.sources.lists import LAB_LIMIT_SET_NAME
from cohortforge.sources.storage import materialize

SCREEN_SET = "screen_lab"

# The sets that the rules use and the events each applies to; other set names are ignored.
SET_FAMILIES = {
    "include_dx": DIAGNOSIS,
    "exclude_dx": DIAGNOSIS,
    "related_dx": DIAGNOSIS,
    "first_rx": MEDICATION,
    "second_rx": MEDICATION,
    SCREEN_SET: LAB,
    LAB_LIMIT_SET_NAME: LAB,
}


def label_by_rules(feeds: Feeds, rules: DataFrame) -> DataFrame:
    """One ``(phenotype, patient_id, label)`` row per phenotype and patient. Runs jobs when called."""
    labelled = (
        _match_events(feeds, rules)
        .groupBy("patient_id", "phenotype")
        .agg(_rule_label())
    )
    label = coalesce(try_element_at("cohorts", "phenotype"), lit(OTHER))
    return (
        group_by_patient(labelled)
        .agg(map_from_entries(_cohort_memberships()).alias("cohorts"))
        .withColumn("phenotypes", rules.agg(collect_set("phenotype")).scalar())
        .withColumn("phenotype", explode("phenotypes"))
        .select("phenotype", "patient_id", label.alias("label"))
    )


def compute_cohort_overlap(
    feeds: Feeds, rules: DataFrame, criteria: Criteria = DIABETES
) -> DataFrame:
    """Compare each phenotype's cases and controls with those under ``criteria``. Runs jobs when called.

    Gives ``in_both``, ``criteria_only`` and ``phenotype_only`` patients per phenotype and label,
    and their ``overlap``: the size of the intersection over that of the union.
    """
    counts = materialize(_count_memberships(feeds, rules, criteria))
    base_sizes = counts.where(col("phenotype").isNull()).select(
        col("base_label").alias("label"), col("patients").alias("base_size")
    )
    every_cohort = rules.select(
        "phenotype", explode(array(lit(CASE), lit(CONTROL))).alias("label")
    )
    agree = col("label") == col("base_label")
    base_size = zeroifnull("base_size")
    return (
        counts.where(col("phenotype").isNotNull())
        .unionByName(every_cohort, allowMissingColumns=True)
        .groupBy("phenotype", "label")
        .agg(
            F.sum(when(agree, col("patients")).otherwise(0)).alias("in_both"),
            F.sum(when(~agree, col("patients")).otherwise(0)).alias("phenotype_only"),
        )
        .join(base_sizes, "label", "left")
        .select(
            "phenotype",
            "label",
            "in_both",
            (base_size - col("in_both")).alias("criteria_only"),
            "phenotype_only",
            try_divide("in_both", base_size + col("phenotype_only")).alias("overlap"),
        )
    )


def match_names(names: DataFrame, rules: DataFrame) -> DataFrame:
    """For distinct ``(family, name)`` pairs, what each means to each phenotype that it matters to.

    There is an ``in_<set>`` flag per set, and the strictest ``limit`` on the name. A name is cut
    into the pieces that a rule could equal: one per entry length that occurs in the rules, taken
    from the name's start for codes and drugs and from every position for tests.
    """
    set_name = col("set_name")
    rules = rules.withColumn(
        "family",
        coalesce(*(when(set_name == name, of) for name, of in SET_FAMILIES.items())),
    )
    # One row per family.
    lengths = broadcast(
        rules.groupBy("family").agg(collect_set(F.length("entry")).alias("lengths"))
    )
    last_start = when(
        col("family") == LAB, F.length("name") - col("length") + 1
    ).otherwise(1)
    pieces = (
        names.join(lengths, "family")
        .withColumn(
            "length",
            explode(F.filter("lengths", lambda length: length <= F.length("name"))),
        )
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("family", "name", substring("name", "start", "length").alias("entry"))
    )
    limit = struct("threshold", "is_inclusive")
    is_limit = (set_name == LAB_LIMIT_SET_NAME) & col("threshold").isNotNull()
    strictness = when(is_limit, struct("threshold", ~col("is_inclusive")))
    return (
        pieces.join(rules, ["family", "entry"])
        .where(
            (set_name == SCREEN_SET) | col("is_prefix") | (col("entry") == col("name"))
        )
        .groupBy("family", "name", "phenotype")
        .agg(
            *(
                bool_or(set_name == name).alias(f"in_{name}")
                for name in SET_FAMILIES
                if name != LAB_LIMIT_SET_NAME
            ),
            min_by(limit, strictness).alias("limit"),
        )
    )


def _match_events(feeds: Feeds, rules: DataFrame) -> DataFrame:
    """Each event once per phenotype that it matters to, or once with a null phenotype."""
    matches = materialize(match_names(get_distinct_feed_names(feeds), rules))
    return join_name_lookup(
        build_feed_events(feeds), matches, ["family", "name"], "left"
    )


def _count_memberships(feeds: Feeds, rules: DataFrame, criteria: Criteria) -> DataFrame:
    """Patients per phenotype, label and ``base_label``; a null phenotype stands for everyone."""
    base = Evidence.of_columns().merged()
    labelled = (
        _match_events(feeds, rules)
        .select("*", *Evidence.of_event(criteria).columns())
        .groupBy("patient_id", "phenotype")
        .agg(_rule_label(), *base.columns())
    )
    return (
        group_by_patient(labelled)
        .agg(base.label().alias("base_label"), _cohort_memberships().alias("cohorts"))
        .select("base_label", inline(array_append("cohorts", lit(None))))
        .groupBy("phenotype", "label", "base_label")
        .agg(count("*").alias("patients"))
    )


def _rule_label() -> Column:
    """The label that a group of matched events leads to."""
    sets = {
        name: col(f"in_{name}")
        for name, family in SET_FAMILIES.items()
        if family != LAB
    }
    abnormal = exceeds_limit(col("value"), col("limit"))
    evidence = Evidence.of_flags(
        **sets, screened=col(f"in_{SCREEN_SET}"), abnormal=abnormal
    )
    return evidence.merged().label().alias("label")


def _cohort_memberships() -> Column:
    """The phenotypes, with their labels, of which a patient is a case or a control."""
    return collect_list(when(col("label") != OTHER, struct("phenotype", "label")))
