"""Tests for every branch and boundary of the case and control rules, using one synthetic patient each."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col

from cohortforge.criteria import (
    CANDIDATE_LISTS,
    DIABETES,
    PROFILES,
    Criteria,
    LabThreshold,
)
from cohortforge.operators import patient_sets
from cohortforge.operators.events import (
    DIAGNOSIS,
    LAB,
    MEDICATION,
    build_feed_events,
    events_from_records,
    union_events,
)
from cohortforge.operators.phenotype import (
    CASE,
    CONTROL,
    OTHER,
    label_feeds,
    label_patients,
)
from cohortforge.operators.rule_tables import label_by_rules
from cohortforge.sources.feeds import Feeds, read_feeds
from cohortforge.sources.lists import create_rules_df
from tests.compare import assert_same_rows, to_row_counts
from tests.odd_tables import utc, write_tables


class Patient(NamedTuple):
    """A test patient: expected label, raw diagnosis codes, (drug, day) orders and (test, value) lab results."""

    label: int | None
    codes: tuple = ()
    orders: tuple = ()
    results: tuple = ()
    published_label: int | None = None


TYPE2, NORMAL = ("250.00",), (("glucose", "90"),)
PATIENTS = {
    "no medication": Patient(CASE, TYPE2),
    "no insulin": Patient(CASE, ("250.02",), (("metformin", 1),)),
    "insulin only": Patient(CASE, ("250.4",), (("Lantus", 1),)),
    "earliest order counts": Patient(
        CASE, TYPE2, (("METFORMIN", 1), ("lantus", 2), ("metformin", 3))
    ),
    "tied orders": Patient(OTHER, TYPE2, (("metformin", 1), ("lantus", 1))),
    "insulin first": Patient(
        OTHER, TYPE2, (("lantus", 1), ("metformin", 2), ("lantus", 3))
    ),
    "undated insulin": Patient(OTHER, TYPE2, (("metformin", 1), ("lantus", None))),
    "undated beside dated": Patient(
        CASE, TYPE2, (("metformin", 1), ("lantus", None), ("lantus", 2))
    ),
    "type 1 code": Patient(OTHER, ("250.00", "250.01")),
    "other diabetes code": Patient(OTHER, ("250.40",), results=NORMAL),
    "case with normal labs": Patient(CASE, TYPE2, results=NORMAL),
    "at a strict limit": Patient(CONTROL, results=(("Glucose", "110"),)),
    "over a strict limit": Patient(OTHER, results=(("Glucose, Serum", "110.1"),)),
    "at an inclusive limit": Patient(OTHER, results=(("Fasting Glucose", "110"),)),
    "abnormal HbA1c": Patient(OTHER, results=(*NORMAL, ("HbA1c", "6.0"))),
    "HbA1c alone": Patient(OTHER, results=(("HbA1c", "5.0"),)),
    "glucose test without a limit": Patient(
        CONTROL, results=(("Urine glucose", "500"),)
    ),
    "normal mean": Patient(OTHER, results=(("glucose", "80"), ("glucose", "120"))),
    "related code": Patient(OTHER, ("V77.1",), results=NORMAL),
    "code in lower case": Patient(CONTROL, ("v77.1",), results=NORMAL),
    "code without its point": Patient(CONTROL, ("250",), results=NORMAL),
    "control on insulin": Patient(CONTROL, orders=(("lantus", 1),), results=NORMAL),
    "an order alone": Patient(OTHER, orders=(("aspirin", 1),)),
    "thousands separator": Patient(OTHER, results=(("glucose", "1,200"),)),
    "full pregnancy code": Patient(
        CONTROL, ("648.00",), results=NORMAL, published_label=OTHER
    ),
    "short pregnancy code": Patient(
        OTHER, ("648",), results=NORMAL, published_label=CONTROL
    ),
    "misspelt drug": Patient(
        CASE, TYPE2, (("lantus", 1), ("glucatrol", 2)), published_label=OTHER
    ),
    "an empty result alone": Patient(None, results=(("glucose", ""),)),
}


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and utc(2012, 1, day_of_month)


def expected_labels(profile: str) -> dict[str, int]:
    return {
        name: (profile == "published" and patient.published_label) or patient.label
        for name, patient in PATIENTS.items()
        if patient.label
    }


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> Feeds:
    patients, now = PATIENTS.items(), day(9)
    tables = {
        "encounters": [(name, name, now, now) for name in PATIENTS],
        "encounter_dx": [
            (name, code, now) for name, patient in patients for code in patient.codes
        ],
        "medication_orders": [
            (name, day(order_day), drug, now)
            for name, patient in patients
            for drug, order_day in patient.orders
        ],
        "lab_results": [
            (name, now, *result, None, None, now)
            for name, patient in patients
            for result in patient.results
        ],
    }
    return read_feeds(spark, write_tables(tmp_path_factory.mktemp("branches"), tables))


@pytest.mark.parametrize("profile", PROFILES)
def test_each_rule_branch_assigns_expected_label(feeds, profile):
    assert dict(label_feeds(feeds, PROFILES[profile]).collect()) == expected_labels(
        profile
    )


def test_rule_table_assigns_expected_labels(spark, feeds):
    expected = {
        (profile, *patient_label): 1
        for profile in PROFILES
        for patient_label in expected_labels(profile).items()
    }
    assert (
        to_row_counts(label_by_rules(feeds, create_rules_df(spark, PROFILES)))
        == expected
    )


def test_labels_are_unaffected_by_duplicates_row_order_and_code_aggregation(spark, odd):
    feeds = read_feeds(spark, odd)
    duplicated_feeds = Feeds(*(df.union(df).repartition(3) for df in feeds))
    assert_same_rows(
        label_patients(build_feed_events(duplicated_feeds)), label_feeds(feeds)
    )


def test_custom_criteria_label_in_memory_events(spark):
    criteria = Criteria(
        include_dx=["401.*"],
        second_rx={"minoxidil"},
        first_rx=["lisinopril*"],
        screen_lab=["pressure"],
        lab_limits=[
            LabThreshold("pressure", 140, is_inclusive=False),
            LabThreshold("pressure", 140, is_inclusive=True),
        ],
    )
    orders = [("late", day(1), "Minoxidil"), ("late", day(2), "Lisinopril 10 mg")]
    lab_results = [
        ("both", None, "Pressure", 120.0),
        ("high", None, "pressure", 140.0),
        ("well", None, "pressure", 1.0),
    ]
    events = union_events(
        diagnoses=events_from_records(
            spark, DIAGNOSIS, [("both", None, "401.9"), ("late", None, "401.1")]
        ),
        medications=events_from_records(spark, MEDICATION, orders),
        labs=events_from_records(spark, LAB, lab_results),
    )
    labels = dict(label_patients(events, criteria).collect())
    assert labels == {"both": CASE, "late": OTHER, "high": OTHER, "well": CONTROL}


def test_criteria_reject_string_in_place_of_collection():
    with pytest.raises(TypeError, match="screen_lab"):
        Criteria(screen_lab="glucose")


def test_diabetes_sets_have_expected_sizes():
    sizes = {name: len(set(entries)) for name, entries in DIABETES.sets.items()}
    assert list(sizes.values()) == [18, 20, 18, 30, 8, 1]
    assert [len(set(entries)) for entries in CANDIDATE_LISTS["published"].values()] == [
        69,
        39,
        7,
    ]


def test_patient_sets_follow_set_algebra(spark):
    rows = [
        ("a", None, "x"),
        ("a", None, "x"),
        ("a", None, "y"),
        ("b", None, "y"),
        ("c", None, "z"),
        ("d", None, None),
    ]
    events = events_from_records(spark, DIAGNOSIS, rows)
    x, y, z = (
        patient_sets.find_patients_with_any(events, col("code") == code)
        for code in "xyz"
    )

    def concat_ids(df) -> str:
        return "".join(sorted(row.patient_id for row in df.collect()))

    assert concat_ids(patient_sets.union(x, y, z)) == "abc"
    assert concat_ids(patient_sets.intersect_patients(y, x)) == "a"
    assert concat_ids(patient_sets.difference(patient_sets.union(events), x, z)) == "bd"
    assert (
        concat_ids(patient_sets.find_patients_with_none(events, col("code") == "y"))
        == "cd"
    )
    assert concat_ids(patient_sets.semi_join_patients(events, x)) == "aaa"
    assert concat_ids(patient_sets.anti_join_patients(events, z)) == "aaabd"
