"""Set operations for building custom cohorts that the case and control rules do not cover.

A patient set is a DataFrame with one distinct ``patient_id`` per row. Events are reduced to
patient sets before joining, so patients with many events cannot cause a join explosion.

    treated = find_patients_with_any(medications, F.col("medicine") == "metformin")
    untested = difference(treated, find_patients_with_any(labs, F.col("result_name") == "hba1c"))
    semi_join_patients(diagnoses, untested)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from cohortforge.operators.joins import look_up


def union(*dfs: DataFrame) -> DataFrame:
    """Return the distinct patients that appear in any of the given patient sets or tables."""
    return reduce(DataFrame.union, (df.select("patient_id") for df in dfs)).distinct()


def intersect_patients(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Return the patients that are in all of the sets."""
    return reduce(
        lambda acc, df: acc.join(df, "patient_id", "left_semi"), others, first
    )


def difference(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Return the patients in the first set that are in none of the others."""
    return reduce(
        lambda acc, df: acc.join(df, "patient_id", "left_anti"), others, first
    )


def find_patients_with_any(events: DataFrame, condition: Column) -> DataFrame:
    """Return the patients with at least one event that meets the condition."""
    return union(events.where(condition))


def find_patients_with_none(events: DataFrame, condition: Column) -> DataFrame:
    """Return the patients that have events, but none that meet the condition."""
    match_counts = events.groupBy("patient_id").agg(
        count_if(condition).alias("matches")
    )
    return match_counts.where(col("matches") == 0).select("patient_id")


def find_patients_with_label(labels: DataFrame, label: int) -> DataFrame:
    """Return the patients with the given cohort label."""
    return labels.where(col("label") == label).select("patient_id")


def semi_join_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the rows whose patient is in the set, preserving all columns and duplicates."""
    return look_up(df, patients, "patient_id", "left_semi")


def anti_join_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the rows whose patient is not in the set, preserving all columns and duplicates."""
    return look_up(df, patients, "patient_id", "left_anti")
