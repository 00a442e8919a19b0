"""Readers for manually maintained lists: candidate features and user-defined phenotype criteria."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)

from cohortforge.criteria import Criteria
from cohortforge.errors import MissingInputError
from cohortforge.functions.csv_text import first_field
from cohortforge.functions.text import PREFIX_WILDCARD, normalize_name, strip
from cohortforge.sources import files
from cohortforge.sources.tables import get_schema_ddl, create_small_df

LAB_LIMIT_SET_NAME = "lab_limit"
RULE_SCHEMA = "phenotype string, set_name string, entry string, is_prefix boolean, threshold double, is_inclusive boolean"


def parse_candidates(lines_df: DataFrame) -> DataFrame:
    """Parse ``(list_name, line_text)`` rows into distinct ``(list_name, entry)`` pairs.

    Entries are lowercased but not trimmed. A bare carriage return also separates entries, to
    support lists saved by legacy spreadsheet programs.
    """
    tokens = split("line_text", r"[\r\n]")
    return (
        lines_df.select("list_name", explode(tokens).alias("piece"))
        .where(col("piece") != "")
        .select("list_name", lower("piece").alias("entry"))
        .distinct()
    )


def read_candidates(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read candidate lists from text files with one entry per line. ``paths`` is keyed by list name."""
    for name, path in paths.items():
        if not files.exists(spark, path):
            raise MissingInputError(
                f"The {name} list is missing: there is nothing at {path}."
            )
    list_dfs = (
        spark.read.text(path).select(
            lit(name).alias("list_name"), col("value").alias("line_text")
        )
        for name, path in paths.items()
    )
    return parse_candidates(reduce(DataFrame.union, list_dfs))


def create_candidates_df(
    spark: SparkSession, lists: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Create a candidates DataFrame from in-memory lists, without normalizing the entries."""
    rows = [(name, entry) for name, entries in lists.items() for entry in set(entries)]
    return create_small_df(spark, rows, "list_name string, entry string")


def parse_rules(criteria_lines: DataFrame, lab_limits: DataFrame) -> DataFrame:
    """Parse criteria file lines and lab limits into one DataFrame of distinct rules.

    A line's entry is its first CSV field. Codes (sets ending in ``_dx``) are kept verbatim, and
    names are normalized like event names. A trailing ``*`` is removed and sets ``is_prefix``.
    Each limit becomes a rule in the ``lab_limit`` set. Empty entries, entries with unclosed quotes
    and limits with non-finite thresholds are dropped.
    """
    raw_entry = first_field(regexp_replace("line_text", r"\r\z", ""))
    normalized_entry = when(col("set_name").endswith("_dx"), raw_entry).otherwise(
        lower(strip(raw_entry))
    )
    set_rules = criteria_lines.withColumn("written", normalized_entry).select(
        "phenotype",
        "set_name",
        regexp_replace("written", rf"\{PREFIX_WILDCARD}\z", "").alias("entry"),
        col("written").endswith(PREFIX_WILDCARD).alias("is_prefix"),
    )
    limit_rules = lab_limits.where(F.abs("threshold") < float("inf")).select(
        "phenotype",
        lit(LAB_LIMIT_SET_NAME).alias("set_name"),
        normalize_name("result_name").alias("entry"),
        lit(False).alias("is_prefix"),
        "threshold",
        "is_inclusive",
    )
    return (
        set_rules.unionByName(limit_rules, allowMissingColumns=True)
        .where(col("entry") != "")
        .distinct()
    )


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Read rules from the headerless criteria files ``folder/<phenotype>/<set_name>.csv``.

    Optional lab limits are read from ``folder/lab_limits.csv``, which must have the header
    ``phenotype,result_name,threshold,is_inclusive``.
    """
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    path_pattern = r"([^/]+)/([^/]+)\.csv\z"
    lines_df = spark.read.text(f"{folder}/*/*.csv").select(
        regexp_extract(file_path, path_pattern, 1).alias("phenotype"),
        regexp_extract(file_path, path_pattern, 2).alias("set_name"),
        col("value").alias("line_text"),
    )
    limits_path = f"{folder}/lab_limits.csv"
    schema = get_schema_ddl("lab_limits")
    if not files.exists(spark, limits_path):
        return parse_rules(lines_df, create_small_df(spark, [], schema))
    limits_df = spark.read.csv(
        limits_path,
        schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    return parse_rules(lines_df, limits_df)


def create_rules_df(
    spark: SparkSession, phenotypes: Mapping[str, Criteria]
) -> DataFrame:
    """Create a rules DataFrame from in-memory criteria keyed by phenotype name."""
    rows = set()
    for phenotype, criteria in phenotypes.items():
        for set_name, entries in criteria.sets.items():
            rows.update(
                (
                    phenotype,
                    set_name,
                    entry.removesuffix(PREFIX_WILDCARD),
                    entry.endswith(PREFIX_WILDCARD),
                    None,
                    None,
                )
                for entry in entries
            )
        rows.update(
            (
                phenotype,
                LAB_LIMIT_SET_NAME,
                limit.result_name,
                False,
                limit.threshold,
                limit.is_inclusive,
            )
            for limit in criteria.lab_limits
        )
    return create_small_df(spark, rows, RULE_SCHEMA)
