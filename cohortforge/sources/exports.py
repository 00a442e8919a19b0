"""Read and write labels and features as TSV, the format hospitals use to exchange them.

The parsers accept any batch or streaming DataFrame with a ``line_text`` column and pass through
its other columns, such as a line number or file name. Quotes are treated as literal characters,
and extra fields are ignored.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, substring_index, when

from cohortforge.errors import MissingInputError
from cohortforge.functions.numbers import parse_decimal, is_decimal, is_integer
from cohortforge.functions.text import strip
from cohortforge.session import run_concurrently
from cohortforge.sources import files
from cohortforge.sources.storage import write_table

MAX_INT_DIGITS = 9


class ParsedLines(NamedTuple):
    """Records parsed from valid lines, and the malformed lines in their raw form."""

    records: DataFrame
    malformed: DataFrame


class ExportNames(NamedTuple):
    """File or directory names for an export's labels and features."""

    labels: str = "labels.tsv"
    features: str = "features.tsv"


DEFAULT_EXPORT_NAMES = ExportNames()


def write_export(
    labels: DataFrame,
    features: DataFrame,
    folder: str,
    names: ExportNames = DEFAULT_EXPORT_NAMES,
) -> DataFrame:
    """Write materialized labels and long-format features as TSV that round-trips losslessly.

    Fields are not quoted, so rows whose ID or feature name contains a tab or line break are rejected,
    as are rows with an empty feature name or a non-finite value. Rejected rows are quarantined in
    ``folder/set_aside`` with a ``reason`` and returned. An existing export with the same names is overwritten.
    """
    if len({*names, "set_aside", "", ".", ".."}) < 6 or any(
        "/" in name for name in names
    ):
        raise ValueError(
            f"An export needs two different plain file names, unlike {tuple(names)}."
        )
    separator_pattern = r"[\t\r\n]"
    id_error = when(col("patient_id").rlike(separator_pattern), "separator_in_id")
    feature_error = (
        id_error.when(col("feature") == "", "empty_feature")
        .when(col("feature").rlike(separator_pattern), "separator_in_feature")
        .when(~(F.abs("value") < math.inf), "value_not_finite")
    )
    labels = labels.select("patient_id", "label", id_error.alias("reason"))
    features = features.select(
        "patient_id", "feature", "value", feature_error.alias("reason")
    )

    def write_tsv(df: DataFrame, name: str) -> None:
        line = concat_ws(
            "\t", *(col(column).cast("string") for column in df.drop("reason").columns)
        )
        df.where(col("reason").isNull()).select(line).write.mode("overwrite").text(
            f"{folder}/{name}"
        )

    rejected_df = features.unionByName(labels, allowMissingColumns=True).where(
        col("reason").isNotNull()
    )
    return run_concurrently(
        labels.sparkSession,
        lambda: write_table(rejected_df, folder, "set_aside"),
        lambda: write_tsv(labels, names.labels),
        lambda: write_tsv(features, names.features),
    )[0]


def read_export(
    spark: SparkSession, folder: str, names: ExportNames = DEFAULT_EXPORT_NAMES
) -> tuple[ParsedLines, ParsedLines]:
    """Read and parse an export's labels and features."""
    label_lines, feature_lines = (
        read_lines(spark, f"{folder}/{name}") for name in names
    )
    return parse_labels(label_lines), parse_features(feature_lines)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into one row per line, with the source file name."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is nothing at {path}.")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line_text")
    )


def parse_labels(lines_df: DataFrame) -> ParsedLines:
    """Parse lines containing a patient ID and an integer label."""
    patient_id = _get_field(1)
    label = strip(_get_field(2))
    is_valid = (patient_id != "") & is_integer(label, MAX_INT_DIGITS)
    return _split_by_validity(
        lines_df, is_valid, patient_id=patient_id, label=label.try_cast("int")
    )


def parse_features(lines_df: DataFrame) -> ParsedLines:
    """Parse lines containing a patient ID, a feature name and a finite decimal value."""
    patient_id = _get_field(1)
    feature = _get_field(2)
    value = _get_field(3)
    is_valid = (patient_id != "") & (feature != "") & is_decimal(value, padded=True)
    return _split_by_validity(
        lines_df,
        is_valid,
        patient_id=patient_id,
        feature=feature,
        value=parse_decimal(value),
    )


def _get_field(position: int) -> Column:
    """Extract the field at a 1-based position, or an empty string if missing. Cheaper than splitting the line."""
    padded_line = concat("line_text", lit("\t" * position))
    return substring_index(substring_index(padded_line, "\t", position), "\t", -1)


def _split_by_validity(
    lines_df: DataFrame, is_valid: Column, **fields: Column
) -> ParsedLines:
    return ParsedLines(
        records=lines_df.where(is_valid).withColumns(fields).drop("line_text"),
        malformed=lines_df.where(~is_valid | col("line_text").isNull()),
    )
