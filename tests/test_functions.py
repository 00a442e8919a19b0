"""Tests comparing column functions with plain Python equivalents on generated text."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column
from pyspark.sql.functions import col, when

from cohortforge.functions import csv_text, numbers, text, times
from cohortforge.functions.vectors import sparse_vector
from cohortforge.sources.tables import create_small_df
from tests.odd_tables import NUMERIC_RESULTS, NON_NUMERIC_RESULTS, utc

# Each example runs a Spark job, so use few examples with many values each.
batch_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=60)


def value() -> Column:
    return col("text")


def evaluate(spark, expression: Column, texts: list) -> list:
    """Evaluate an expression over the `value()` column and return one result per input string."""
    df = create_small_df(spark, zip(texts), "text string")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_whitespace_matches_unicode_definition(spark):
    characters = [chr(code) for code in range(0x3100)]
    flags = evaluate(spark, value().rlike(r"\p{IsWhite_Space}"), characters)
    assert (
        "".join(character for character, flag in zip(characters, flags) if flag)
        == text.WHITE_SPACE
    )


@batch_test_settings
@given(
    batches(
        st.text(
            "aZ~!ÄàİΣ😀\x00\x1f\u200b" + text.WHITE_SPACE[:9] + "\u3000", max_size=4
        )
    )
)
def test_names_are_stripped_and_lower_cased(spark, names):
    expected = [name.strip(text.WHITE_SPACE).lower() for name in names]
    assert evaluate(spark, text.normalize_name("text"), names) == expected


@batch_test_settings
@given(batches(st.text("01990199.+-eEdf \xa0\n", max_size=6)), st.booleans())
def test_decimals_are_parsed_strictly(spark, generated, padded):
    def parse(raw: str) -> float | None:
        stripped = raw.strip(text.WHITE_SPACE) if padded else raw
        match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.ASCII
        )
        return float(stripped) if match and math.isfinite(float(stripped)) else None

    values = [*generated, *NUMERIC_RESULTS, *NON_NUMERIC_RESULTS]
    parsed = when(numbers.is_decimal(value(), padded), numbers.parse_decimal(value()))
    assert evaluate(spark, parsed, values) == list(map(parse, values))


@batch_test_settings
@given(
    batches(st.lists(st.text('a ,"\\', max_size=3), min_size=2, max_size=4)),
    st.booleans(),
)
def test_csv_fields_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, csv_text.split_fields(value()), lines) == records
    assert evaluate(spark, csv_text.first_field(value()), lines) == [
        fields[0] for fields in records
    ]


def test_handles_very_long_strings_without_truncation(spark):
    quoted = 'a"' * 200_000
    digits = "0." + "1" * 200_000
    assert evaluate(
        spark, csv_text.split_fields(value()), ['"' + quoted.replace('"', '""') + '",b']
    ) == [[quoted, "b"]]
    assert evaluate(
        spark, numbers.is_decimal(value(), padded=True), [digits, digits + "x"]
    ) == [True, False]


def test_code_sets_match_exact_values_and_prefixes(spark):
    codes = ["250", "250.", "250.4", "648", "648.0"]
    assert evaluate(spark, text.matches_any(value(), ["250.*", "648"]), codes) == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert not any(
        evaluate(
            spark, text.matches_any(value(), []) | text.contains_any(value(), []), codes
        )
    )


@pytest.mark.parametrize(
    ("written", "instant"),
    [
        ("2012-01-01T23:30:00-05:00", utc(2012, 1, 2, 4, 30)),
        ("2012-01-01T00:00:00.5+0530", utc(2011, 12, 31, 18, 30, 0, 500_000)),
        ("2012-02-29T12:00:00+18", utc(2012, 2, 28, 18)),
        ("2012-03-11T02:30:00Z", utc(2012, 3, 11, 2, 30)),
        ("2013-02-29T12:00:00Z", None),
        ("2012-01-01T12:00:00", None),
        ("2012-01-01T12:00:00Z\n", None),
    ],
)
def test_parse_instant_requires_valid_timestamp_with_offset(spark, written, instant):
    assert evaluate(spark, times.parse_instant(value()), [written]) == [instant]


def test_local_date_and_utc_date_can_differ(spark):
    raw_timestamps = ["2012-01-01T23:30:00-05:00", "1969-12-31T23:59:59.5Z"]
    instant = times.parse_instant(value())
    assert evaluate(spark, times.parse_local_date(value()), raw_timestamps) == [
        date(2012, 1, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, times.utc_date(instant), raw_timestamps) == [
        date(2012, 1, 2),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, times.epoch_seconds(instant), raw_timestamps) == [
        1325478600.0,
        -0.5,
    ]


@batch_test_settings
@given(batches(st.floats(allow_nan=False)))
def test_sparse_vectors_preserve_exact_values(spark, values):
    indices = list(range(0, 2 * len(values), 2))
    df = create_small_df(
        spark,
        [(500, indices, values)],
        "size int, indices array<int>, values array<double>",
    )
    vector = df.select(sparse_vector(*map(col, df.columns))).first()[0]
    assert isinstance(vector, SparseVector)
    assert (vector.size, vector.indices.tolist(), vector.values.tolist()) == (
        500,
        indices,
        values,
    )
