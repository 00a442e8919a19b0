"""Strict number parsing.

Spark's casts accept ``NaN``, ``Infinity``, hexadecimal floats and the suffixes in ``3d`` or
``98F``. In a lab feed these are free-text notes, not numbers, so values are validated with a regex first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cohortforge.functions.text import strip

# Possessive quantifiers prevent backtracking, so matching is linear in the input length.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDING = r"\p{IsWhite_Space}*+"
# Fast path: nearly all values match this pattern, which guarantees they are finite without a cast.
_SIMPLE_DECIMAL = r"\A[0-9]{1,20}+(?:\.[0-9]*+)?+\z"


def is_decimal(text: Column, padded: bool = False) -> Column:
    """Return whether the string is a finite decimal number, with optional sign, decimal point and exponent.

    If ``padded`` is true, leading and trailing whitespace is allowed.
    """
    padding = _PADDING if padded else ""
    is_finite = text.rlike(rf"\A{padding}{_DECIMAL}{padding}\z") & (
        F.abs(parse_decimal(text)) < math.inf
    )
    return text.rlike(_SIMPLE_DECIMAL) | is_finite


def parse_decimal(text: Column) -> Column:
    """Parse a string that passes `is_decimal` as a double. A plain cast only trims ASCII whitespace."""
    return coalesce(text.try_cast("double"), strip(text).try_cast("double"))


def is_integer(text: Column, max_digits: int) -> Column:
    """Return whether the string is an optional sign followed by 1 to ``max_digits`` ASCII digits."""
    return text.rlike(rf"\A[+-]?[0-9]{{1,{max_digits}}}\z")
