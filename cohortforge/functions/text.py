"""String normalization and matching."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, lower, substring, when

from cohortforge.functions.building import built_once

# Characters with the Unicode White_Space property. Spark's built-in trim() only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

PREFIX_WILDCARD = "*"


def is_present(column: str) -> Column:
    """Return whether a string column is neither null nor empty. Supports Parquet predicate pushdown."""
    return col(column).isNotNull() & (col(column) != "")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


@built_once
def normalize_name(column: str) -> Column:
    """Trim and lowercase a drug or test name for comparison.

    Trimming costs several times as much as the rest of loading a name, so it is skipped in the
    common case where the name starts and ends with a visible ASCII character.
    """
    text = col(column)
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return lower(when(is_trimmed, text).otherwise(strip(text)))


def matches_any(text: Column, patterns: Collection[str]) -> Column:
    """Return whether the string matches any pattern: by prefix if the pattern ends in ``*``, otherwise exactly."""
    exact_values = [
        pattern for pattern in patterns if not pattern.endswith(PREFIX_WILDCARD)
    ]
    prefixes = [
        pattern[:-1] for pattern in patterns if pattern.endswith(PREFIX_WILDCARD)
    ]
    return reduce(or_, map(text.startswith, prefixes), text.isin(exact_values))


def contains_any(text: Column, substrings: Collection[str]) -> Column:
    """Return whether the string contains any of the substrings."""
    return reduce(or_, map(text.contains, substrings), lit(False))
