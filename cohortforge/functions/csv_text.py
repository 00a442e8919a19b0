"""Expressions for parsing CSV text stored in a column.

``from_csv`` requires a fixed schema and does not expose a line's field count, so it cannot read
files with different headers or detect ragged rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"\G({_QUOTED}|[^,]*+),"


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, dropping the byte order mark and empty lines."""
    return array_remove(split(regexp_replace(text, "\\A\ufeff", ""), r"\r?\n"), "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. A field with malformed quoting ends at the next comma."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    unquoted = transform(
        fields,
        lambda field: when(field.rlike(rf"\A{_QUOTED}\z"), _unquote(field)).otherwise(
            field
        ),
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def is_well_quoted(line: Column) -> Column:
    """Return whether every field that starts with a quote ends at its closing quote."""
    return concat(line, lit(",")).rlike(rf'\A(?:(?:{_QUOTED}|(?!")[^,]*+),)*+\z')


def first_field(line: Column) -> Column:
    """Return the first field of a line, unquoted, or an empty string if its quote is unterminated."""
    quoted = regexp_extract(line, rf"\A{_QUOTED}", 0)
    return when(line.startswith('"'), _unquote(quoted)).otherwise(
        substring_index(line, ",", 1)
    )


def _unquote(field: Column) -> Column:
    return replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
