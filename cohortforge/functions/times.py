"""Date and time expressions whose results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from cohortforge.functions.text import strip

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_INSTANT = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7])(?::?[0-5][0-9])?|18(?::?00)?))\z"
)
_DATE_PREFIX = r"\A *+[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_WITHOUT_ZONE = rf"{_DATE_PREFIX}[ T]?+[0-9:.]*+\s*+\z"
_UTC_SUFFIXES = ("Z", ":00Z", ":00:00Z", " 00:00:00Z")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Return null for any other string."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp_ltz"))


def parse_utc_time(text: Column, session_timezone: str) -> Column:
    """Parse a date or datetime as a timestamp, assuming UTC if it has no zone. Return null for any other string.

    Appending an explicit zone to every value dominates the runtime, so it is skipped in UTC sessions.
    """
    direct_cast = when(text.rlike(_DATE_PREFIX), text.try_cast("timestamp_ltz"))
    if session_timezone in ("UTC", "Etc/UTC"):
        return direct_cast
    utc_casts = [
        concat(strip(text), lit(suffix)).try_cast("timestamp_ltz")
        for suffix in _UTC_SUFFIXES
    ]
    return when(text.rlike(_WITHOUT_ZONE), coalesce(*utc_casts)).otherwise(direct_cast)


def parse_local_date(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string, ignoring its UTC offset."""
    return substring(text, 1, 10).try_cast("date")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
