"""Timestamp arithmetic. Periods are epoch-aligned, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}(?:Z|[+-]\d\d:\d\d)\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with one to three fractional digits and a zone, returning null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the period of length ``seconds`` that contains the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its period of length ``seconds``."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND
