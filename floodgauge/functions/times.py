"""Timestamp parsing, formatting and rounding.

Arithmetic is done on epoch microseconds, which is exact and needs no calendar lookups.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from floodgauge.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# A date, a 'T' or space separator, and a time with up to six fractional digits. Year 0 is invalid.
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros))


def try_parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone. Returns null for any other input.

    The format is validated first because a bare cast also accepts dates, offsets and padding.
    """
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_timestamp_seconds(ts: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``."""
    return date_format(ts, "yyyy-MM-dd HH:mm:ss")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits unless they are all zero."""
    is_whole_second = pmod(unix_micros(ts), lit(MICROS_PER_SECOND)) == 0
    return when(is_whole_second, date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )


def period_index(ts: Column | str, period_s: int) -> Column:
    """Return the index of the timestamp's ``period_s``-second period, counted from the epoch."""
    return floor_div(unix_seconds(ts), period_s)


def floor_time(ts: Column | str, period_s: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned ``period_s``-second period."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(period_s)))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add whole microseconds to a timestamp."""
    return timestamp_micros(unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
