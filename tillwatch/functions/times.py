"""Timestamp arithmetic in UTC.

All calculations use microseconds since the epoch, so window, hour and date boundaries are
independent of the session time zone and daylight saving time.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(timestamp: datetime | Column) -> Column:
    """Return `timestamp` as a column. Naive datetimes are assumed to be UTC."""
    return timestamp if isinstance(timestamp, Column) else lit(to_utc(timestamp))


def shift_timestamp(
    timestamp: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift `timestamp` by `duration * multiplier`."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_micros(duration)).cast("long") * multiplier
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of the given length."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(length))))


def period_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the period index of `timestamp` since the epoch; adjacent periods differ by one."""
    return call_function(
        "div", unix_micros(period_start(timestamp, length)), lit(to_micros(length))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))
