"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Observation times are local wall-clock times. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert such values through the session time zone, which shifts any that fall into
a daylight-saving gap. The functions in this module are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours_interval(count: int | Column) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def minutes(count: int | Column) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def date_of(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def hour_number(timestamp: Column) -> Column:
    """Return ``timestamp`` as whole hours since the Unix epoch, rounded down."""
    return F.unix_date(date_of(timestamp)).cast("bigint") * 24 + F.hour(timestamp)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return timestamp_literal(EPOCH) + hours_interval(epoch_hour.cast("int"))


def ceil_hour_number(timestamp: Column) -> Column:
    """Return the :func:`hour_number` of the first hour that starts at or after ``timestamp``."""
    return hour_number(timestamp - F.expr("INTERVAL 1 MICROSECOND")) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def format_event_time(timestamp: Column) -> Column:
    """Format a whole-second UTC timestamp in the fetch scheduler's ISO 8601 format: ``2024-03-06T05:00:00Z``."""
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
