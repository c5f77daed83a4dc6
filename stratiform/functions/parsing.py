"""Parse numbers, dates and times from raw strings. Invalid input returns null and never fails a job.

Spark's built-in casts are both too strict (``'30.6'`` is rejected as an integer) and too lenient (``'NaN'``, ``'1f'``
and ``'2024-3'`` are accepted), so each function validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratiform.functions.clock import hours_interval, minutes

_MANTISSA_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

NUMBER_PATTERN = rf"\A *{_MANTISSA_PATTERN}(?:[eE][+-]?\d+)? *\z"
NUMBER_WITHOUT_EXPONENT_PATTERN = r"\A *[+-]?\d+(?:\.\d*)? *\z"
NUMBER_WITH_SHORT_EXPONENT_PATTERN = rf"\A *{_MANTISSA_PATTERN}[eE][+-]?\d\d? *\z"
BARE_FRACTION_PATTERN = r"\A *[+-]?\.\d+ *\z"
CALENDAR_DATE_PATTERN = rf"\A{_DATE_PATTERN}\z"
TWELVE_HOUR_TIME_PATTERN = rf"\A{_DATE_PATTERN} (?:0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]\z"
EVENT_TIME_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\dZ\z"
SLOT_TIME_PATTERN = r"\A\d{1,4}\z"

INTEGER_TYPES = (
    "tinyint",
    "byte",
    "smallint",
    "short",
    "int",
    "integer",
    "bigint",
    "long",
)
REAL_TYPES = ("float", "double")


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number with optional sign, fraction, exponent and surrounding spaces."""
    return text.rlike(NUMBER_PATTERN)


def parse_integer(text: Column, type_name: str = "int") -> Column:
    """Parse a numeric string as an integer, truncating toward zero; null if it is invalid or overflows the type."""
    # A decimal preserves all 19 digits of a bigint. Long exponents are cast via double instead, because
    # rescaling a decimal by 1e-99999999 takes minutes.
    return (
        F.when(
            text.rlike(NUMBER_WITHOUT_EXPONENT_PATTERN),
            F.substring_index(text, ".", 1).try_cast(type_name),
        )
        .when(text.rlike(BARE_FRACTION_PATTERN), F.lit(0).cast(type_name))
        .when(
            text.rlike(NUMBER_WITH_SHORT_EXPONENT_PATTERN),
            text.try_cast("decimal(38,19)").try_cast(type_name),
        )
        .when(is_number(text), text.try_cast("double").try_cast(type_name))
    )


def parse_real(text: Column, type_name: str = "float") -> Column:
    """Parse a numeric string as a float or double; null if it is invalid or overflows the type."""
    value = text.try_cast(type_name)
    return F.when(is_number(text) & (F.abs(value) < float("inf")), value)


def has_fraction(text: Column) -> Column:
    """Check whether a numeric string has a non-zero fractional part after applying its exponent."""
    mantissa = F.regexp_extract(text, r"[\d.]+", 0)
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("double"), F.lit(0.0)
    )
    last_non_zero_pos = F.length(
        F.regexp_extract(F.replace(mantissa, F.lit(".")), r"\A\d*[1-9]", 0)
    )
    decimal_point_pos = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    return (last_non_zero_pos > 0) & (last_non_zero_pos > decimal_point_pos)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if it is invalid."""
    return F.when(text.rlike(CALENDAR_DATE_PATTERN), text.try_cast("date"))


def parse_twelve_hour_time(text: Column) -> Column:
    """Parse a local ``yyyy-MM-dd h:mm a`` timestamp; ``12:05 AM`` becomes 00:05."""
    base_time = F.left(text, F.length(text) - 3).try_cast("timestamp_ntz")
    half_day_offset = F.upper(text).endswith("PM").cast("int") - (
        F.hour(base_time) == 12
    ).cast("int")
    return F.when(
        text.rlike(TWELVE_HOUR_TIME_PATTERN),
        base_time + hours_interval(half_day_offset * 12),
    )


def parse_event_time(text: Column) -> Column:
    """Parse a UTC timestamp such as ``2024-03-06T05:17:00Z``; null if it is invalid."""
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    )


def parse_slot_time(text: Column) -> Column:
    """Parse an HHMM time of day (hours * 100 + minutes) as an interval since midnight."""
    hhmm = F.when(text.rlike(SLOT_TIME_PATTERN), text.try_cast("int"))
    hour = (hhmm / 100).cast("int")
    minute = hhmm % 100
    return F.when((hour < 24) & (minute < 60), minutes(hour * 60 + minute))


def parse_as(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the given Spark SQL type, or as a 12-hour timestamp for ``timestamp_12h``."""
    if type_name in INTEGER_TYPES:
        return parse_integer(text, type_name)
    if type_name in REAL_TYPES:
        return parse_real(text, type_name)
    if type_name == "date":
        return parse_date(text)
    if type_name == "timestamp_12h":
        return parse_twelve_hour_time(text)
    return text.try_cast(type_name)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, because partition directories cannot distinguish the two."""
    return F.when(text != "", text)


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label; null if the result is empty."""
    return empty_as_null(F.lower(F.trim(text)))
