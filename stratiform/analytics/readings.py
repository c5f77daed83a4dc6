"""Shared validation and deduplication of readings for the reports.

The curated table contains duplicate rows and out-of-range values. Reports first reduce it to distinct,
plausible readings; partial aggregation runs before the shuffle, so duplicates do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.functions.clock import date_of, hour_number
from stratiform.operators.series import ChunkedSeries

# Inclusive (min, max) bounds on the physically plausible values of each measure.
PLAUSIBLE_RANGES = {
    "temp_C": (-90, 60),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "winddirDegree": (0, 360),
    "precipMM": (0, 500),
    "windspeedKmph": (0, 400),
}

HOURS_PER_CHUNK = 28 * 24


def is_plausible(measure: str, value: Column | None = None) -> Column:
    """Check that ``value`` (by default the ``measure`` column) is in the measure's range. NaN is out of range."""
    return (F.col(measure) if value is None else value).between(
        *PLAUSIBLE_RANGES[measure]
    )


def null_if_implausible(measure: str) -> Column:
    """Return the ``measure`` column with out-of-range values replaced by null."""
    return F.when(is_plausible(measure), F.col(measure))


def filled(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, the filter is pushed down to the file scan."""
    for col_name in col_names:
        df = df.filter(F.col(col_name).isNotNull())
    return df


def filter_valid_observations(curated: DataFrame) -> DataFrame:
    """Keep rows with a non-null area and observation time."""
    return filled(curated, "areaName", "localObsTimeStamp")


def temperature_readings(curated: DataFrame) -> DataFrame:
    """Return the distinct ``(areaName, localObsTimeStamp, temp_C)`` rows with a plausible temperature."""
    return (
        filter_valid_observations(curated)
        .filter(is_plausible("temp_C"))
        .select("areaName", "localObsTimeStamp", "temp_C")
        .distinct()
    )


def observed_hour() -> Column:
    """Return the hour number of the local observation time, aliased as ``hour``."""
    return hour_number(F.col("localObsTimeStamp")).alias("hour")


def hourly_temperatures(curated: DataFrame) -> DataFrame:
    """Return the latest plausible ``temp_C`` per area and ``hour``, breaking ties by highest temperature."""
    return (
        filter_valid_observations(curated)
        .filter(is_plausible("temp_C"))
        .groupBy("areaName", observed_hour())
        .agg(F.max(F.struct("localObsTimeStamp", "temp_C"))["temp_C"].alias("temp_C"))
    )


def wet_hours(curated: DataFrame) -> DataFrame:
    """Return the maximum plausible precipitation rate as ``rain_mm`` for each area and ``hour`` with rain."""
    return (
        filter_valid_observations(curated)
        .filter(is_plausible("precipMM") & (F.col("precipMM") > 0))
        .groupBy("areaName", observed_hour())
        .agg(F.max("precipMM").cast("double").alias("rain_mm"))
    )


def build_timestamp_series(df: DataFrame) -> ChunkedSeries:
    """Build one time series per area. Rows must be unique by area and observation time."""
    return ChunkedSeries(df, ["areaName"], "localObsTimeStamp", date_of)


def build_hourly_series(df: DataFrame) -> ChunkedSeries:
    """Build one hourly series per area. Rows must be unique by area and ``hour``."""
    return ChunkedSeries(
        df, ["areaName"], "hour", lambda hour: F.floor(hour / HOURS_PER_CHUNK)
    )
