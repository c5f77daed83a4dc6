"""Per-area time series reports: resampling, rolling statistics, run and anomaly detection, and transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.analytics.readings import (
    filled,
    hourly_temperatures,
    is_plausible,
    filter_valid_observations,
    build_hourly_series,
    build_timestamp_series,
    temperature_readings,
    wet_hours,
)
from stratiform.functions.clock import hour_start, hours_interval, minutes
from stratiform.functions.parsing import normalize_label
from stratiform.operators.series import ChunkedSeries, with_rolling_24h_aggregates
from stratiform.plans.documents import primary_field, select_primary_observations
from stratiform.sources.tables import read_table

TIME_COLUMN = "localObsTimeStamp"


def resample_hourly(curated: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample to one temperature per area and hour, linearly interpolating gaps of up to ``max_gap_hours``."""
    elapsed_hours = F.col("hour") - F.col("previous.hour")
    missing_hours = F.coalesce(elapsed_hours - 1, F.lit(0))
    offset = F.col("hours_back")
    interpolated = (
        F.col("previous.temp_C")
        + (F.col("temp_C") - F.col("previous.temp_C"))
        * (elapsed_hours - offset)
        / elapsed_hours
    )
    return (
        build_hourly_series(hourly_temperatures(curated))
        .with_previous(within=max_gap_hours + 1)
        .withColumn("hours_back", F.explode(F.sequence(F.lit(0), missing_hours)))
        .select(
            "areaName",
            hour_start(F.col("hour") - offset).alias("obs_hour"),
            F.when(offset > 0, interpolated)
            .otherwise(F.col("temp_C"))
            .alias("temperature"),
            (offset > 0).alias("interpolated"),
        )
    )


def compute_rolling_24h_stats(curated: DataFrame) -> DataFrame:
    """Compute temperature statistics over a trailing 24-hour window for each area and observation time."""
    timestamp_stats = (
        temperature_readings(curated)
        .groupBy("areaName", TIME_COLUMN)
        .agg(
            F.count("*").alias("readings"),
            F.min("temp_C").alias("min_temp"),
            F.max("temp_C").alias("max_temp"),
            F.sum("temp_C").alias("temp_sum"),
        )
    )
    aggregates = {
        "readings": "sum",
        "min_temp": "min",
        "max_temp": "max",
        "temp_sum": "sum",
    }
    rolling_stats = with_rolling_24h_aggregates(
        timestamp_stats, ["areaName"], TIME_COLUMN, aggregates
    )
    return rolling_stats.withColumn(
        "mean_temp", F.col("temp_sum") / F.col("readings")
    ).drop("temp_sum")


def find_stuck_sensors(curated: DataFrame) -> DataFrame:
    """Find runs of four or more observations, spanning at least five hours, in which the main measures are constant.

    A gap of more than three hours ends a run.
    """
    measures = ("temp_C", "humidity", "pressure", "windspeedKmph")
    sensor_states = (
        filled(filter_valid_observations(curated), *measures)
        .groupBy("areaName", TIME_COLUMN)
        .agg(F.min(F.struct(*measures)).alias("state"))
        .select("areaName", TIME_COLUMN, "state.*")
    )
    is_long_run = (F.col("length") >= 4) & (
        F.col("last") >= F.col("first") + hours_interval(5)
    )
    runs = build_timestamp_series(sensor_states).runs(
        same=measures, gap=hours_interval(3), keep=is_long_run
    )
    return runs.select(
        "areaName",
        F.col("first").alias("first_obs"),
        F.col("last").alias("last_obs"),
        F.col("length").alias("observations"),
        *measures,
    )


def find_anomalies(curated: DataFrame) -> DataFrame:
    """Find readings that deviate from the median temperature for their area and hour of day.

    An anomaly is at least 5 degrees and more than four median absolute deviations (MAD) from the median.
    Medians are exact and computed from a histogram, which has at most 151 plausible temperatures per
    area and hour of day. Groups with fewer than seven readings are skipped.
    """
    group_cols = ["areaName", "hour_of_day"]
    readings = temperature_readings(curated).withColumn(
        "hour_of_day", F.hour(TIME_COLUMN)
    )
    group_window = Window.partitionBy(*group_cols)
    abs_deviation = F.abs("deviation")
    anomalous_temps = (
        readings.groupBy(*group_cols, "temp_C")
        .count()
        .withColumn(
            "usual_temp", F.percentile("temp_C", 0.5, F.col("count")).over(group_window)
        )
        .withColumn("deviation", F.col("temp_C") - F.col("usual_temp"))
        .withColumn(
            "spread",
            F.percentile(abs_deviation, 0.5, F.col("count")).over(group_window),
        )
        .withColumn("readings", F.sum("count").over(group_window))
        .filter(
            (F.col("readings") >= 7)
            & (abs_deviation >= 5)
            & (abs_deviation > 4 * F.col("spread"))
        )
    )
    anomalies = readings.join(anomalous_temps, [*group_cols, "temp_C"])
    return anomalies.select(
        "areaName", TIME_COLUMN, "temp_C", "usual_temp", "spread", "deviation"
    )


def find_heat_spells(
    curated: DataFrame, temp_threshold: int = 30, min_days: int = 3
) -> DataFrame:
    """Find each area's runs of at least ``min_days`` consecutive days with a high of ``temp_threshold`` or more."""
    date_col = "localObsDate"
    hot_days = (
        filled(curated, "areaName", date_col)
        .filter(is_plausible("temp_C") & (F.col("temp_C") >= temp_threshold))
        .groupBy("areaName", date_col)
        .agg((F.max("temp_C") - temp_threshold).alias("excess"))
        .withColumn("peak", F.struct((-F.col("excess")).alias("coolness"), date_col))
    )
    spells = ChunkedSeries(hot_days, ["areaName"], date_col, F.year).runs(
        gap=1, totals={"excess": F.sum, "peak": F.min}, keep=F.col("length") >= min_days
    )
    return spells.select(
        "areaName",
        F.col("first").alias("first_day"),
        F.col("last").alias("last_day"),
        F.col("length").cast("int").alias("days"),
        (temp_threshold - F.col("peak.coolness")).alias("peak_temp"),
        F.col("peak")[date_col].alias("peak_day"),
        "excess",
    )


def find_rain_episodes(curated: DataFrame, max_step_hours: int = 3) -> DataFrame:
    """Sessionize each area's wet hours into episodes whose successive hours start at most ``max_step_hours`` apart."""
    hourly_rain = wet_hours(curated).withColumns(
        {"total_mm": F.col("rain_mm"), "peak_mm": F.col("rain_mm")}
    )
    episodes = build_hourly_series(hourly_rain).runs(
        gap=max_step_hours, totals={"total_mm": F.sum, "peak_mm": F.max}
    )
    return episodes.select(
        "areaName",
        hour_start(F.col("first")).alias("first_hour"),
        hour_start(F.col("last")).alias("last_hour"),
        F.col("length").alias("wet_hours"),
        "total_mm",
        "peak_mm",
    )


def count_transitions(documents: DataFrame) -> DataFrame:
    """Compute weather condition transition counts and probabilities for consecutive observations within 90 minutes."""
    conditions = select_primary_observations(
        documents,
        normalize_label(primary_field("weatherDesc")).alias("condition"),
        F.struct("landed_at", "document_id").alias("recency"),
    )
    latest_conditions = (
        filled(conditions, "condition")
        .groupBy("areaName", TIME_COLUMN)
        .agg(F.max_by("condition", "recency").alias("condition"))
    )
    transitions = (
        filled(
            build_timestamp_series(latest_conditions).with_previous(within=minutes(90)),
            "previous",
        )
        .groupBy(
            F.col("previous.condition").alias("from_condition"),
            F.col("condition").alias("to_condition"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_condition"))
    return transitions.withColumn("probability", F.col("transitions") / total_outgoing)


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the curated history to an hourly temperature series per area, interpolating short gaps."""
    return resample_hourly(read_table(spark, data_dir, "curated_history"))


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature statistics for each observation in the curated history."""
    return compute_rolling_24h_stats(read_table(spark, data_dir, "curated_history"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in the curated history in which an area's timestamps advanced but its measures did not change."""
    return find_stuck_sensors(read_table(spark, data_dir, "curated_history"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures in the curated history that are anomalous for their area and hour of day."""
    return find_anomalies(read_table(spark, data_dir, "curated_history"))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days with a high of at least 30 degrees in the curated history."""
    return find_heat_spells(read_table(spark, data_dir, "curated_history"))


def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's rain episodes in the curated history, with their rainfall totals."""
    return find_rain_episodes(read_table(spark, data_dir, "curated_history"))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather condition transitions between consecutive observations in the raw documents."""
    return count_transitions(read_table(spark, data_dir, "raw_documents"))
