"""Summaries of the curated table by day, area and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.analytics.readings import (
    filled,
    null_if_implausible,
    is_plausible,
    filter_valid_observations,
)
from stratiform.functions.clock import date_of
from stratiform.operators.ranking import top_n_per_group
from stratiform.sources.storage import materialize
from stratiform.sources.tables import read_table

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def summarize_days(curated: DataFrame) -> DataFrame:
    """Aggregate coverage, temperature statistics, summed hourly rain and maximum wind speed per area and day."""
    obs_time = F.col("localObsTimeStamp")
    readings = (
        filter_valid_observations(curated)
        .groupBy("areaName", obs_time, null_if_implausible("temp_C").alias("temp"))
        .agg(
            F.max(null_if_implausible("precipMM")).alias("rain"),
            F.max("windspeedKmph").alias("wind"),
        )
        .withColumn("obs_date", date_of(obs_time))
    )
    # Rows are already deduplicated; repartition by area and day so both remaining aggregations share one shuffle.
    hourly_stats = (
        readings.repartition("areaName", "obs_date")
        .groupBy("areaName", "obs_date", F.hour(obs_time))
        .agg(
            F.count_distinct(obs_time).alias("observations"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.sum("temp").alias("temp_sum"),
            F.count("temp").alias("temps"),
            F.max("rain").alias("rain"),
            F.max("wind").alias("wind"),
        )
    )
    return hourly_stats.groupBy("areaName", "obs_date").agg(
        F.sum("observations").alias("observations"),
        F.count("*").alias("hours_covered"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("mean_temp"),
        F.sum("rain").alias("rain_mm"),
        F.max("wind").alias("max_wind"),
    )


def wind_distribution(curated: DataFrame) -> DataFrame:
    """Compute each area's share of readings and wind speeds per compass sector. Zero speed counts as ``calm``."""
    direction = F.col("winddirDegree")
    speed = F.col("windspeedKmph")
    nearest_sector = F.lit(list(COMPASS_SECTORS))[
        F.round(direction / 45).cast("int") % len(COMPASS_SECTORS)
    ]
    sector_stats = (
        filter_valid_observations(curated)
        .filter(is_plausible("winddirDegree") & (speed >= 0))
        .select("areaName", "localObsTimeStamp", direction, speed)
        .distinct()
        .groupBy(
            "areaName",
            F.when(speed == 0, "calm").otherwise(nearest_sector).alias("sector"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("areaName"))
    return sector_stats.select(
        "areaName",
        "sector",
        "readings",
        share.alias("share"),
        "mean_speed",
        "max_speed",
    )


def roll_up_weeks(curated: DataFrame) -> DataFrame:
    """Roll up weekly temperatures to the area, region, country and world levels, labelled by ``geo_level``."""
    geo_cols = ["country", "region", "areaName"]
    # Pre-aggregate to one row per area and week so the four grouping sets do not expand individual readings.
    weekly_stats = (
        filled(curated, "localObsTimeStamp")
        .filter((F.col("index") == 0) & is_plausible("temp_C"))
        .select(*geo_cols, "localObsTimeStamp", "temp_C")
        .distinct()
        .groupBy(
            F.trunc(date_of(F.col("localObsTimeStamp")), "week").alias("week_start"),
            *geo_cols,
        )
        .agg(
            F.count("*").alias("readings"),
            F.min("temp_C").alias("min_temp"),
            F.max("temp_C").alias("max_temp"),
            F.sum("temp_C").alias("temp_sum"),
        )
    )
    geo_level = (
        F.when(F.grouping("country") == 1, "world")
        .when(F.grouping("region") == 1, "country")
        .when(F.grouping("areaName") == 1, "region")
        .otherwise("area")
    )
    totals = (
        weekly_stats.withColumn("area", F.col("areaName"))
        .groupingSets(
            [["week_start", *geo_cols[:depth]] for depth in range(4)],
            "week_start",
            *geo_cols,
        )
        .agg(
            geo_level.alias("geo_level"),
            F.sum("readings").alias("readings"),
            F.count_distinct("area").alias("areas"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            (F.sum("temp_sum") / F.sum("readings")).alias("mean_temp"),
        )
    )
    return totals.select(
        "week_start",
        "geo_level",
        *geo_cols,
        "readings",
        "areas",
        "min_temp",
        "max_temp",
        "mean_temp",
    )


def _group_by_area_day(curated: DataFrame) -> GroupedData:
    group_cols = ("country", "localObsDate", "areaName")
    return (
        filled(curated, *group_cols).filter(is_plausible("temp_C")).groupBy(*group_cols)
    )


def rank_warmest_areas(curated: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` warmest areas per country and day, with their rank on the previous day.

    To avoid sorting all of a country's areas in one task, current ranks come from a top-k and previous
    ranks from counting the areas that ranked higher.
    """
    daily_highs = materialize(
        _group_by_area_day(curated).agg(F.max("temp_C").alias("max_temp")), "highs"
    )
    group_cols = ["country", "localObsDate"]
    top_areas = top_n_per_group(
        daily_highs, group_cols, [F.desc("max_temp"), "areaName"], top_n, "place"
    )
    previous_day = daily_highs.select(
        "country",
        F.date_add("localObsDate", 1).alias("localObsDate"),
        "areaName",
        F.struct((-F.col("max_temp")).alias("coolness"), "areaName").alias("standing"),
    )
    top_with_previous = top_areas.join(previous_day, [*group_cols, "areaName"])
    previous_ranks = (
        previous_day.select(*group_cols, F.col("standing").alias("rival"))
        .join(top_with_previous, group_cols)
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*group_cols, "place")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_areas.join(previous_ranks, [*group_cols, "place"], "left")


def weight_by_population(curated: DataFrame, base_temp: float = 18) -> DataFrame:
    """Compute population-weighted temperature and heating and cooling degree days per country and day."""
    area_stats = _group_by_area_day(
        curated.filter(F.col("population").between(1, 100_000_000))
    ).agg(
        ((F.min("temp_C") + F.max("temp_C")) / 2).alias("temp"),
        F.max("population").alias("people"),
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("people")) / F.sum("people")

    return area_stats.groupBy("country", "localObsDate").agg(
        F.count("*").alias("areas"),
        F.sum("people").alias("population"),
        weighted_mean(F.col("temp")).alias("weighted_temp"),
        weighted_mean(F.greatest(base_temp - F.col("temp"), F.lit(0))).alias(
            "heating_degrees"
        ),
        weighted_mean(F.greatest(F.col("temp") - base_temp, F.lit(0))).alias(
            "cooling_degrees"
        ),
    )


def daily_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the curated history per area and day."""
    return summarize_days(read_table(spark, data_dir, "curated_history"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's wind distribution by compass sector from the curated history."""
    return wind_distribution(read_table(spark, data_dir, "curated_history"))


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly temperatures in the curated history from area level to world level."""
    return roll_up_weeks(read_table(spark, data_dir, "curated_history"))


def warmest_areas_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest areas per country and day in the curated history."""
    return rank_warmest_areas(read_table(spark, data_dir, "curated_history"))


def population_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted daily temperature and degree days per country from the curated history."""
    return weight_by_population(read_table(spark, data_dir, "curated_history"))
