"""Spatial reports: nearest neighbours, imputation, outlier detection and rain clustering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.analytics.readings import (
    filled,
    hourly_temperatures,
    is_plausible,
    filter_valid_observations,
    observed_hour,
    wet_hours,
)
from stratiform.functions.clock import hour_start
from stratiform.functions.geo import site
from stratiform.operators.components import connected_components
from stratiform.operators.proximity import NeighbourGrid, nearest_neighbours
from stratiform.sources.storage import materialize
from stratiform.sources.tables import read_table

NEIGHBOUR_RADIUS_KM = 50.0


def get_area_coordinates(curated: DataFrame) -> DataFrame:
    """Return each area's most frequent valid coordinates as ``site``. (0, 0) is treated as missing."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_valid = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    position_counts = (
        filled(curated, "areaName")
        .filter(is_valid)
        .groupBy("areaName", latitude, longitude)
        .count()
    )
    most_frequent = F.min_by(
        site(latitude, longitude), F.struct(-F.col("count"), latitude, longitude)
    )
    return materialize(
        position_counts.groupBy("areaName").agg(most_frequent.alias("site")), "sites"
    )


def find_nearest_areas(
    curated: DataFrame, k: int = 3, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Find each area's ``k`` nearest neighbours within ``radius_km``, excluding itself."""
    return nearest_neighbours(get_area_coordinates(curated), "areaName", k, radius_km)


def impute_from_neighbours(
    curated: DataFrame, k: int = 3, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Impute missing hourly temperatures from the closest of an area's ``k`` nearest neighbours with a reading.

    Only hours between the area's first and last reading are imputed.
    """
    hourly = materialize(hourly_temperatures(curated), "hourly")
    hour_ranges = hourly.groupBy("areaName").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    closest = F.min(F.struct("place", "neighbour", "distance_km", "temp_C"))
    first_day, last_day, day = (
        F.floor(F.col(name) / 24) for name in ("first", "last", "hour")
    )
    # Include the day in the join key to avoid skew when one area is the neighbour of many others.
    return (
        find_nearest_areas(curated, k, radius_km)
        .join(hour_ranges, "areaName")
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .join(
            hourly.withColumnRenamed("areaName", "neighbour").withColumn("day", day),
            ["neighbour", "day"],
        )
        .filter(F.col("hour").between(F.col("first"), F.col("last")))
        .join(hourly, ["areaName", "hour"], "left_anti")
        .groupBy("areaName", "hour")
        .agg(
            *[
                closest[name].alias(name)
                for name in ("temp_C", "neighbour", "distance_km")
            ]
        )
        .select(
            "areaName",
            hour_start(F.col("hour")).alias("obs_hour"),
            "temp_C",
            "neighbour",
            "distance_km",
        )
    )


def _find_outlier_candidates(
    readings: DataFrame, cell_pairs: DataFrame, min_deviation: int
) -> DataFrame:
    """Return the ``(cell, hour, temp_C)`` keys that may be at least ``min_deviation`` from the neighbour median.

    For an outlier, at least as many neighbours must deviate that far in one direction as do not. Nearby
    cells give an upper bound on the first count and the area's own cell a lower bound on the second, so
    per-cell histograms prune normal readings without any pairwise comparison of areas.
    """
    histograms = (
        readings.groupBy("cell", "hour", "temp_C")
        .count()
        .groupBy("cell", "hour")
        .agg(F.collect_list(F.struct("temp_C", "count")).alias("own"))
    )
    nearby_histograms = (
        histograms.withColumnRenamed("cell", "near_cell")
        .join(cell_pairs, "near_cell")
        .groupBy("cell", "hour")
        .agg(
            F.flatten(F.collect_list("own")).alias("around"),
            F.flatten(
                F.collect_list(
                    F.when(F.col("cell") == F.col("near_cell"), F.col("own"))
                )
            ).alias("own"),
        )
    )

    def count_areas(
        histogram_col: str, predicate: Callable[[Column], Column]
    ) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            return acc + F.when(predicate(bucket["temp_C"]), bucket["count"]).otherwise(
                0
            )

        return F.aggregate(histogram_col, F.lit(0).cast("bigint"), add_bucket)

    def may_be_outlier(sign: int) -> Column:
        def deviates(other_temp: Column) -> Column:
            return sign * (other_temp - F.col("temp_C")) >= min_deviation

        min_non_deviating = (
            count_areas("own", lambda other_temp: ~deviates(other_temp)) - 1
        )
        return count_areas("around", deviates) >= F.greatest(
            min_non_deviating, F.lit(1)
        )

    candidates = nearby_histograms.withColumn("temp_C", F.explode("own.temp_C"))
    return candidates.filter(may_be_outlier(1) | may_be_outlier(-1)).select(
        "cell", "hour", "temp_C"
    )


def find_spatial_outliers(
    curated: DataFrame,
    min_deviation: int = 8,
    min_neighbours: int = 3,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Find hours in which an area is at least ``min_deviation`` degrees from its neighbours' exact median.

    Hours in which fewer than ``min_neighbours`` neighbours have a reading are skipped.
    """
    grid = NeighbourGrid(radius_km)
    sites = get_area_coordinates(curated)
    cell_pairs = materialize(grid.cells_in_reach(sites), "reach")
    site_cells = sites.withColumn("cell", grid.cell(F.col("site")))
    hourly = (
        filter_valid_observations(curated)
        .filter(is_plausible("temp_C"))
        .groupBy("areaName", observed_hour())
    )
    readings = materialize(
        hourly.agg(F.max("temp_C").alias("temp_C")).join(site_cells, "areaName"),
        "readings",
    )

    candidates = readings.join(
        _find_outlier_candidates(readings, cell_pairs, min_deviation),
        ["cell", "hour", "temp_C"],
    )
    candidates = materialize(candidates, "suspects")
    neighbourhoods = grid.neighbourhoods(sites, cell_pairs, centres=candidates)
    candidates = candidates.join(neighbourhoods.sites, "site")

    # Areas with the same neighbourhood, hour and temperature have the same median, so evaluate each key once.
    key_cols = ["neighbourhood", "hour", "temp_C"]
    histograms = (
        readings.join(neighbourhoods.members, "site")
        .groupBy("block", "hour", F.col("temp_C").alias("other"))
        .count()
    )
    own_count = (F.col("other") == F.col("temp_C")).cast("int")
    median = F.percentile("other", 0.5, F.col("areas"))
    outliers = (
        candidates.select(*key_cols)
        .distinct()
        .join(neighbourhoods.blocks, "neighbourhood")
        .join(histograms, ["block", "hour"])
        .groupBy(*key_cols, "other")
        .agg((F.sum("count") - own_count).alias("areas"))
        .groupBy(*key_cols)
        .agg(F.sum("areas").alias("neighbours"), median.alias("neighbour_median"))
        .filter(
            (F.col("neighbours") >= min_neighbours)
            & (F.abs(F.col("temp_C") - F.col("neighbour_median")) >= min_deviation)
        )
    )
    return candidates.join(outliers, key_cols).select(
        "areaName",
        hour_start(F.col("hour")).alias("obs_hour"),
        "temp_C",
        "neighbours",
        "neighbour_median",
    )


def cluster_rain_systems(
    curated: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster wet hours into rain systems using connected components.

    Two wet areas are adjacent if they are within ``radius_km`` in the same or consecutive hours. All wet
    areas in one grid cell and hour are mutually adjacent, so they are collapsed into a single graph node.
    Two nodes share an edge if any of their areas are adjacent.
    """
    grid = NeighbourGrid(radius_km)
    sites = get_area_coordinates(curated)
    hourly_rain = materialize(
        wet_hours(curated).join(
            sites.withColumn("cell", grid.cell(F.col("site"))), "areaName"
        ),
        "wet",
    )

    def node_id(hour_col: str, cell_col: str) -> Column:
        return F.col(hour_col) * grid.cell_count + F.col(cell_col)

    node_sites = hourly_rain.select(
        node_id("hour", "cell").alias("group"), "site"
    ).distinct()
    candidate_edges = (
        hourly_rain.select("cell", "hour")
        .distinct()
        .join(grid.cells_in_reach(sites), "cell")
        .withColumn("near_hour", F.explode(F.array("hour", F.col("hour") + 1)))
        .select(
            node_id("hour", "cell").alias("source"),
            node_id("near_hour", "near_cell").alias("target"),
        )
    )
    edges = grid.touching(
        node_sites, candidate_edges.filter(F.col("source") < F.col("target"))
    )
    return (
        hourly_rain.withColumn("node", node_id("hour", "cell"))
        .join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("system"), "areaName")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.count("*").alias("cells"),
            F.sum("rain_mm").alias("rain_mm"),
        )
        .groupBy("system")
        .agg(
            hour_start(F.min("first")).alias("first_hour"),
            F.min(F.struct("first", "areaName"))["areaName"].alias("first_area"),
            hour_start(F.max("last")).alias("last_hour"),
            F.sum("cells").alias("cells"),
            F.count("*").alias("areas"),
            F.sum("rain_mm").alias("total_mm"),
        )
        .drop("system")
    )


def nearest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each area in the curated history, as fallbacks for its readings."""
    return find_nearest_areas(read_table(spark, data_dir, "curated_history"))


def stand_in_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly temperatures in the curated history from neighbouring areas."""
    return impute_from_neighbours(read_table(spark, data_dir, "curated_history"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly temperatures in the curated history that are outliers relative to neighbouring areas."""
    return find_spatial_outliers(read_table(spark, data_dir, "curated_history"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify rain systems across neighbouring areas and consecutive hours in the curated history."""
    return cluster_rain_systems(read_table(spark, data_dir, "curated_history"))
