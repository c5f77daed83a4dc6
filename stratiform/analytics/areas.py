"""Reports on area attributes and on the mapping from requested locations to areas."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.analytics.readings import (
    filled,
    filter_valid_observations,
    build_timestamp_series,
)
from stratiform.functions.clock import date_of, seconds_between
from stratiform.functions.names import column
from stratiform.operators.components import connected_components
from stratiform.operators.flatten import unnest
from stratiform.operators.joins import join_skewed_aggregate
from stratiform.operators.ranking import with_quantiles
from stratiform.operators.series import ChunkedSeries
from stratiform.plans.documents import select_primary_observations, rows_of_area
from stratiform.schemas import AREA_NAME_FIELDS
from stratiform.sources.storage import materialize, new_scratch_folder, store
from stratiform.sources.tables import read_table


def attribute_history(curated: DataFrame) -> DataFrame:
    """Build the SCD Type 2 area dimension, with a new version whenever region, country or population changes.

    A version is valid from its first observation until the first observation of the next one.
    """
    attributes = ("region", "country", "population")
    snapshots = (
        filled(
            filter_valid_observations(curated).filter(F.col("index") == 0), *attributes
        )
        .groupBy("areaName", "localObsTimeStamp")
        .agg(F.max(F.struct(*attributes)).alias("state"))
    )
    runs = materialize(
        build_timestamp_series(snapshots).runs(same=["state"]), "versions"
    )
    versions = ChunkedSeries(runs, ["areaName"], "first", date_of).with_number(
        "version"
    )
    return versions.select(
        "areaName",
        F.col("version").cast("int"),
        "state.*",
        F.col("first").alias("valid_from"),
        F.col("next").alias("valid_to"),
        F.col("length").alias("observations"),
    )


def _area_name_combinations(area: Column) -> Column:
    """Return every ``(areaName, region, country)`` of an area element. All three arrays must be non-empty."""

    def cross_with_countries(name: Column, region: Column) -> Column:
        return F.transform(
            area["country"]["value"],
            lambda country: F.struct(
                name.alias("areaName"), region.alias("region"), country.alias("country")
            ),
        )

    def cross_with_regions(name: Column) -> Column:
        return F.flatten(
            F.transform(
                area["region"]["value"],
                lambda region: cross_with_countries(name, region),
            )
        )

    return F.flatten(F.transform(area["areaName"]["value"], cross_with_regions))


def list_resolved_areas(documents: DataFrame) -> DataFrame:
    """List the areas each location resolved to, with the share of its documents that contain each area."""
    areas = F.filter("nearest_area", lambda area: rows_of_area(area) > 0)
    # Deduplicate within each document to avoid the shuffle that a distinct document count would need.
    combinations = F.array_distinct(
        F.flatten(F.transform(areas, _area_name_combinations))
    )
    resolved_areas = (
        documents.select("location", "fetched_at", F.inline(combinations))
        .groupBy("location", *AREA_NAME_FIELDS)
        .agg(
            F.count("*").alias("documents"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )
    totals = documents.groupBy("location").count()
    share = F.col("documents") / F.col("count")
    return join_skewed_aggregate(resolved_areas, totals, ["location"]).select(
        *resolved_areas.columns, share.alias("share")
    )


def estimate_utc_offsets(documents: DataFrame) -> DataFrame:
    """Estimate each area's UTC offset and the age of its observations at fetch time.

    The lead (local observation time minus UTC fetch time) equals the offset minus the observation's age,
    so the offset is estimated as the 90th percentile of the lead, rounded up to 15 minutes. Rounding is
    monotonic, so the percentile can be computed exactly from a histogram of 15-minute bins.
    """
    lead_seconds = seconds_between(F.col("fetched_at"), F.col("localObsTimeStamp"))
    observations = select_primary_observations(documents, "fetched_at").withColumn(
        "lead", lead_seconds
    )
    quarter_hours = F.col("lead") / F.lit(15 * 60).cast("decimal(12,0)")
    histogram = observations.groupBy(
        "areaName",
        F.ceil(quarter_hours).alias("upper"),
        F.floor(quarter_hours).alias("lower"),
    ).agg(F.count("*").alias("documents"), F.sum("lead").alias("lead_seconds"))
    offset = F.col("offset")
    return (
        with_quantiles(
            histogram, ["areaName"], "upper", "documents", {"offset": Fraction(9, 10)}
        )
        .groupBy("areaName", "offset")
        .agg(
            F.sum("documents").alias("documents"),
            (offset * 15).cast("bigint").alias("offset_minutes"),
            F.sum(
                F.when(F.col("lower") < offset - 4, F.col("documents")).otherwise(0)
            ).alias("stale_documents"),
            (
                offset * 15
                - F.sum("lead_seconds").cast("double") / 60 / F.sum("documents")
            ).alias("mean_age_minutes"),
        )
        .drop("offset")
    )


def group_locations(documents: DataFrame) -> DataFrame:
    """Group locations that share an area, directly or transitively, using connected components."""
    path = "nearest_area.areaName.value"
    area_names = unnest(documents, [path], ["location"]).filter(column(path) != "")
    # Prefix node IDs by type. Locations sort before areas, so each component ID is a location.
    location_node = F.concat(F.lit("1"), "location")
    edges = area_names.select(
        location_node.alias("source"),
        F.concat(F.lit("2"), column(path)).alias("target"),
    )
    feeds = materialize(documents.select("location", "feed_id").distinct(), "feeds")
    nodes = connected_components(
        edges.union(feeds.select(location_node, location_node)).distinct()
    ).select(
        F.col("node").startswith("1").alias("is_location"),
        F.substr("node", F.lit(2)).alias("location"),
        F.substr("component", F.lit(2)).alias("group_location"),
    )
    members = nodes.filter("is_location").drop("is_location")
    group_sizes = nodes.groupBy("group_location").agg(
        F.count_if("is_location").alias("locations"),
        F.count_if(~F.col("is_location")).alias("areas"),
    )
    feed_counts = (
        members.join(feeds, "location")
        .groupBy("group_location")
        .agg(F.count_distinct("feed_id").alias("feeds"))
    )
    groups = group_sizes.join(feed_counts, "group_location")
    return join_skewed_aggregate(members, groups, ["group_location"]).select(
        "location", *groups.columns
    )


def area_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the area dimension from the curated history, write it as a table, and return it."""
    return store(
        attribute_history(read_table(spark, data_dir, "curated_history")),
        new_scratch_folder(spark, "areas"),
    )


def area_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resolved areas for each requested location in the raw documents."""
    fields = [
        "location",
        "fetched_at",
        *(f"nearest_area.{name}" for name in AREA_NAME_FIELDS),
    ]
    return list_resolved_areas(read_table(spark, data_dir, "raw_documents", fields))


def area_utc_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the UTC offset and observation staleness of each area in the raw documents."""
    return estimate_utc_offsets(read_table(spark, data_dir, "raw_documents"))


def location_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location aliases in the raw documents to identify redundant feeds."""
    return group_locations(read_table(spark, data_dir, "raw_documents"))
