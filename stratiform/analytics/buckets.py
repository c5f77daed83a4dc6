"""Reports on storage usage and missing objects in the versioned landing buckets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.clock import EPOCH
from stratiform.functions.parsing import parse_event_time
from stratiform.plans.ingest import plan_requests
from stratiform.sources.tables import read_table


def summarize_object_versions(versions: DataFrame) -> DataFrame:
    """Return one row per object with its latest state, version count and total bytes across versions."""
    latest = F.max(
        F.struct("modified_at", "version_id", "is_delete_marker", "size_bytes")
    )
    return versions.groupBy("bucket", "object_key").agg(
        latest["is_delete_marker"].alias("is_deleted"),
        F.when(~latest["is_delete_marker"], latest["size_bytes"]).alias("size_bytes"),
        F.count("*").alias("versions"),
        F.sum("size_bytes").alias("stored_bytes"),
    )


def summarize_bucket_storage(versions: DataFrame) -> DataFrame:
    """Return object counts, live bytes and bytes reclaimable by expiring noncurrent versions, per bucket."""
    live_bytes, stored_bytes = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("size_bytes", "stored_bytes")
    )
    return (
        summarize_object_versions(versions)
        .groupBy("bucket")
        .agg(
            F.count_if(~F.col("is_deleted")).alias("live_objects"),
            F.count_if("is_deleted").alias("deleted_objects"),
            F.sum("versions").alias("versions"),
            live_bytes.alias("live_bytes"),
            (stored_bytes - live_bytes).alias("reclaimable_bytes"),
        )
    )


def find_missing_objects(
    feeds: DataFrame, versions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find fetches scheduled from ``start`` to ``end`` whose object is ``absent``, ``deleted`` or ``empty``.

    ``restorable`` is true if the bucket still has an older, non-empty version.
    """
    objects = summarize_object_versions(versions).withColumnRenamed(
        "object_key", "path"
    )
    state = (
        F.when(F.col("versions").isNull(), "absent")
        .when(F.col("is_deleted"), "deleted")
        .when(F.col("size_bytes") == 0, "empty")
    )
    is_restorable = F.coalesce(F.col("stored_bytes") > 0, F.lit(False))
    # Use a sort-merge join: a small feeds table can expand into too many fetches to broadcast.
    return (
        plan_requests(feeds, start, end)
        .join(objects.hint("merge"), ["bucket", "path"], "left")
        .select(
            "feed_id",
            "event_time",
            "bucket",
            "path",
            state.alias("state"),
            is_restorable.alias("restorable"),
        )
        .filter(F.col("state").isNotNull())
    )


def landing_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing bucket's storage usage, split into current and noncurrent versions."""
    return summarize_bucket_storage(read_table(spark, data_dir, "landing_objects"))


def missing_landed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled fetches with no usable object, within the event time range of the bucket listing."""
    feeds, versions = (
        read_table(spark, data_dir, name) for name in ("feeds", "landing_objects")
    )
    event_time = parse_event_time(F.regexp_extract("object_key", r"([^/]*)\.json\z", 1))
    start, end = versions.agg(F.min(event_time), F.max(event_time)).first()
    return find_missing_objects(
        feeds.filter(F.lit(start is not None)), versions, start or EPOCH, end or EPOCH
    )
