"""Hourly ingestion: plan fetch requests, write responses to the landing zone, and parse the landed bodies."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.functions.clock import (
    date_of,
    format_event_time,
    ceil_hour_number,
    hour_number,
    hour_start,
    timestamp_literal,
)
from stratiform.functions.json_text import with_declared_json
from stratiform.functions.parsing import parse_event_time
from stratiform.operators.joins import join_skewed_aggregate
from stratiform.plans.documents import (
    OBSERVATION_FIELDS,
    OBSERVATION_PATHS,
    primary_fields,
)
from stratiform.schemas import DOCUMENT, prune_schema
from stratiform.sources.landing import LandingZone, object_path
from stratiform.sources.storage import new_scratch_folder
from stratiform.sources.tables import read_table

PROVIDER_URL = "https://weather.example/"


def succeeded() -> Column:
    """Return a predicate for responses with status 200. A timeout has a null status and counts as a failure."""
    return F.col("status").eqNullSafe(200)


def select_successful_bodies(responses: DataFrame) -> DataFrame:
    """Select ``response_id``, ``received_at`` and ``content`` from successful responses, without deduplicating."""
    return responses.filter(succeeded()).select("response_id", "received_at", "content")


def due_hour_range(first_hour: Column, last_hour: Column) -> tuple[Column, Column]:
    """Return the first and last hour numbers within a period at which a row of ``feeds`` is due.

    The range is empty (first > last) for a feed that is never due in the period.
    """
    return (
        F.greatest(first_hour, ceil_hour_number(F.col("deployed_at"))),
        F.least(last_hour, ceil_hour_number(F.col("retired_at")) - 1),
    )


def _find_overlapping_hours(schedules: DataFrame) -> DataFrame:
    """Find the hour intervals in which multiple feeds are due for the same bucket and raw path.

    Uses a sweep line: each feed emits +1 at its first hour and -1 after its last. The deltas are summed per
    hour before the shuffle, so a path has at most one row per hour regardless of how many feeds share it.
    """
    key_columns = ["bucket", "raw_path"]
    deltas = F.create_map(F.col("first"), F.lit(1), F.col("last") + 1, F.lit(-1))
    window = Window.partitionBy(*key_columns).orderBy("since")
    return (
        schedules.select(*key_columns, F.explode(deltas).alias("since", "change"))
        .groupBy(*key_columns, "since")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {"due": F.sum("change").over(window), "until": F.lead("since").over(window)}
        )
        .filter(F.col("due") > 1)
        .groupBy(*key_columns)
        .agg(F.collect_list(F.struct("since", "until")).alias("contested"))
    )


def plan_requests(
    feeds: DataFrame, start: datetime, end: datetime, provider_url: str = PROVIDER_URL
) -> DataFrame:
    """Build the request URL and object key for each feed at each whole hour from ``start`` to ``end``.

    ``collides`` flags requests that would overwrite each other because their feeds share a bucket and path.
    Collisions are computed at the feed level, so the much larger set of hourly requests is never shuffled.
    """
    first_due, last_due = due_hour_range(
        ceil_hour_number(timestamp_literal(start)), hour_number(timestamp_literal(end))
    )
    url = F.concat(
        F.lit(provider_url),
        F.replace("location", F.lit(" "), F.lit("+")),
        F.lit("?format=j1"),
    )
    schedules = feeds.filter(first_due <= last_due).withColumns(
        {"first": first_due, "last": last_due, "url": url}
    )
    hour = F.col("hour")
    collides = F.exists(
        "contested",
        lambda interval: (interval["since"] <= hour) & (hour < interval["until"]),
    )
    # Repartition before exploding: a partition count sized for the feeds is far too low for the hourly rows.
    num_partitions = int(feeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        join_skewed_aggregate(
            schedules,
            _find_overlapping_hours(schedules),
            ["bucket", "raw_path"],
            "left",
        )
        .repartition(num_partitions, "feed_id")
        .withColumn("hour", F.explode(F.sequence("first", "last")))
        .withColumn("event_time", format_event_time(hour_start(hour)))
        .select(
            "feed_id",
            "event_time",
            "url",
            "bucket",
            object_path(F.col("raw_path"), F.col("event_time")).alias("path"),
            F.coalesce(collides, F.lit(False)).alias("collides"),
        )
    )


def _with_bucket_and_path(
    responses: DataFrame, bucket: Column, raw_path: Column
) -> DataFrame:
    return responses.withColumns(
        {
            "bucket": bucket,
            "path": object_path(raw_path, F.col("event_time")),
            "content": F.coalesce("content", F.lit("")),
        }
    )


def with_object_keys(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep responses from known feeds and add the ``bucket`` and ``path`` each is written to on success."""
    matched = responses.join(feeds.select("feed_id", "bucket", "raw_path"), "feed_id")
    return _with_bucket_and_path(matched, F.col("bucket"), F.col("raw_path"))


def _write_to_landing_zone(
    keyed_responses: DataFrame, landing_folder: str
) -> LandingZone:
    zone = LandingZone(keyed_responses.sparkSession, landing_folder)
    zone.put(keyed_responses.filter(succeeded()))
    failures = (
        keyed_responses.filter(~succeeded())
        .withColumnRenamed("content", "error")
        .distinct()
    )
    zone.rejected.append_unseen(
        failures.withColumn("received_date", date_of(F.col("received_at"))),
        ["response_id"],
    )
    return zone


def land(responses: DataFrame, feeds: DataFrame, landing_folder: str) -> DataFrame:
    """Write successful responses to the landing zone, log failures, and return one upload reply per response.

    Bodies are stored as received, without validation. Uploads to the same bucket and path overwrite each
    other; ``is_current`` flags the current version. Responses from unknown feeds are ignored.
    The operation is idempotent.
    """
    keyed_responses = with_object_keys(responses, feeds)
    return _build_upload_replies(
        keyed_responses,
        _write_to_landing_zone(keyed_responses, landing_folder).current_keys(
            keyed_responses.filter(succeeded())
        ),
    )


def land_per_feed(responses: DataFrame, landing_folder: str) -> LandingZone:
    """Land responses like :func:`land`, with one bucket per feed so only its own retries overwrite an object."""
    return _write_to_landing_zone(
        _with_bucket_and_path(
            responses, F.concat(F.lit("feed-"), "feed_id"), F.lit("raw")
        ),
        landing_folder,
    )


def _build_upload_replies(
    keyed_responses: DataFrame, current_keys: DataFrame
) -> DataFrame:
    outcomes = keyed_responses.select(
        "response_id",
        F.col("status").alias("statusCode"),
        succeeded().cast("string").alias("uploaded"),
        F.when(succeeded(), F.col("bucket")).alias("bucket"),
        F.when(succeeded(), F.col("path")).alias("path"),
        F.when(~succeeded(), F.col("content")).alias("error"),
    ).distinct()
    current_flags = current_keys.select("response_id", F.lit(True).alias("is_current"))
    return outcomes.join(current_flags, "response_id", "left").select(
        *outcomes.columns,
        F.to_json(
            F.struct("uploaded", "bucket", "path", "error"),
            {"ignoreNullFields": "true"},
        ).alias("body"),
        F.col("is_current").isNotNull().alias("is_current"),
    )


def land_per_response(responses: DataFrame, landing_folder: str) -> LandingZone:
    """Land each successful response under a unique object key, so retries never overwrite an object."""
    zone = LandingZone(responses.sparkSession, landing_folder)
    zone.put(
        _with_bucket_and_path(
            responses.filter(succeeded()),
            F.lit("responses"),
            F.col("response_id").cast("string"),
        )
    )
    return zone


def decode_landed(
    objects: DataFrame, fields: Iterable[str] = tuple(DOCUMENT.fieldNames())
) -> DataFrame:
    """Parse landed objects with the declared document schema, optionally pruned to ``fields``.

    ``readable`` is true if the body is a single JSON object; otherwise the document's arrays are null.
    The raw text is always preserved in ``content``.
    """
    decoded = with_declared_json(
        objects, "content", "document", prune_schema(DOCUMENT, fields)
    )
    return decoded.select(
        *objects.columns, F.col("document").isNotNull().alias("readable"), "document.*"
    )


def to_raw_documents(
    objects: DataFrame,
    fields: Iterable[str] = tuple(DOCUMENT.fieldNames()),
    *passthrough_columns: str,
) -> DataFrame:
    """Convert readable landed objects (batch or streaming) to raw documents, keeping ``passthrough_columns``."""
    decoded = decode_landed(objects, fields).filter("readable")
    return decoded.select(
        F.col("response_id").alias("document_id"),
        "feed_id",
        "location",
        parse_event_time(F.col("event_time")).alias("fetched_at"),
        F.col("received_at").alias("landed_at"),
        *[name for name in DOCUMENT.fieldNames() if name in decoded.columns],
        *passthrough_columns,
    )


def read_landed_documents(zone: LandingZone) -> DataFrame:
    """Read a landing zone's readable objects as raw documents with the declared schema."""
    return to_raw_documents(zone.objects())


def list_arrivals(zone: LandingZone) -> DataFrame:
    """List the ``document_id``, ``landed_at`` and ``batch`` of each landed object, reading only the object keys."""
    return zone.object_keys().selectExpr(
        "response_id AS document_id", "received_at AS landed_at", "batch"
    )


def load_observations(zone: LandingZone, arrivals: DataFrame) -> DataFrame:
    """Join a subset of :func:`list_arrivals` to the arrays needed for curation, scanning only its batches."""
    batches = zone.versions.read_slices(zone.versions.slices_of(arrivals))
    bodies = batches.selectExpr("response_id AS document_id", "content")
    return arrivals.join(
        decode_landed(bodies, OBSERVATION_PATHS).drop("content"), "document_id"
    )


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the hourly requests for the first week of March 2024 and flag object key collisions."""
    return plan_requests(
        read_table(spark, data_dir, "feeds"),
        datetime(2024, 3, 1),
        datetime(2024, 3, 7, 23),
    )


def land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetch log under each feed's bucket and path, and return one upload reply per response."""
    responses = read_table(spark, data_dir, "fetch_responses")
    return land(
        responses,
        read_table(spark, data_dir, "feeds"),
        new_scratch_folder(spark, "landing"),
    )


def scan_landed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and parse each successful body, returning its ``readable`` flag, array sizes and primary fields."""
    zone = land_per_response(
        read_table(spark, data_dir, "fetch_responses"),
        new_scratch_folder(spark, "landing"),
    )
    output_fields = ("areaName", "localObsTimeStamp", "temp_C")
    source_paths = [
        *(OBSERVATION_FIELDS[name].source for name in output_fields),
        "weather.date",
    ]
    return decode_landed(zone.objects(), source_paths).select(
        "response_id",
        "readable",
        F.array_size("current_condition").alias("conditions"),
        F.array_size("nearest_area").alias("areas"),
        F.array_size("weather").alias("forecast_days"),
        *primary_fields(*output_fields),
    )
