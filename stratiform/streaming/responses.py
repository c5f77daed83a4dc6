"""Streaming jobs over fetch responses: routing, sessionization and schema drift detection."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.analytics.readings import filled
from stratiform.functions.clock import date_of, minutes
from stratiform.functions.json_text import is_json_object
from stratiform.functions.parsing import parse_event_time
from stratiform.operators.series import ChunkedSeries
from stratiform.operators.shapes import with_shape
from stratiform.plans.ingest import succeeded, select_successful_bodies
from stratiform.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, build_struct
from stratiform.sources.landing import object_path
from stratiform.sources.partitioned import PartitionedTable, shard_for_key
from stratiform.sources.storage import materialize, new_scratch_folder
from stratiform.sources.tables import read_table
from stratiform.streaming.job import ForeachBatchJob, replay

ROUTES = ("accepted", "unreadable", "rejected")

ROUTED_RESPONSE = build_struct(
    response_id=BIGINT,
    feed_id=BIGINT,
    event_time=TEXT,
    status=INT,
    path=TEXT,
    content=TEXT,
    received_date=DATE,
)


@dataclass(frozen=True)
class ResponseRouter(ForeachBatchJob):
    """Writes each response exactly once to its route's output table, leaving the content unchanged."""

    feeds: DataFrame

    def output(self, route: str) -> PartitionedTable:
        """Return the output table for a route. Duplicate responses are identical, so they share a date partition."""
        return replace(self.table(route, ROUTED_RESPONSE), cluster_by=())

    def extract(self, stream: DataFrame) -> DataFrame:
        route = (
            F.when(~succeeded(), "rejected")
            .when(is_json_object("content"), "accepted")
            .otherwise("unreadable")
        )
        path = F.when(
            F.col("route") == "accepted",
            object_path(F.col("raw_path"), F.col("event_time")),
        )
        return (
            stream.withColumn("route", route)
            .join(self.feeds.select("feed_id", "raw_path"), "feed_id", "left")
            .withColumns({"path": path, "received_date": date_of(F.col("received_at"))})
            .select("route", *ROUTED_RESPONSE.fieldNames())
        )

    def hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the batch compressed; caching would keep a task's response bodies uncompressed in one block."""
        return materialize(batch_df, "routed")

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        dates = self.output("accepted").slices_of(batch_df)
        for route in ROUTES:
            self.output(route).append_unseen(
                batch_df.filter(F.col("route") == route).distinct(),
                ["response_id"],
                dates,
            )

    def result(self) -> DataFrame:
        """Return each stored response with its route, landing path and content size in bytes."""
        outputs = [
            self.output(route).read().withColumn("route", F.lit(route))
            for route in ROUTES
        ]
        size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
        return reduce(DataFrame.union, outputs).select(
            "response_id", "route", "path", size.alias("content_bytes")
        )


@dataclass(frozen=True)
class FeedSessions(ForeachBatchJob):
    """Sessionizes each feed's successful fetches, allowing gaps of up to ``gap_minutes``.

    Stored sessions are split at midnight, so a late-arriving fetch rewrites one daily partition rather
    than the feed's entire history. Sessions that span midnight are merged on read.
    """

    gap_minutes: int = 90

    @property
    def successes(self) -> PartitionedTable:
        """The distinct successful fetches."""
        return self.table(
            "successes",
            build_struct(feed_id=BIGINT, fetched_at=TIMESTAMP, fetch_date=DATE),
        )

    @property
    def sessions(self) -> PartitionedTable:
        """The sessions, split by day."""
        schema = build_struct(
            feed_id=BIGINT,
            start=TIMESTAMP,
            end=TIMESTAMP,
            successes=BIGINT,
            fetch_date=DATE,
        )
        return self.table("sessions", schema)

    def extract(self, stream: DataFrame) -> DataFrame:
        fetched_at = parse_event_time(F.col("event_time"))
        fetches = filled(
            stream.filter(succeeded()).select(
                "feed_id", fetched_at.alias("fetched_at")
            ),
            "fetched_at",
        )
        return fetches.withColumn("fetch_date", date_of(F.col("fetched_at")))

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        dates = self.successes.slices_of(batch_df)
        self.successes.append_unseen(batch_df.distinct(), batch_df.columns, dates)
        self.sessions.overwrite_partitions(
            self.successes.read_slices(dates)
            .groupBy(
                "feed_id",
                "fetch_date",
                F.session_window("fetched_at", f"{self.gap_minutes} minutes"),
            )
            .agg(
                F.min("fetched_at").alias("start"),
                F.max("fetched_at").alias("end"),
                F.count("*").alias("successes"),
            )
        )

    def result(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        daily_sessions = ChunkedSeries(
            self.sessions.read(), ["feed_id"], "start", F.year
        )
        sessions = daily_sessions.runs(
            gap=minutes(self.gap_minutes), totals={"successes": F.sum}, end="end"
        )
        return sessions.select(
            "feed_id",
            F.col("first").alias("first_success"),
            F.col("last").alias("last_success"),
            "successes",
        )


@dataclass(frozen=True)
class DriftWatch(ForeachBatchJob):
    """Reports scalar JSON paths in response bodies that have no matching ``column_path`` in ``known_columns``."""

    known_columns: DataFrame
    shards: int = 4

    @property
    def seen(self) -> PartitionedTable:
        """The responses already counted in the report."""
        return self.table("seen", build_struct(response_id=BIGINT, received_date=DATE))

    @property
    def report(self) -> PartitionedTable:
        """One row per unknown path."""
        schema = build_struct(
            column_path=TEXT,
            documents=BIGINT,
            first_seen=TIMESTAMP,
            last_seen=TIMESTAMP,
            shard=INT,
        )
        return self.table("report", schema)

    def extract(self, stream: DataFrame) -> DataFrame:
        shapes_df = with_shape(select_successful_bodies(stream), "content")
        return shapes_df.withColumn("received_date", date_of(F.col("received_at")))

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        def aggregate_by_path(df: DataFrame) -> DataFrame:
            return df.groupBy("column_path", "shard").agg(
                F.sum("documents").alias("documents"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )

        dates = self.seen.slices_of(batch_df)
        scalar_paths = F.filter(
            "paths", lambda entry: entry["kind"].isin("string", "number", "boolean")
        )["path"]
        paths_by_shape = batch_df.select(
            "shape", F.explode(scalar_paths).alias("column_path")
        ).distinct()
        path_stats = (
            self.seen.unseen(batch_df.drop("paths").distinct(), ["response_id"], dates)
            .groupBy("shape")
            .agg(
                F.count("*").alias("documents"),
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
            )
            .join(paths_by_shape, "shape")
            .withColumn("shard", shard_for_key("column_path", self.shards))
        )
        unknown_paths = aggregate_by_path(path_stats).join(
            self.known_columns, "column_path", "left_anti"
        )
        # Update the report first: once the responses are marked as seen, a retried batch skips them.
        self.report.merge(
            unknown_paths, aggregate_by_path, batch_id, range(self.shards)
        )
        self.seen.append_unseen(
            batch_df.select("response_id", "received_date").distinct(),
            ["response_id"],
            dates,
        )

    def result(self) -> DataFrame:
        """Return each unknown path with its response count and its first-seen and last-seen timestamps."""
        return self.report.read().drop("shard")


def stream_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log into accepted, unreadable and rejected outputs."""
    job = ResponseRouter(
        spark, new_scratch_folder(spark, "routes"), read_table(spark, data_dir, "feeds")
    )
    return replay(job, read_table(spark, data_dir, "fetch_responses"), "received_at")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and sessionize each feed's successful fetches."""
    responses = read_table(spark, data_dir, "fetch_responses").drop("content")
    return replay(
        FeedSessions(spark, new_scratch_folder(spark, "sessions")),
        responses,
        "received_at",
    )


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and report fields that are missing from the catalog."""
    job = DriftWatch(
        spark,
        new_scratch_folder(spark, "drift"),
        read_table(spark, data_dir, "catalog_columns"),
    )
    return replay(job, read_table(spark, data_dir, "fetch_responses"), "received_at")
