"""Completeness and outage reports for the hourly feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.clock import hour_number
from stratiform.functions.parsing import parse_event_time
from stratiform.operators.series import ChunkedSeries
from stratiform.plans.ingest import due_hour_range, succeeded
from stratiform.sources.tables import read_table


def check_schedule(feeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each feed's succeeded, failed and missed hourly fetches within the time range of the log."""
    scheduled_responses = (
        responses.filter(F.col("event_time").endswith(":00:00Z"))
        .withColumn("hour", hour_number(parse_event_time(F.col("event_time"))))
        .filter(F.col("hour").isNotNull())
    )
    start, end = scheduled_responses.agg(F.min("hour"), F.max("hour")).first()
    first_due, last_due = (
        due_hour_range(F.lit(start), F.lit(end))
        if start is not None
        else (F.lit(1), F.lit(0))
    )
    schedule = feeds.select(
        "feed_id", first_due.alias("first_due"), last_due.alias("last_due")
    )
    attempted_hours = scheduled_responses.groupBy("feed_id", "hour").agg(
        F.bool_or(succeeded()).alias("ok")
    )

    was_due = F.col("hour").between(F.col("first_due"), F.col("last_due"))
    due_count = F.greatest(F.col("last_due") - F.col("first_due") + 1, F.lit(0)).cast(
        "bigint"
    )
    return (
        schedule.join(attempted_hours, "feed_id", "left")
        .groupBy("feed_id", due_count.alias("due"))
        .agg(
            F.count_if(was_due & F.col("ok")).alias("succeeded"),
            F.count_if(was_due & ~F.col("ok")).alias("failed"),
        )
        .withColumn("missed", F.col("due") - F.col("succeeded") - F.col("failed"))
        .withColumn("success_rate", F.try_divide("succeeded", "due"))
    )


def _total_attempts(statuses: Column) -> Column:
    return F.aggregate(
        statuses, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["attempts"]
    )


def _merge_status_counts(name: str) -> Column:
    """Return an aggregate expression that sums ``(status, attempts)`` arrays into one entry per status."""
    entries = F.flatten(F.collect_list(name))

    def sum_for_status(status: Column) -> Column:
        attempts = _total_attempts(
            F.filter(entries, lambda entry: entry["status"].eqNullSafe(status))
        )
        return F.struct(status.alias("status"), attempts.alias("attempts"))

    return F.transform(F.array_distinct(entries["status"]), sum_for_status)


def find_outages(responses: DataFrame) -> DataFrame:
    """Find each feed's runs of consecutive failed fetches, with the most frequent status and the recovery event."""
    failure = F.when(~succeeded(), F.struct("status", "attempts"))
    fetches = (
        responses.groupBy("feed_id", "event_time", "status")
        .agg(F.count_distinct("response_id").alias("attempts"))
        .groupBy("feed_id", "event_time")
        .agg(
            F.bool_and(~succeeded()).alias("failed"),
            F.collect_list(failure).alias("statuses"),
        )
    )
    # Event times are sorted as strings; chunk by the first ten characters, which are the date.
    series = ChunkedSeries(
        fetches,
        ["feed_id"],
        "event_time",
        lambda event_time: F.substring(event_time, 1, 10),
    )
    outages = series.runs(
        same=["failed"], totals={"statuses": _merge_status_counts}, keep=F.col("failed")
    )

    non_null_statuses = F.filter("statuses", lambda entry: entry["status"].isNotNull())
    sort_keys = F.transform(
        non_null_statuses,
        lambda entry: F.struct(-entry["attempts"], entry["status"].alias("status")),
    )
    return outages.select(
        "feed_id",
        F.col("first").alias("first_event"),
        F.col("last").alias("last_event"),
        F.col("length").alias("fetches"),
        _total_attempts(F.col("statuses")).alias("attempts"),
        F.col("next").alias("recovered_event"),
        F.array_min(sort_keys)["status"].alias("main_status"),
    )


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed against its hourly schedule."""
    return check_schedule(
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "fetch_responses"),
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outages in the fetch log."""
    return find_outages(read_table(spark, data_dir, "fetch_responses"))
