"""Streaming monitors over raw documents: windowed statistics, alerts and forecast checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stratiform.analytics.readings import filled, null_if_implausible, is_plausible
from stratiform.functions.clock import date_of, hour_number, hour_start, hours_interval
from stratiform.functions.parsing import parse_date, parse_integer
from stratiform.operators.mapping import with_pushdown_barrier
from stratiform.plans.documents import is_late, primary_field
from stratiform.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    PROVENANCE,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.storage import new_scratch_folder
from stratiform.sources.tables import read_table
from stratiform.streaming.job import ForeachBatchJob, replay


@dataclass(frozen=True)
class WindowSummary(ForeachBatchJob):
    """Aggregates document counts and temperatures per location over sliding windows of fetch time."""

    length: str = "6 hours"
    slide: str = "3 hours"

    @property
    def windows(self) -> PartitionedTable:
        """One row per location and window, including the sum and count needed to compute the mean."""
        schema = build_struct(
            location=TEXT,
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            documents=BIGINT,
            late_documents=BIGINT,
            min_temp=INT,
            max_temp=INT,
            temp_sum=BIGINT,
            temps=BIGINT,
            start_date=DATE,
        )
        return self.table("windows", schema)

    def extract(self, stream: DataFrame) -> DataFrame:
        temp = primary_field("temp_C").alias("temp_C")
        documents = stream.select(
            "location", "fetched_at", is_late().alias("late"), temp
        )
        return documents.withColumn("temp_C", null_if_implausible("temp_C"))

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        def aggregate_windows(df: DataFrame) -> DataFrame:
            return df.groupBy(
                "location", "window_start", "window_end", "start_date"
            ).agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("documents", "late_documents", "temp_sum", "temps")
                ],
                F.min("min_temp").alias("min_temp"),
                F.max("max_temp").alias("max_temp"),
            )

        temp = F.col("temp_C")
        updates = batch_df.withColumn(
            "window", F.window("fetched_at", self.length, self.slide)
        ).select(
            "location",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(1).alias("documents"),
            F.col("late").cast("int").alias("late_documents"),
            *[temp.alias(name) for name in ("min_temp", "max_temp", "temp_sum")],
            temp.isNotNull().cast("int").alias("temps"),
            date_of(F.col("window.start")).alias("start_date"),
        )
        self.windows.merge(updates, aggregate_windows, batch_id)

    def result(self) -> DataFrame:
        """Return the statistics for each non-empty window."""
        windows = self.windows.read().withColumn(
            "mean_temp", F.try_divide("temp_sum", "temps")
        )
        return windows.drop("temp_sum", "temps", "start_date")


@dataclass(frozen=True)
class PressureAlerts(ForeachBatchJob):
    """Alerts when a location's hourly minimum pressure drops by at least ``fall`` hPa over ``hours_earlier`` hours."""

    fall: int = 4
    hours_earlier: int = 3

    @property
    def alerts(self) -> PartitionedTable:
        """One row per location and hour, with the current and earlier pressures and a ``raised`` flag."""
        schema = build_struct(
            location=TEXT,
            alert_hour=TIMESTAMP,
            pressure=INT,
            earlier=INT,
            raised=BOOLEAN,
            alert_date=DATE,
        )
        return self.table("alerts", schema)

    def extract(self, stream: DataFrame) -> DataFrame:
        hour = hour_number(F.col("fetched_at")).alias("hour")
        readings = stream.select(
            "location", hour, primary_field("pressure").alias("pressure")
        )
        return with_pushdown_barrier(readings).filter(is_plausible("pressure"))

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        def evaluate_alerts(df: DataFrame) -> DataFrame:
            pressure = F.min("pressure")
            earlier_pressure = F.min("earlier")
            is_raised = F.coalesce(
                earlier_pressure - pressure >= self.fall, F.lit(False)
            )
            return df.groupBy("location", "alert_hour", "alert_date").agg(
                pressure.alias("pressure"),
                earlier_pressure.alias("earlier"),
                is_raised.alias("raised"),
            )

        # Emit each reading for its own hour and as the baseline for a later hour, which avoids a self-join.
        alert_hour = hour_start(F.col("hour") + F.col("ahead"))
        updates = batch_df.withColumn(
            "ahead", F.explode(F.lit([0, self.hours_earlier]))
        ).select(
            "location",
            alert_hour.alias("alert_hour"),
            F.when(F.col("ahead") == 0, F.col("pressure")).alias("pressure"),
            F.when(F.col("ahead") > 0, F.col("pressure")).alias("earlier"),
            date_of(alert_hour).alias("alert_date"),
        )
        self.alerts.merge(updates, evaluate_alerts)

    def result(self) -> DataFrame:
        """Return the currently raised alerts. Late documents can add, update or retract alerts."""
        pressure_drop = F.col("earlier") - F.col("pressure")
        return (
            self.alerts.read()
            .filter("raised")
            .select("location", "alert_hour", "pressure", pressure_drop.alias("fall"))
        )


class ForecastCheck(ForeachBatchJob):
    """Joins each observation to the forecast its feed fetched 24 hours earlier, regardless of arrival order."""

    @property
    def digests(self) -> PartitionedTable:
        """The observed temperature and daily forecast ranges of each document."""
        schema = build_struct(
            document_id=BIGINT,
            feed_id=BIGINT,
            fetched_at=TIMESTAMP,
            observed_on=DATE,
            temp_C=INT,
            days=ArrayType(build_struct(date=DATE, low=INT, high=INT)),
            fetch_date=DATE,
        )
        return self.table("digests", schema)

    @property
    def pairs(self) -> PartitionedTable:
        """The observation-forecast pairs matched so far."""
        schema = build_struct(
            document_id=BIGINT,
            forecast_document_id=BIGINT,
            temp_C=INT,
            forecast_low=INT,
            forecast_high=INT,
            outside=BOOLEAN,
            fetch_date=DATE,
        )
        return self.table("pairs", schema)

    def extract(self, stream: DataFrame) -> DataFrame:
        def parse_forecast_range(day: Column) -> Column:
            low = parse_integer(day["mintempC"])
            high = parse_integer(day["maxtempC"])
            return F.struct(
                parse_date(day["date"]).alias("date"),
                low.alias("low"),
                high.alias("high"),
            )

        return stream.select(
            "document_id",
            "feed_id",
            "fetched_at",
            date_of(primary_field("localObsTimeStamp")).alias("observed_on"),
            primary_field("temp_C").alias("temp_C"),
            F.transform("weather", parse_forecast_range).alias("days"),
            date_of(F.col("fetched_at")).alias("fetch_date"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        dates = self.digests.slices_of(batch_df)
        previous_dates, next_dates = (
            {date + timedelta(offset) for date in dates} for offset in (-1, 1)
        )
        self.digests.append_unseen(batch_df, ["document_id"], dates)
        observation_matches = self._check(
            batch_df, self.digests.read_slices(previous_dates)
        )
        forecast_matches = self._check(self.digests.read_slices(next_dates), batch_df)
        key_columns = ["document_id", "forecast_document_id"]
        self.pairs.append_unseen(
            observation_matches.union(forecast_matches).distinct(),
            key_columns,
            dates | next_dates,
        )

    def result(self) -> DataFrame:
        """Return each pair, flagging whether the observed temperature is ``outside`` the forecast range."""
        return self.pairs.read().drop("fetch_date")

    def _check(self, observations: DataFrame, forecasts: DataFrame) -> DataFrame:
        shifted_forecasts = forecasts.select(
            "feed_id",
            (F.col("fetched_at") + hours_interval(24)).alias("fetched_at"),
            F.col("document_id").alias("forecast_document_id"),
            "days",
        )
        forecast_day = F.get(
            F.filter("days", lambda day: day["date"] == F.col("observed_on")), 0
        )
        pairs = (
            filled(observations.drop("days"), "observed_on", "temp_C")
            .join(shifted_forecasts, ["feed_id", "fetched_at"])
            .withColumns(
                {
                    "forecast_low": forecast_day["low"],
                    "forecast_high": forecast_day["high"],
                }
            )
            .withColumn(
                "outside",
                ~F.col("temp_C").between(F.col("forecast_low"), F.col("forecast_high")),
            )
        )
        return filled(pairs, "forecast_low", "forecast_high").select(
            *self.pairs.schema.fieldNames()
        )


def _read_raw_documents(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_table(
        spark, data_dir, "raw_documents", [*PROVENANCE.fieldNames(), *fields]
    )


def stream_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents and aggregate them per location in six-hour windows that slide every three hours."""
    documents = _read_raw_documents(spark, data_dir, "current_condition.temp_C")
    return replay(
        WindowSummary(spark, new_scratch_folder(spark, "windows")),
        documents,
        "landed_at",
    )


def stream_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents and alert on pressure drops of at least 4 hPa over three hours."""
    documents = _read_raw_documents(spark, data_dir, "current_condition.pressure")
    return replay(
        PressureAlerts(spark, new_scratch_folder(spark, "alerts")),
        documents,
        "landed_at",
    )


def stream_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents and check each observation against the previous day's forecast."""
    observation_fields = (
        "current_condition.localObsDateTime",
        "current_condition.temp_C",
    )
    documents = _read_raw_documents(
        spark,
        data_dir,
        *observation_fields,
        "weather.date",
        "weather.mintempC",
        "weather.maxtempC",
    )
    return replay(
        ForecastCheck(spark, new_scratch_folder(spark, "checks")),
        documents,
        "landed_at",
    )
