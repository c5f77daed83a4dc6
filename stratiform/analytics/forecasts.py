"""Reports on the accuracy and stability of the provider's forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.analytics.readings import (
    filled,
    is_plausible,
    filter_valid_observations,
    observed_hour,
)
from stratiform.functions.clock import date_of, hour_number, minutes
from stratiform.functions.names import column
from stratiform.functions.parsing import parse_date, parse_integer
from stratiform.operators.flatten import element_position, unnest
from stratiform.operators.mapping import with_pushdown_barrier
from stratiform.operators.series import join_nearest
from stratiform.plans.documents import (
    OBSERVATION_PATHS,
    curated_rows,
    primary_area_name,
    slot_timestamp,
)
from stratiform.sources.tables import read_table

# The raw table fields needed to compare forecasts with observations.
MATCH_FIELDS = (
    "document_id",
    *OBSERVATION_PATHS,
    "weather.date",
    *(f"weather.hourly.{name}" for name in ("time", "tempC", "chanceofrain")),
)


def distinct_forecasts(documents: DataFrame, measure: str) -> DataFrame:
    """Return the distinct, non-null ``(areaName, day_index, valid_at, <measure>)`` rows of the forecast slots."""
    fields = {
        "date": "weather.date",
        "time": "weather.hourly.time",
        measure: f"weather.hourly.{measure}",
    }
    slots = unnest(
        documents.withColumn("areaName", primary_area_name()),
        fields.values(),
        ["areaName"],
    )
    raw_cols = [column(path).alias(name) for name, path in fields.items()]
    # Hourly fetches mostly repeat the same forecast, so deduplicate before parsing.
    deduplicated = slots.select(
        "areaName", element_position("weather").alias("day_index"), *raw_cols
    ).distinct()
    parsed = deduplicated.select(
        "areaName",
        "day_index",
        slot_timestamp(parse_date(F.col("date")), F.col("time")).alias("valid_at"),
        parse_integer(F.col(measure)).alias(measure),
    )
    return filled(
        with_pushdown_barrier(parsed), "areaName", "valid_at", measure
    ).distinct()


def match_forecasts(documents: DataFrame) -> DataFrame:
    """Join each distinct temperature forecast to the area's observation nearest to the forecast time.

    ``temp_C`` is null if there is no observation within one hour.
    """
    forecasts = distinct_forecasts(documents, "tempC").filter(
        is_plausible("temp_C", F.col("tempC"))
    )
    observations = (
        filter_valid_observations(
            with_pushdown_barrier(
                curated_rows(documents, ["areaName", "localObsTimeStamp", "temp_C"])
            )
        )
        .filter(is_plausible("temp_C"))
        .groupBy("areaName", "localObsTimeStamp")
        .agg(F.min("temp_C").alias("temp_C"))
    )
    matched = join_nearest(
        forecasts,
        observations,
        ["areaName"],
        "valid_at",
        "localObsTimeStamp",
        minutes(60),
    )
    return matched.select(*forecasts.columns, "nearest.temp_C")


def score_forecasts(documents: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean square error per area and lead time in days."""
    error = F.col("tempC") - F.col("temp_C")
    return (
        match_forecasts(documents)
        .groupBy("areaName", "day_index")
        .agg(
            F.count("*").alias("forecasts"),
            F.count(error).alias("matched"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def score_rain_probabilities(documents: DataFrame) -> DataFrame:
    """Compare rain probabilities with observed rain frequency, per lead time in days and 10% probability bin.

    Only hours with an observation are included. In a well-calibrated forecast ``wet_share`` is close to
    ``mean_chance``. ``brier`` is the Brier score, the mean squared error of the probabilities.
    """
    forecasts = distinct_forecasts(documents, "chanceofrain").filter(
        F.col("chanceofrain").between(0, 100)
    )
    outcomes = (
        filter_valid_observations(
            with_pushdown_barrier(
                curated_rows(documents, ["areaName", "localObsTimeStamp", "precipMM"])
            )
        )
        .filter(is_plausible("precipMM"))
        .groupBy("areaName", observed_hour())
        .agg((F.max("precipMM") > 0).cast("int").alias("wet"))
    )
    probability = F.col("chanceofrain") / 100
    bin_start = F.least(F.col("chanceofrain") - F.col("chanceofrain") % 10, F.lit(90))
    return (
        forecasts.withColumn("hour", hour_number(F.col("valid_at")))
        .join(outcomes, ["areaName", "hour"])
        .groupBy("day_index", bin_start.alias("chance_from"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(probability).alias("mean_chance"),
            F.avg("wet").alias("wet_share"),
            F.avg(F.pow(probability - F.col("wet"), 2)).alias("brier"),
        )
    )


def _merge_forecast_runs(runs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge each group's consecutive forecast runs into one row, including revisions at run boundaries."""
    previous_high = F.lag("last_high").over(
        Window.partitionBy(*group_cols).orderBy("fetched_at")
    )
    return (
        runs.withColumn("step", F.abs(F.col("first_high") - previous_high))
        .groupBy(*group_cols)
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            F.sum("issues").alias("issues"),
            F.min_by("first_high", "fetched_at").alias("first_high"),
            F.max_by("last_high", "fetched_at").alias("last_high"),
            (F.sum("revisions") + F.count_if(F.col("step") > 0)).alias("revisions"),
            F.greatest(F.max("largest_step"), F.max("step")).alias("largest_step"),
        )
    )


def track_revisions(documents: DataFrame) -> DataFrame:
    """Summarize changes to the forecast high between consecutive fetches, per location and forecast date."""
    metadata_cols = ["location", "fetched_at", "landed_at", "document_id"]
    forecast_days = unnest(
        documents, ["weather.date", "weather.maxtempC"], metadata_cols
    )
    highs = forecast_days.select(
        "location",
        parse_date(column("weather.date")).alias("forecast_date"),
        "fetched_at",
        parse_integer(column("weather.maxtempC")).alias("high"),
        F.struct("landed_at", "document_id", element_position("weather")).alias(
            "recency"
        ),
    )
    key_cols = ["location", "forecast_date"]
    latest_per_fetch = (
        filled(with_pushdown_barrier(highs), "forecast_date")
        .filter(is_plausible("temp_C", F.col("high")))
        .groupBy(*key_cols, "fetched_at")
        .agg(F.max_by("high", "recency").alias("high"))
    )
    high = F.col("high")
    runs = latest_per_fetch.withColumns(
        {
            "issues": F.lit(1),
            "first_high": high,
            "last_high": high,
            "revisions": F.lit(0),
            "largest_step": F.lit(0),
        }
    )
    # Pre-aggregate by fetch date to limit skew: no window partition sorts more than a day of a location's fetches.
    daily_runs = _merge_forecast_runs(
        runs.withColumn("fetch_date", date_of(F.col("fetched_at"))),
        [*key_cols, "fetch_date"],
    )
    return _merge_forecast_runs(daily_runs, key_cols).drop("fetched_at")


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the temperature forecasts in the raw documents against observed temperatures."""
    return score_forecasts(read_table(spark, data_dir, "raw_documents", MATCH_FIELDS))


def rain_forecast_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rain probabilities in the raw documents against observed precipitation."""
    return score_rain_probabilities(
        read_table(spark, data_dir, "raw_documents", MATCH_FIELDS)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the revisions of each day's forecast high in the raw documents."""
    return track_revisions(read_table(spark, data_dir, "raw_documents"))
