"""Predict an area's temperature three hours ahead.

A single linear model for all areas predicts the three-hour temperature change. Its features are the time
of day, the change over the same hours yesterday, and the day-over-day temperature difference. Because it
uses differences rather than absolute temperatures, it generalises to areas not seen in training.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.analytics.readings import (
    filled,
    hourly_temperatures,
    build_hourly_series,
)
from stratiform.functions.clock import hour_start, timestamp_literal
from stratiform.sources.storage import materialize, new_scratch_folder
from stratiform.sources.tables import read_table

LAG_HOURS = {"baseline": 3, "yesterday": 24, "yesterday_baseline": 27}

# Larger differences are mostly sensor spikes, which would distort a least-squares fit.
MAX_TEMP_CHANGE = 10


def _clipped_difference(later_col: str, earlier_col: str) -> Column:
    return F.greatest(
        F.least(F.col(later_col) - F.col(earlier_col), F.lit(MAX_TEMP_CHANGE)),
        F.lit(-MAX_TEMP_CHANGE),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    angle = F.hour("obs_hour") * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(angle * frequency) for frequency in (1, 2) for trig_fn in (F.sin, F.cos)
    ]
    temp_deltas = [
        _clipped_difference("yesterday", "yesterday_baseline"),
        _clipped_difference("baseline", "yesterday_baseline"),
    ]
    return examples.withColumn(
        "features", array_to_vector(F.array(*temp_deltas, *fourier_terms))
    )


def build_nowcast_examples(curated: DataFrame) -> DataFrame:
    """Build one example per observed hour that has temperatures at lags of 3, 24 and 27 hours."""
    lagged = build_hourly_series(hourly_temperatures(curated)).with_earlier_values(
        "temp_C", LAG_HOURS
    )
    return filled(lagged, *LAG_HOURS).select(
        "areaName",
        hour_start(F.col("hour")).alias("obs_hour"),
        F.col("temp_C").alias("actual"),
        *LAG_HOURS,
    )


def train_nowcast(examples: DataFrame, model_dir: str) -> None:
    """Fit the model and save it to a new directory. Requires at least one example."""
    train_df = _with_features(examples).withColumn(
        "label", _clipped_difference("actual", "baseline")
    )
    LinearRegression(regParam=1e-3).fit(train_df).save(model_dir)


def predict_temperatures(examples: DataFrame, model_dir: str) -> DataFrame:
    """Load the saved model and add the ``predicted`` temperature to each example."""
    scored = LinearRegressionModel.load(model_dir).transform(_with_features(examples))
    return scored.select(
        *examples.columns,
        F.round(F.col("baseline") + F.col("prediction"), 3).alias("predicted"),
    )


def backtest_nowcast(curated: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on examples before ``cutoff`` and predict the rest. With no training data, fall back to the baseline."""
    examples = materialize(build_nowcast_examples(curated), "cases")
    is_training = F.col("obs_hour") < timestamp_literal(cutoff)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        predictions = test_df.withColumn("predicted", F.col("baseline").cast("double"))
    else:
        train_nowcast(train_df, model_dir)
        predictions = predict_temperatures(test_df, model_dir)
    return predictions.select("areaName", "obs_hour", "actual", "baseline", "predicted")


def temperature_nowcast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the nowcast on the curated history before 25 February 2024 and backtest it on the rest."""
    history = read_table(spark, data_dir, "curated_history")
    return backtest_nowcast(
        history, datetime(2024, 2, 25), new_scratch_folder(spark, "nowcast")
    )
