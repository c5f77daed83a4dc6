"""Per-area linear bias correction of the provider's temperature forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.analytics.forecasts import MATCH_FIELDS, match_forecasts
from stratiform.sources.storage import new_scratch_folder, store
from stratiform.sources.tables import read_table


def fit_corrections(matched: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a least-squares regression of the observed ``temp_C`` on the forecast ``tempC`` for each area.

    All areas are fitted in a single aggregation. If an area's forecast is constant, the slope is fixed at 1 and
    only the intercept is fitted.
    """
    x, y = F.col("tempC"), F.col("temp_C")
    stats = (
        matched.filter(y.isNotNull())
        .groupBy("areaName")
        .agg(
            F.count("*").alias("pairs"),
            F.when(F.min(x) < F.max(x), F.regr_slope(y, x))
            .otherwise(1.0)
            .alias("slope"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_pop(y).alias("variance_y"),
            F.covar_pop(x, y).alias("covariance"),
            F.avg((y - x) * (y - x)).alias("mse_before"),
        )
    )
    residual_variance = F.col("variance_y") - F.col("slope") * F.col("covariance")
    return stats.filter(F.col("pairs") >= min_pairs).select(
        "areaName",
        "pairs",
        "slope",
        (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"),
        "mse_before",
        # Clamp so that floating-point error cannot push the MSE below zero or above the uncorrected MSE.
        F.least(F.greatest(residual_variance, F.lit(0.0)), "mse_before").alias(
            "mse_after"
        ),
    )


def forecast_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each area's forecast correction on the raw documents and store the coefficients."""
    matched = match_forecasts(
        read_table(spark, data_dir, "raw_documents", MATCH_FIELDS)
    )
    return store(fit_corrections(matched), new_scratch_folder(spark, "corrections"))
