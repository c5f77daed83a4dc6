"""Multivariate outlier detection for weather readings.

The measures are correlated: Fahrenheit tracks Celsius, and rain comes with cloud and poor visibility. A
multivariate Gaussian captures these correlations, so a reading that violates one scores high even if each
value is plausible on its own. The training data itself contains faults, so the model is refitted several
times, each time excluding the outliers flagged by the previous fit. Each fit is an expectation maximisation (EM)
step, so readings with missing values also contribute, and the same estimator is used at any data size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stratiform.operators.ranking import with_quantiles
from stratiform.schemas import DOUBLE, FLOAT, MEASURES, TEXT, build_struct
from stratiform.sources.storage import materialize, new_scratch_folder, store
from stratiform.sources.tables import create_local_dataframe, read_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEASURE_NAMES = list(MEASURES)

# Measures are reported in whole units, rain in tenths; smaller differences carry no information.
RESOLUTION = np.array(
    [0.1 if data_type == FLOAT else 1.0 for data_type in MEASURES.values()]
)

OUTLIER_THRESHOLD = 8.0

# Pseudo-count of the initial model in every fit. It regularises small samples and is negligible for large ones.
_PRIOR_WEIGHT = 0.05

# Histogram bins per ``asinh`` unit: about four significant digits at any magnitude, and at most 400,000 bins.
_BINS_PER_UNIT = 2000

# Interquantile range assumed for a measure with no observed values.
_FALLBACK_RANGE = 1e6

_FLOAT32_MAX = float(np.finfo(np.float32).max)


def _clip_infinities(values: np.ndarray) -> np.ndarray:
    return np.nan_to_num(values, nan=np.nan, posinf=_FLOAT32_MAX, neginf=-_FLOAT32_MAX)


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch's measure columns to a float matrix, with NaN for missing values."""
    return _clip_infinities(
        np.column_stack(
            [
                batch[name].cast(pa.float64()).to_numpy(zero_copy_only=False)
                for name in MEASURE_NAMES
            ]
        )
    )


def _group_by_missing_pattern(
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and observed column indices of each missing-value pattern, skipping all-missing rows."""
    is_observed = ~np.isnan(values)
    patterns = is_observed @ (1 << np.arange(len(MEASURE_NAMES)))
    for pattern in np.unique(patterns[patterns > 0]):
        rows = np.flatnonzero(patterns == pattern)
        yield rows, np.flatnonzero(is_observed[rows[0]])


@dataclass(frozen=True)
class ReadingModel:
    """A multivariate Gaussian over the measures of inlier readings."""

    mean: np.ndarray
    covariance: np.ndarray

    def residuals(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's residual and absolute z-score, conditional on the other values in its row."""
        raw_residuals = np.zeros_like(values)
        z_scores = np.zeros_like(values)
        for rows, observed in _group_by_missing_pattern(values):
            precision = np.linalg.inv(self.covariance[np.ix_(observed, observed)])
            weighted_deviations = (
                values[np.ix_(rows, observed)] - self.mean[observed]
            ) @ precision
            raw_residuals[np.ix_(rows, observed)] = (
                weighted_deviations / precision.diagonal()
            )
            z_scores[np.ix_(rows, observed)] = np.abs(weighted_deviations) / np.sqrt(
                precision.diagonal()
            )
        return raw_residuals, z_scores

    def expected_products(self, values: np.ndarray) -> np.ndarray:
        """Sum the expected outer products of ``[1, x - mean]`` given each row's observed values (the E-step)."""
        total = np.zeros((len(MEASURE_NAMES) + 1,) * 2)
        for rows, observed in _group_by_missing_pattern(values):
            coefficients = np.linalg.solve(
                self.covariance[np.ix_(observed, observed)], self.covariance[observed]
            )
            terms = np.column_stack(
                [
                    np.ones(len(rows)),
                    (values[np.ix_(rows, observed)] - self.mean[observed])
                    @ coefficients,
                ]
            )
            total += terms.T @ terms
            total[1:, 1:] += len(rows) * (
                self.covariance - self.covariance[:, observed] @ coefficients
            )
        return total


def _refit_on_inliers(
    readings: DataFrame, previous_model: ReadingModel, prior: ReadingModel
) -> ReadingModel:
    """Run one EM step on the inliers of ``previous_model``, pre-aggregating sufficient statistics per partition."""
    size = len(MEASURE_NAMES) + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for values in map(_to_matrix, batches):
            total += previous_model.expected_products(
                values[
                    previous_model.residuals(values)[1].max(axis=1) < OUTLIER_THRESHOLD
                ]
            )
        yield pa.record_batch(
            [np.arange(total.size), total.ravel()], ["entry", "product"]
        )

    sums = np.zeros((size, size))
    sums[0, 0], sums[1:, 1:] = _PRIOR_WEIGHT, _PRIOR_WEIGHT * prior.covariance
    partial_sums = readings.select(*MEASURE_NAMES).mapInArrow(
        sum_products, "entry bigint, product double"
    )
    for flat_index, total in partial_sums.groupBy("entry").sum("product").collect():
        sums.flat[flat_index] += total
    moments = sums / sums[0, 0]
    mean_shift = moments[0, 1:]
    covariance = (
        moments[1:, 1:] - np.outer(mean_shift, mean_shift) + np.diag(RESOLUTION**2 / 12)
    )
    return ReadingModel(
        previous_model.mean + mean_shift, (covariance + covariance.T) / 2
    )


def _fit_initial_model(readings: DataFrame) -> ReadingModel:
    """Fit a diagonal model from each measure's median and interquantile range, which are robust to outliers."""
    quantiles = {
        "low": Fraction(2, 100),
        "median": Fraction(1, 2),
        "high": Fraction(98, 100),
    }
    bin_index = F.rint(F.asinh("value") * _BINS_PER_UNIT).alias("bar")
    histogram = (
        readings.unpivot([], MEASURE_NAMES, "measure", "value")
        .dropna()
        .groupBy("measure", bin_index)
        .count()
    )
    quantile_bins = with_quantiles(
        histogram, ["measure"], "bar", "count", quantiles
    ).select("measure", *quantiles)
    quantile_values = {
        measure: np.sinh(np.array(bins) / _BINS_PER_UNIT)
        for measure, *bins in quantile_bins.distinct().collect()
    }
    low, median, high = _clip_infinities(
        np.array(
            [
                quantile_values.get(name, [0, 0, _FALLBACK_RANGE])
                for name in MEASURE_NAMES
            ]
        )
    ).T
    return ReadingModel(median, np.diag(((high - low) / 2 + RESOLUTION) ** 2))


def fit_reading_model(readings: DataFrame, n_iterations: int = 6) -> ReadingModel:
    """Fit the Gaussian by iteratively refitting on inliers, starting from each measure's median and interquantile range."""
    model = prior = _fit_initial_model(readings)
    for _ in range(n_iterations):
        model = _refit_on_inliers(readings, model, prior)
    return model


def save_reading_model(
    spark: SparkSession, model: ReadingModel, model_dir: str
) -> None:
    """Save the model to a new directory as a table with one row per measure."""
    rows = list(zip(MEASURE_NAMES, model.mean.tolist(), model.covariance.tolist()))
    schema = build_struct(measure=TEXT, mean=DOUBLE, covariance=ArrayType(DOUBLE))
    store(create_local_dataframe(spark, rows, schema).coalesce(1), model_dir)


def load_reading_model(spark: SparkSession, model_dir: str) -> ReadingModel:
    """Load a model written by :func:`save_reading_model`."""
    rows = sorted(
        spark.read.parquet(model_dir).collect(),
        key=lambda row: MEASURE_NAMES.index(row.measure),
    )
    return ReadingModel(
        np.array([row.mean for row in rows]), np.array([row.covariance for row in rows])
    )


def score_readings(readings: DataFrame, model: ReadingModel) -> DataFrame:
    """Add an outlier ``score``, the ``suspect`` measure, its ``expected`` value and an ``unusual`` flag to each reading.

    The score is the largest absolute z-score of any measure against the value predicted from the others, and
    the suspect is the measure with that z-score. Missing measures are excluded from the prediction.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _to_matrix(batch)
            raw_residuals, z_scores = model.residuals(values)
            max_index = np.arange(len(values)), z_scores.argmax(axis=1)
            expected = (values - raw_residuals)[max_index].round(1)
            is_zero_score = z_scores[max_index] == 0
            yield (
                batch.append_column("score", pa.array(z_scores[max_index].round(2)))
                .append_column(
                    "suspect",
                    pa.array(MEASURE_NAMES).take(
                        pa.array(max_index[1], mask=is_zero_score)
                    ),
                )
                .append_column("expected", pa.array(expected, mask=is_zero_score))
            )

    scored = readings.mapInArrow(
        score_batches,
        build_struct(readings.schema, score=DOUBLE, suspect=TEXT, expected=DOUBLE),
    )
    return scored.withColumn("unusual", F.col("score") >= OUTLIER_THRESHOLD)


def unusual_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct reading in the curated history to detect faults that rule-based checks miss."""
    history = read_table(spark, data_dir, "curated_history")
    deduplicated = history.groupBy("areaName", "localObsTimeStamp", *MEASURE_NAMES).agg(
        F.count("*").alias("copies")
    )
    readings = materialize(deduplicated, "readings")
    model_dir = new_scratch_folder(spark, "reading-model")
    save_reading_model(spark, fit_reading_model(readings), model_dir)
    return score_readings(readings, load_reading_model(spark, model_dir))
