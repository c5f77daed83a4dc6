"""Tests for model quality on held-out data and for behaviour with insufficient training data."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratiform.models import climate, conditions, nowcast, outliers
from stratiform.models.forecast_bias import fit_corrections
from stratiform.sources.tables import read_table
from tests.builders import (
    MILD_WEATHER,
    at,
    row_counts,
    document,
    documents,
    frame,
    reading,
    readings,
    values,
)
from tests.comparison import run_sql

PROFILES_SCHEMA = (
    "areaName string, mean_temp double, mean_humidity double, mean_wind double"
)


def test_climate_clusters_are_compact_ordered_and_deterministic(spark, sample_dir):
    clusters_df = climate.climate_clusters(spark, sample_dir)
    areas = clusters_df.toArrow().to_pandas()
    features = areas[list(climate.PROFILE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(areas.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_temp.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == areas.cluster).mean() >= 0.98
    assert (
        squared_distances[areas.index, areas.cluster].sum()
        <= 0.6 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert row_counts(
        climate.cluster_profiles(clusters_df.drop("cluster").repartition(3))
    ) == row_counts(clusters_df)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    profiles_df = frame(
        spark,
        [("a", 30.0, 50.0, 9.0), ("b", 30.0, 50.0, 9.0), ("c", 5.0, 50.0, 9.0)],
        PROFILES_SCHEMA,
    )
    assert row_counts(
        climate.cluster_profiles(profiles_df), "areaName", "cluster"
    ) == Counter([("a", 1), ("b", 1), ("c", 0)])


def test_constant_forecast_gets_intercept_only_correction(spark):
    pairs = [("Eastwick", 20, 21 + i % 2 * 2) for i in range(10)] + [
        ("Too few", 1, 2)
    ] * 9
    (correction,) = fit_corrections(
        frame(spark, pairs, "areaName string, tempC int, temp_C int")
    ).collect()
    assert correction[1:] == pytest.approx((10, 1, 2, 5, 1))


def test_nowcast_beats_persistence_baseline(spark, sample_dir):
    sql = """
    WITH hourly AS (
        SELECT areaName, date_trunc('hour', localObsTimeStamp) AS obs_hour,
               last(temp_C ORDER BY localObsTimeStamp, temp_C) AS actual
        FROM curated_history WHERE temp_C BETWEEN -90 AND 60 GROUP BY ALL)
    SELECT own.*, arg_max(earlier.actual, earlier.obs_hour) AS baseline
    FROM hourly AS own JOIN hourly AS earlier USING (areaName)
    WHERE own.obs_hour >= '2024-02-25' AND date_diff('hour', earlier.obs_hour, own.obs_hour) IN (3, 24, 27)
    GROUP BY ALL HAVING count(*) = 3
    """
    predictions = nowcast.temperature_nowcast_model(spark, sample_dir).collect()
    expected = Counter(
        tuple(row.values()) for row in run_sql(sql, sample_dir).to_pylist()
    )
    assert Counter(row[:4] for row in predictions) == expected
    actual, baseline, predicted = np.array([row[2:] for row in predictions]).T
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()


def test_nowcast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    history_df = readings(
        spark, *[reading(time=at(hour), temp_C=hour) for hour in (0, 3, 24, 27)]
    )
    predictions_df = nowcast.backtest_nowcast(
        history_df, datetime(2024, 1, 1), str(tmp_path / "model")
    )
    assert row_counts(predictions_df) == {("Eastwick", at(27), 27, 24, 24.0): 1}


def test_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = conditions.condition_classifier(spark, sample_dir).collect()
    labelled = [row for row in rows if row.label]
    baseline_errors = len(labelled) - max(
        Counter(row.label for row in labelled).values()
    )
    assert all(row.predicted for row in rows)
    assert len(labelled) < len(rows)
    assert sum(row.predicted != row.label for row in labelled) <= 0.7 * baseline_errors


def test_classifier_predicts_single_training_label_when_features_are_null(
    spark, tmp_path
):
    null_fields = dict.fromkeys([*MILD_WEATHER, "localObsDateTime", "weatherDesc"])
    raw_documents = [
        document(1, weatherDesc=values(" FOG ")),
        document(2, **null_fields),
        document(3, current_condition=[None]),
    ]
    predictions_df = conditions.backtest_classifier(
        documents(spark, *raw_documents), at(1), str(tmp_path / "model")
    )
    assert row_counts(predictions_df) == {(2, None, "fog"): 1}


def test_flags_reading_that_violates_correlation_between_measures(
    spark, sample_dir, tmp_path
):
    history_df = read_table(spark, sample_dir, "curated_history").select(
        *outliers.MEASURE_NAMES
    )
    outliers.save_reading_model(
        spark, outliers.fit_reading_model(history_df), str(tmp_path / "model")
    )
    model = outliers.load_reading_model(spark, str(tmp_path / "model"))

    test_readings = [
        reading("sound"),
        reading("swapped", temp_F=20),
        reading("blank", **dict.fromkeys(MILD_WEATHER)),
    ]
    valid, wrong_unit, all_null = outliers.score_readings(
        readings(spark, *test_readings), model
    ).collect()
    assert (valid.unusual, wrong_unit.unusual, all_null.unusual) == (False, True, False)
    assert (wrong_unit.suspect, wrong_unit.expected) == (
        "temp_F",
        pytest.approx(68, abs=2),
    )


def test_outlier_rate_is_low_and_impossible_readings_are_flagged(spark, mixed_dir):
    scores = outliers.unusual_reading_scores(spark, mixed_dir).toArrow().to_pandas()
    assert (
        scores.copies.sum() == read_table(spark, mixed_dir, "curated_history").count()
    )
    assert np.isfinite(scores.score).all()
    assert scores.unusual.mean() < 0.1
    assert scores[scores.temp_C == -999].unusual.all()


@pytest.mark.parametrize("size", [100, 3000])
def test_learns_correlations_from_small_sample_with_all_null_measure(
    spark, sample_dir, size
):
    history_df = (
        read_table(spark, sample_dir, "curated_history")
        .select(*outliers.MEASURE_NAMES)
        .distinct()
    )
    train_df = (
        history_df.orderBy(F.xxhash64(*outliers.MEASURE_NAMES))
        .limit(size)
        .withColumn("uvIndex", F.lit(None).cast("int"))
    )
    test_readings = [
        reading("sound"),
        reading("swapped", temp_F=20),
        reading("endless", precipMM=float("inf")),
    ]
    scored_df = outliers.score_readings(
        readings(spark, *test_readings),
        outliers.fit_reading_model(train_df.checkpoint()),
    )
    assert [row.unusual for row in scored_df.collect()] == [False, True, True]
