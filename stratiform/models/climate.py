"""Cluster areas into climate types by mean temperature, humidity and wind speed."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.analytics.readings import is_plausible, filter_valid_observations
from stratiform.models.training import training_set
from stratiform.sources.storage import materialize
from stratiform.sources.tables import read_table

PROFILE_FEATURES = {
    "mean_temp": "temp_C",
    "mean_humidity": "humidity",
    "mean_wind": "windspeedKmph",
}


def build_climate_profiles(curated: DataFrame, min_readings: int = 24) -> DataFrame:
    """Compute mean temperature, humidity and wind speed for areas with at least ``min_readings`` plausible readings."""
    readings = filter_valid_observations(curated).select(
        "areaName", "localObsTimeStamp", *PROFILE_FEATURES.values()
    )
    for measure in PROFILE_FEATURES.values():
        readings = readings.filter(is_plausible(measure))
    means = [F.avg(measure).alias(name) for name, measure in PROFILE_FEATURES.items()]
    profiles = (
        readings.distinct()
        .groupBy("areaName")
        .agg(*means, F.count("*").alias("readings"))
    )
    return profiles.filter(F.col("readings") >= min_readings).drop("readings")


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the standardised features, numbering clusters coldest first.

    The lowest-cost model of ``n_init`` seeded runs is used. ``n_clusters`` is capped at the number of distinct points.
    """
    profiles = materialize(profiles, "profiles")
    stats = profiles.agg(
        F.count("*").alias("areas"),
        F.count_distinct(*PROFILE_FEATURES).alias("points"),
        *[
            F.struct(
                F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation")
            ).alias(name)
            for name in PROFILE_FEATURES
        ],
    ).first()
    n_clusters = min(n_clusters, stats.points)
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))

    standardised = [
        (F.col(name) - stats[name].mean) / (stats[name].deviation or 1.0)
        for name in PROFILE_FEATURES
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    with training_set(features_df, "areaName", stats.areas) as train_df:
        models = [
            KMeans(k=n_clusters, seed=seed, initSteps=4, maxIter=100).fit(train_df)
            for seed in range(n_init)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)

    predictions = best_model.transform(features_df)
    cluster_temps = (
        predictions.groupBy("prediction")
        .agg(F.avg("mean_temp").alias("temp"))
        .collect()
    )
    ids_by_temp = [
        row.prediction
        for row in sorted(cluster_temps, key=lambda row: (row.temp, row.prediction))
    ]
    cluster = F.array_position(F.lit(ids_by_temp), F.col("prediction")).cast("int") - 1
    return predictions.select(*profiles.columns, cluster.alias("cluster"))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the areas in the curated history into four climate types."""
    return cluster_profiles(
        build_climate_profiles(read_table(spark, data_dir, "curated_history"))
    )
