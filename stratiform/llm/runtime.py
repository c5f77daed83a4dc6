"""Cluster helpers for the corpus operators: shipping code to executors and checkpointing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratiform.session import overriding
from stratiform.sources.shipping import ship_package
from stratiform.sources.storage import get_scratch_root


def ship_package_to_executors(df: DataFrame) -> DataFrame:
    """Make this package importable on the executors and return ``df`` unchanged."""
    ship_package(df.sparkSession)
    return df


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory and delete the shuffle files that produced it.

    Use this for large intermediate results: when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled,
    Spark deletes checkpoints as soon as they are no longer referenced.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return df.select("*").checkpoint()
