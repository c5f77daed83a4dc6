"""Spark session creation, default settings and temporary config overrides."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Static settings, which can only be set at session startup.
_START_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a chmod process for every local file and directory it creates.
# This dominates the runtime of a partitioned write, and vfork is the cheapest way to spawn a process.
_LOCAL_LINUX_START_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
}

_DEFAULT_SETTINGS = {
    # Accept JSON objects with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid listing each partition again on registration just to gather size statistics that are never used.
    "spark.sql.hive.gatherFastStats": "false",
    # With Spark's 4 MB default, a task reads only 32 small partitions, and each task adds its own shuffle blocks.
    "spark.sql.files.openCostInBytes": "256k",
}

# Documents compress about 20x, and write tasks spend most of their time opening files. Spark's default minimum
# partition size would leave most cores idle at single-machine data volumes.
_SINGLE_MACHINE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Maps (session, config key) to the original value, followed by the active overrides in the order they were applied.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("stratiform").config(map=_START_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and sys.platform == "linux":
            builder = builder.config(map=_LOCAL_LINUX_START_SETTINGS)
    return apply_default_settings(
        builder.config(map=dict(settings or {})).getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to any settings that are not already set on the session."""
    # Spark would launch one task per partition directory, which costs far more than the listing itself.
    listing_parallelism = str(max(16, 2 * spark.sparkContext.defaultParallelism))
    defaults = {
        **_DEFAULT_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    if is_single_machine(spark):
        defaults |= _SINGLE_MACHINE_SETTINGS
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        value_stack = _OVERRIDES.setdefault((spark, key), {spark: previous_value})
        value_stack[token] = value
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            del value_stack[token]
            if len(value_stack) == 1:
                del _OVERRIDES[spark, key]
            if (restored_value := next(reversed(value_stack.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored_value)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. Each original value is restored once no thread is overriding it."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


def literal_names(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable case sensitivity and disable ``${x}`` substitution, so names are literal as in JSON."""
    return overriding(
        spark,
        {"spark.sql.caseSensitive": "true", "spark.sql.variable.substitute": "false"},
    )
