"""Recrawl the data and detect schema, partition and object changes since the previous crawl.

All three jobs follow the same policy: additions and updates are accepted, while deletions are logged
but never applied, so one day of bad data cannot break downstream queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.clock import timestamp_literal, utc_now
from stratiform.functions.parsing import empty_as_null
from stratiform.operators.inference import infer_schema
from stratiform.plans.crawl import RAW_TABLE, schema_rows
from stratiform.plans.ingest import succeeded
from stratiform.schemas import (
    CURATED_PARTITION_COLUMNS,
    DATE,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.storage import OwnedFolder, new_scratch_folder, store
from stratiform.sources.tables import read_table


@dataclass(frozen=True)
class CrawlRegistry:
    """File-based registry of the metadata from previous crawls, with a change log for each crawl."""

    spark: SparkSession
    folder: str

    @property
    def columns(self) -> PartitionedTable:
        """The registered leaf columns of each table."""
        schema = build_struct(
            column_path=TEXT, data_type=TEXT, registered_at=TIMESTAMP, table_name=TEXT
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/columns", schema, ("table_name",)
        )

    @property
    def partitions(self) -> PartitionedTable:
        """The registered partitions of the curated table."""
        schema = build_struct(areaName=TEXT, localObsDate=DATE, registered_at=TIMESTAMP)
        return PartitionedTable(self.spark, f"{self.folder}/partitions", schema)

    def log(self, category: str, crawled_at: datetime, changes: DataFrame) -> DataFrame:
        """Write one crawl's changes under ``log/<category>`` and return the stored DataFrame."""
        log_folder = OwnedFolder.inside(
            self.spark, f"{self.folder}/log/{category}", f"{crawled_at:%Y%m%dT%H%M%S}"
        )
        return store(changes, log_folder.path)


def update_columns(
    registry: CrawlRegistry, bodies: DataFrame, table_name: str = RAW_TABLE
) -> DataFrame:
    """Infer the schema of the JSON in ``bodies.content`` and update the registered columns.

    Returns one row per column path with its ``change``: added, retyped, vanished or unchanged.
    """
    crawled_at = utc_now()
    registry.columns.recover()
    registered = registry.columns.read_slices([table_name]).withColumnRenamed(
        "data_type", "old_type"
    )
    inferred = schema_rows(
        registry.spark, infer_schema(bodies, "content")
    ).withColumnRenamed("data_type", "found_type")
    old_type = F.col("old_type")
    inferred_type = F.col("found_type")
    change_type = (
        F.when(old_type.isNull(), "added")
        .when(inferred_type.isNull(), "vanished")
        .when(old_type != inferred_type, "retyped")
        .otherwise("unchanged")
    )
    diff = registered.join(inferred, "column_path", "full").select(
        "column_path",
        old_type,
        inferred_type,
        change_type.alias("change"),
        F.coalesce(inferred_type, old_type).alias("new_type"),
        F.coalesce("registered_at", timestamp_literal(crawled_at)).alias(
            "registered_at"
        ),
    )
    changes = registry.log("columns", crawled_at, diff)
    updated = changes.withColumns(
        {"data_type": F.col("new_type"), "table_name": F.lit(table_name)}
    )
    registry.columns.rewrite_partitions(updated)
    return changes.drop("registered_at")


def _group_by_partition(df: DataFrame) -> GroupedData:
    return df.groupBy(
        empty_as_null(F.col("areaName")).alias("areaName"), "localObsDate"
    )


def update_partitions(registry: CrawlRegistry, curated: DataFrame) -> DataFrame:
    """Register any new partitions of ``curated``.

    Returns one row per partition with its ``change``: added, vanished or unchanged.
    """
    crawled_at = utc_now()
    registry.partitions.recover()
    combined = curated.select(
        *CURATED_PARTITION_COLUMNS, F.lit(True).alias("is_row")
    ).unionByName(registry.partitions.read(), allowMissingColumns=True)
    partitions = _group_by_partition(combined).agg(
        F.count("is_row").alias("row_count"),
        F.min("registered_at").alias("registered_at"),
    )
    change_type = F.when(F.col("registered_at").isNull(), "added").when(
        F.col("row_count") == 0, "vanished"
    )
    diff = partitions.select(
        *CURATED_PARTITION_COLUMNS,
        change_type.otherwise("unchanged").alias("change"),
        "row_count",
        "registered_at",
    )
    changes = registry.log("partitions", crawled_at, diff)
    added = changes.filter(F.col("change") == "added")
    registry.partitions.append(
        added.withColumn("registered_at", timestamp_literal(crawled_at))
    )
    return changes


def compare_objects(
    registry: CrawlRegistry,
    versions: DataFrame,
    previous_crawl_at: datetime,
    crawled_at: datetime,
) -> DataFrame:
    """Compare snapshots of an object version listing as of two crawl times.

    Logs and returns one row per object in either snapshot: added, replaced, vanished or unchanged.
    """
    version = F.struct("modified_at", "version_id", "is_delete_marker", "size_bytes")
    snapshots = (
        versions.filter(F.col("modified_at") <= timestamp_literal(crawled_at))
        .groupBy("bucket", "object_key")
        .agg(
            F.max(
                F.when(
                    F.col("modified_at") <= timestamp_literal(previous_crawl_at),
                    version,
                )
            ).alias("old"),
            F.max(version).alias("new"),
        )
    )
    old, new = (
        F.when(~F.col(f"{snapshot}.is_delete_marker"), F.col(snapshot))
        for snapshot in ("old", "new")
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "vanished")
        .when(old["version_id"] != new["version_id"], "replaced")
        .otherwise("unchanged")
    )
    diff = snapshots.filter(old.isNotNull() | new.isNotNull()).select(
        "bucket",
        "object_key",
        old["version_id"].alias("old_version"),
        new["version_id"].alias("new_version"),
        change_type.alias("change"),
        new["size_bytes"].alias("size_bytes"),
    )
    return registry.log("objects", crawled_at, diff)


def recrawl_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between the response bodies and the registered schema."""
    registry = CrawlRegistry(spark, new_scratch_folder(spark, "registry"))
    registry.columns.append(
        read_table(spark, data_dir, "catalog_columns").withColumn(
            "table_name", F.lit(RAW_TABLE)
        )
    )
    bodies = (
        read_table(spark, data_dir, "fetch_responses")
        .filter(succeeded())
        .select("content")
    )
    return update_columns(registry, bodies)


def recrawl_partition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unregistered partitions in the curated history, and registered partitions whose files are missing."""
    registry = CrawlRegistry(spark, new_scratch_folder(spark, "registry"))
    registered = _group_by_partition(read_table(spark, data_dir, "catalog_partitions"))
    registry.partitions.append(
        registered.agg(F.min("registered_at").alias("registered_at"))
    )
    return update_partitions(registry, read_table(spark, data_dir, "curated_history"))


def recrawl_object_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to the landed objects between the crawls of 4 and 5 March 2024."""
    registry = CrawlRegistry(spark, new_scratch_folder(spark, "registry"))
    versions = read_table(spark, data_dir, "landing_objects")
    return compare_objects(
        registry, versions, datetime(2024, 3, 4, 3), datetime(2024, 3, 5, 3)
    )
