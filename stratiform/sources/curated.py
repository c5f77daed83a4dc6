"""The curated table: flat, typed observations stored as Parquet, partitioned by area and then by date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratiform.schemas import CURATED, CURATED_PARTITION_COLUMNS, TEXT, build_struct
from stratiform.sources.folders import decode_partition_columns
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.storage import list_names, new_scratch_folder
from stratiform.sources.tables import create_local_dataframe

# One task writes each area and month, so a job creates and commits far fewer area directories than daily partitions.
_CLUSTER_KEYS = ("areaName", "trunc(localObsDate, 'month')")

# Maximum number of areas whose file listings are held in memory at once during schema discovery.
_AREAS_PER_BATCH = 500


def get_curated_table(
    spark: SparkSession, table_path: str, schema: StructType = CURATED
) -> PartitionedTable:
    """Return the curated table at ``table_path``. Null and empty area names share a partition and read as null."""
    return PartitionedTable(
        spark,
        table_path,
        schema,
        CURATED_PARTITION_COLUMNS,
        cluster_by=_CLUSTER_KEYS,
        free_text=("areaName",),
    )


def discover_curated_table(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the curated table at ``table_path``, with its schema merged from all Parquet footers.

    Partition columns keep their declared types, because inferring them from directory names would turn the
    area ``0412`` into a number. Undeclared columns are appended to the schema.
    """
    area_dirs = [
        name
        for name in list_names(spark, table_path)
        if name.startswith(f"{CURATED_PARTITION_COLUMNS[0]}=")
    ]
    return reduce(
        PartitionedTable.widened,
        batched(area_dirs, _AREAS_PER_BATCH),
        get_curated_table(spark, table_path),
    )


def read_areas(
    spark: SparkSession, table_path: str, area_names: Sequence[str | None]
) -> DataFrame:
    """Read the curated rows of the given areas, merging their file schemas. No other area is listed or read."""
    table = get_curated_table(spark, table_path)
    areas_df = create_local_dataframe(
        spark, [(name,) for name in area_names], build_struct(areaName=TEXT)
    )
    existing_partitions = table.stored_among(
        replace(table, partition_by=("areaName",)).partitions_of(areas_df)
    )
    return table.widened(existing_partitions).read_partitions(existing_partitions)


def read_catalog_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a curated table from the catalog, restoring any hashed area names."""
    return decode_partition_columns(spark.table(table_name), CURATED_PARTITION_COLUMNS)


def write_scratch_curated_table(df: DataFrame) -> PartitionedTable:
    """Write curated rows to a new table in a scratch directory and return the table."""
    table = get_curated_table(
        df.sparkSession, new_scratch_folder(df.sparkSession, "curated")
    )
    table.append(df)
    return table


def count_by_partition(df: DataFrame, count_column: str) -> DataFrame:
    """Return the row count of each partition in a column named ``count_column``."""
    return df.groupBy(*CURATED_PARTITION_COLUMNS).agg(F.count("*").alias(count_column))


def merge_partition_counts(count_dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge per-partition counts into one DataFrame, filling in 0 where an input lacks a partition."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    count_columns = [
        name for name in union_df.columns if name not in CURATED_PARTITION_COLUMNS
    ]
    return union_df.groupBy(*CURATED_PARTITION_COLUMNS).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns]
    )
