"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratiform.schemas import prune_schema
from stratiform.session import apply_default_settings


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally pruning its schema to ``fields``, given as dotted paths.

    Catalyst prunes unused fields automatically, except in nested arrays and when they are accessed through a lambda.
    """
    path = table_path(data_dir, name)
    df = apply_default_settings(spark).read.parquet(path)
    return (
        df
        if fields is None
        else spark.read.schema(prune_schema(df.schema, fields)).parquet(path)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(F.inline(F.array(F.lit(None).cast(schema))))
        .filter(F.lit(False))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Uses Arrow so that reading it needs no Python worker."""
    if not rows:
        return empty_table(spark, schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=schema.fieldNames()), schema
    )
