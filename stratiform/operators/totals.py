"""Cumulative sums that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratiform.sources.storage import materialize


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each group.

    Rows are range-partitioned to spread a large group over many tasks. Each range is summed independently and offset
    by the total of the preceding ranges, so only one subtotal per range is shuffled to a single task. The ranges are
    materialized because Spark would otherwise sample different boundaries on each evaluation.
    """
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df, "ranges").withColumn(
        "_group", F.struct(F.lit(0), *keys)
    )
    totals_df = ranged_df.groupBy("_group", "_range").agg(F.sum(value).alias("_total"))
    offset = _sum_preceding("_total", Window.partitionBy("_group").orderBy("_range"))
    offset_df = ranged_df.join(
        totals_df.select("_group", "_range", offset.alias("_base")),
        ["_group", "_range"],
    )
    local_cumsum = _sum_preceding(
        value, Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    return offset_df.select(
        *df.columns, (F.col("_base") + local_cumsum).alias(output_col)
    )
