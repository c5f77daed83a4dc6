"""Top-N rows and exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark optimizes the row number filter into a window group limit applied before the shuffle, so each
    task shuffles at most ``n`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row according to ``recency_cols``."""
    return top_n_per_group(
        df, keys, [F.desc(name) for name in recency_cols], 1, "_rank"
    ).drop("_rank")


def with_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Add each group's exact quantiles to its histogram rows, one column per quantile.

    Quantile ``q`` of ``n`` values is the value at rank ``ceil(q * n)``. Pre-aggregating into a histogram
    means that a task sorts only a group's distinct values rather than all of its rows.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "_up_to": F.sum(weight_col).over(group_window.orderBy(value_col)),
            "_total": F.sum(weight_col).over(group_window),
        }
    )
    conditions = {
        name: F.col("_up_to") * quantile.denominator
        >= F.col("_total") * quantile.numerator
        for name, quantile in quantiles.items()
    }
    quantile_cols = {
        name: F.min(F.when(condition, F.col(value_col))).over(group_window)
        for name, condition in conditions.items()
    }
    return cumulative_df.withColumns(quantile_cols).drop("_up_to", "_total")
