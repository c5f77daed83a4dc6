"""Join helpers for nullable keys, skewed keys and tables with overlapping column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.functions.names import column, quoted, make_unique_name


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate grouped by ``keys``, spreading skewed keys across several tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Without
    the rebalance hint, the join would reuse the aggregate's existing partitioning.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


@dataclass(frozen=True)
class NamedTable:
    """A DataFrame with a table name, used to disambiguate its columns after a join."""

    name: str
    frame: DataFrame

    def join(
        self,
        right: NamedTable,
        left_keys: Sequence[str],
        right_keys: Sequence[str],
        how: str = "inner",
    ) -> NamedTable:
        """Equi-join with ``right`` and keep all columns from both sides.

        When column names collide, the left column becomes ``<left table>.<column>`` and the right one
        keeps its name. The result's name is the concatenation of both table names, so that names stay
        predictable across chained joins.
        """
        case_sensitive = (
            self.frame.sparkSession.conf.get("spark.sql.caseSensitive").lower()
            == "true"
        )
        normalize = str if case_sensitive else str.lower
        right_names = {normalize(name) for name in right.frame.columns}
        existing_names = [*self.frame.columns, *right.frame.columns]
        left_aliases = {
            name: (
                make_unique_name(f"{self.name}.{name}", existing_names)
                if normalize(name) in right_names
                else name
            )
            for name in self.frame.columns
        }
        conditions = [
            F.col(f"_left.{quoted(left_aliases[left_key])}")
            == F.col(f"_right.{quoted(right_key)}")
            for left_key, right_key in zip(left_keys, right_keys, strict=True)
        ]
        if not conditions:
            raise ValueError("a join needs at least one pair of key columns")
        joined_df = (
            self.frame.toDF(*left_aliases.values())
            .alias("_left")
            .join(right.frame.alias("_right"), conditions, how)
        )
        return NamedTable(self.name + right.name, joined_df)
