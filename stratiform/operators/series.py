"""Operators on ordered series that avoid processing an entire series in a single task.

A window over ``partitionBy(key)`` sorts all rows of a key in a single task. These operators split a series
into chunks, usually days, and process them independently. State that crosses a chunk boundary is passed
through per-chunk summary rows or by replicating the rows near the boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratiform.functions.clock import date_of, hours_interval


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class ChunkedSeries:
    """An ordered series processed in chunks. Rows must be unique and non-null on ``keys`` and ``order``.

    ``chunk_of`` must be a monotonically non-decreasing function of the order column, such as its date.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: str
    chunk_of: Callable[[Column], Column]

    def with_previous(self, within: Column | int) -> DataFrame:
        """Add the preceding row as a ``previous`` struct, or null if there is none ``within`` the given distance."""
        previous = F.lag(F.struct(*self.frame.drop(*self.keys).columns)).over(
            self._within_chunk
        )
        is_in_range = F.col(self.order) <= F.col("previous")[self.order] + within
        lagged_df = self._looking_back(within, {"previous": previous})
        return lagged_df.withColumn("previous", F.when(is_in_range, F.col("previous")))

    def with_earlier_values(self, value_col: str, lags: Mapping[str, int]) -> DataFrame:
        """Add a column per entry in ``lags`` with ``value_col`` exactly that far back in an integer order, or null."""
        lagged_cols = {
            name: F.max(value_col).over(self._within_chunk.rangeBetween(-lag, -lag))
            for name, lag in lags.items()
        }
        return self._looking_back(max(lags.values()), lagged_cols)

    def with_number(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each series. This scans the DataFrame twice."""
        chunk_keys = [*self.keys, "_chunk"]
        chunked_df = self.frame.withColumn("_chunk", self.chunk_of(F.col(self.order)))
        running_count = F.sum("count").over(
            Window.partitionBy(*self.keys).orderBy("_chunk")
        )
        offsets_df = (
            chunked_df.groupBy(*chunk_keys)
            .count()
            .select(*chunk_keys, (running_count - F.col("count")).alias("_offset"))
        )
        row_number = F.col("_offset") + F.row_number().over(self._within_chunk)
        return chunked_df.join(offsets_df, chunk_keys).select(
            *self.frame.columns, row_number.alias(output_col)
        )

    def runs(
        self,
        same: Sequence[str] = (),
        gap: Column | int | None = None,
        totals: Mapping[str, Callable[[str], Column]] | None = None,
        keep: Column | None = None,
        end: str | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows that match on ``same`` and are at most ``gap`` apart.

        Each run has the key and ``same`` columns, its ``first`` and ``last`` order values, the order value of the
        ``next`` row, and its ``length``. Each column in ``totals`` is reduced by the given aggregate function,
        which must also be able to merge its own partial results. Only runs that satisfy ``keep`` are returned.
        If the input rows are intervals, ``end`` names their end column.

        This is a two-phase gaps-and-islands computation. Runs are first found within each chunk. Only the first
        and last run of a chunk can cross a boundary, so only those are merged across chunks.
        """
        totals = {"length": F.sum, **(totals or {})}
        keep = F.lit(True) if keep is None else keep

        def merge_intervals(intervals_df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys, "_chunk").orderBy("first")
            previous_end = F.lag("last").over(window)
            continues_run = (
                previous_end.isNotNull() & F.lag("next").over(window).isNull()
            )
            if gap is not None:
                continues_run &= F.col("first") <= previous_end + gap
            for name in same:
                continues_run &= F.lag(name).over(window).eqNullSafe(F.col(name))
            next_start = F.coalesce("next", F.lead("first").over(window))
            return (
                intervals_df.withColumns(
                    {"_starts": ~continues_run, "next": next_start}
                )
                .withColumn(
                    "_run", F.count_if("_starts").over(_cumulative_window(window))
                )
                .groupBy(*self.keys, "_chunk", "_run", *same)
                .agg(
                    F.min("first").alias("first"),
                    F.max("last").alias("last"),
                    F.max_by("next", "first").alias("next"),
                    *[agg_func(name).alias(name) for name, agg_func in totals.items()],
                )
            )

        order = F.col(self.order)
        initial_run_cols = {
            "first": order,
            "last": F.col(end or self.order),
            "next": F.lit(None),
            "length": F.lit(1),
        }
        chunk_runs_df = merge_intervals(
            self.frame.withColumns({**initial_run_cols, "_chunk": self.chunk_of(order)})
        )
        is_complete = (F.col("_run") > 1) & F.col("next").isNotNull()
        regrouped_df = chunk_runs_df.filter(~is_complete | keep).withColumn(
            "_chunk", F.when(is_complete, F.col("_chunk"))
        )
        return merge_intervals(regrouped_df).filter(keep).drop("_chunk", "_run")

    @property
    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_chunk").orderBy(self.order)

    def _looking_back(
        self, lookback: Column | int, window_cols: dict[str, Column]
    ) -> DataFrame:
        """Add window columns that look back at most ``lookback``, which must not exceed the chunk size."""
        own_chunk = self.chunk_of(F.col(self.order))
        overlap_chunk = self.chunk_of(F.col(self.order) + lookback)
        replicated_df = self.frame.withColumn(
            "_chunk", F.explode(F.array_distinct(F.array(own_chunk, overlap_chunk)))
        )
        return (
            replicated_df.withColumns(window_cols)
            .filter(F.col("_chunk") == own_chunk)
            .drop("_chunk")
        )


def with_rolling_24h_aggregates(
    df: DataFrame, keys: Sequence[str], time_col: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Replace each column in ``aggregates`` with its rolling 24-hour ``sum``, ``min`` or ``max``.

    A row's window runs from the same time yesterday (exclusive) to the row itself (inclusive). It is computed
    from two running aggregates, one over the rest of yesterday and one over today so far. Unlike with a sliding
    window frame, the cost per row does not grow with the number of rows in the window.
    """
    agg_functions = {
        "sum": (
            F.sum,
            lambda today, yesterday: F.coalesce(today + yesterday, today, yesterday),
        ),
        "min": (F.min, F.least),
        "max": (F.max, F.greatest),
    }
    is_today = F.col("_days_ago") == 0
    replicated_df = df.withColumn("_days_ago", F.explode(F.array(F.lit(0), F.lit(1))))
    shifted_time = F.col(time_col) + hours_interval(F.col("_days_ago") * 24)
    day_window = Window.partitionBy(*keys, "_day")
    today_window = day_window.orderBy("_shifted")
    # On ties, today's row sorts first, which excludes the row from exactly 24 hours earlier from its window.
    yesterday_window = _cumulative_window(
        day_window.orderBy(F.desc("_shifted"), "_days_ago")
    )

    rolling_cols = {}
    for name, agg_name in aggregates.items():
        agg_func, combine_func = agg_functions[agg_name]
        rolling_cols[name] = combine_func(
            agg_func(F.when(is_today, F.col(name))).over(today_window),
            agg_func(F.when(~is_today, F.col(name))).over(yesterday_window),
        )
    return (
        replicated_df.withColumns(
            {"_shifted": shifted_time, "_day": date_of(shifted_time)}
        )
        .withColumns(rolling_cols)
        .filter(is_today)
        .select(*df.columns)
    )


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: Column,
) -> DataFrame:
    """As-of join each left row to the right row with the same key that is closest in time, as a ``nearest`` struct.

    ``nearest`` is null if no right row lies within the ``tolerance`` interval; ties go to the earlier row.
    Right rows must be unique by key and time. Both sides are unioned and sorted per key and day, which
    avoids generating candidate pairs.
    """
    event_time = F.col("_at")
    left_events_df = left.select(
        *keys,
        F.col(left_time_col).alias("_at"),
        date_of(F.col(left_time_col)).alias("_day"),
        F.struct(*[name for name in left.columns if name not in keys]).alias("_left"),
    )
    right_events_df = right.select(
        *keys,
        F.col(right_time_col).alias("_at"),
        F.struct(*[name for name in right.columns if name not in keys]).alias("_right"),
    )
    candidate_days = F.sequence(
        F.unix_date(date_of(event_time - tolerance)),
        F.unix_date(date_of(event_time + tolerance)),
    )
    right_events_df = right_events_df.withColumn(
        "_day", F.explode(candidate_days)
    ).withColumn("_day", F.date_from_unix_date("_day"))

    day_window = Window.partitionBy(*keys, "_day")
    last_right = F.last("_right", ignorenulls=True)
    combined_df = left_events_df.unionByName(
        right_events_df, allowMissingColumns=True
    ).withColumns(
        {
            "_before": last_right.over(day_window.orderBy(event_time)),
            "_after": last_right.over(day_window.orderBy(event_time.desc())),
        }
    )
    gap_before = event_time - F.col("_before")[right_time_col]
    gap_after = F.col("_after")[right_time_col] - event_time
    nearest = F.when(
        (gap_before <= tolerance) & (gap_after.isNull() | (gap_before <= gap_after)),
        F.col("_before"),
    ).when(gap_after <= tolerance, F.col("_after"))
    joined_df = combined_df.filter(F.col("_left").isNotNull()).select(
        *keys, "_left.*", nearest.alias("nearest")
    )
    return joined_df.select(*left.columns, "nearest")
