"""Tests that chunked series operators match a plain Python implementation over the full series."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stratiform.functions.clock import minutes
from stratiform.operators.ranking import with_quantiles
from stratiform.operators.series import (
    ChunkedSeries,
    join_nearest,
    with_rolling_24h_aggregates,
)
from tests.builders import at, row_counts, frame


@pytest.fixture(scope="module")
def points():
    """Sorted ``(key, step, value)`` tuples for a dense, a sparse and a constant series."""
    rng = random.Random(2)
    return [
        (key, step, rng.choices([1, 5], [8, 1 if key != "steady" else 0])[0])
        for key, density in (("dense", 0.9), ("sparse", 0.3), ("steady", 1))
        for step in range(-30, 170)
        if rng.random() < density
    ]


@pytest.fixture(scope="module")
def series(spark, points):
    return ChunkedSeries(
        frame(spark, points, "key string, step int, value int"),
        ["key"],
        "step",
        lambda s: F.floor(s / 7),
    )


def test_runs_span_chunk_boundaries(series, points):
    runs = []
    for key, step, value in points:
        if runs and runs[-1][:2] == [key, value] and step - runs[-1][3] <= 2:
            runs[-1][3], runs[-1][5] = step, runs[-1][5] + 1
        else:
            if runs and runs[-1][0] == key:
                runs[-1][4] = step
            runs.append([key, value, step, step, None, 1])
    result_df = series.runs(same=["value"], gap=2, keep=F.col("length") >= 2)
    expected = Counter(tuple(run) for run in runs if run[5] >= 2)
    assert (
        row_counts(result_df, "key", "value", "first", "last", "next", "length")
        == expected
    )


def test_previous_row_lookup_spans_chunk_boundaries(series, points):
    expected = Counter(
        (
            key,
            step,
            previous[1] if previous[0] == key and step - previous[1] <= 3 else None,
        )
        for previous, (key, step, _) in zip([(None, 0), *points], points)
    )
    assert (
        row_counts(series.with_previous(within=3), "key", "step", "previous.step")
        == expected
    )


def test_lagged_values_use_exact_offsets(series, points):
    lookup = {(key, step): value for key, step, value in points}
    expected = Counter(
        (key, step, lookup.get((key, step - 1)), lookup.get((key, step - 7)))
        for key, step in lookup
    )
    assert (
        row_counts(
            series.with_earlier_values("value", {"near": 1, "far": 7}),
            "key",
            "step",
            "near",
            "far",
        )
        == expected
    )


def test_row_numbers_are_consecutive_across_chunks(series, points):
    expected = Counter(
        (key, step, sum(k == key and s <= step for k, s, _ in points))
        for key, step, _ in points
    )
    assert row_counts(series.with_number("number"), "key", "step", "number") == expected


def test_rolling_24h_window_excludes_lower_bound(spark, points):
    rows = [
        (key, at(step / 2), value + step, value + step) for key, step, value in points
    ]
    expected = Counter()
    for key, time, *_ in rows:
        window = [
            value
            for other_key, other_time, value, _ in rows
            if other_key == key and time - timedelta(1) < other_time <= time
        ]
        expected[key, time, sum(window), min(window)] += 1
    df = frame(spark, rows, "key string, time timestamp_ntz, total int, least int")
    assert (
        row_counts(
            with_rolling_24h_aggregates(
                df, ["key"], "time", {"total": "sum", "least": "min"}
            )
        )
        == expected
    )


def test_join_nearest_breaks_ties_with_earlier_row(spark, points):
    right_rows = [(key, at(step)) for key, step, _ in points if key != "steady"]
    left_rows = [(key, at(step / 2)) for key, step, _ in points]
    expected = Counter()
    for key, left_time in left_rows:
        candidates = [
            (abs(right_time - left_time), right_time)
            for right_key, right_time in right_rows
            if right_key == key
        ]
        distance, nearest_time = min(candidates, default=(timedelta.max, None))
        expected[
            key, left_time, nearest_time if distance <= timedelta(hours=1) else None
        ] += 1
    left_df = frame(spark, left_rows, "key string, asked timestamp_ntz")
    right_df = frame(spark, right_rows, "key string, offered timestamp_ntz")
    joined_df = join_nearest(
        left_df, right_df, ["key"], "asked", "offered", minutes(60)
    )
    assert row_counts(joined_df, "key", "asked", "nearest.offered") == expected


def test_histogram_quantiles_match_expanded_rows(series, points):
    quantiles = {"low": Fraction(1, 20), "high": Fraction(9, 10)}
    expected = set()
    for key in {key for key, *_ in points}:
        values = [
            step
            for other_key, step, weight in points
            if other_key == key
            for _ in range(weight)
        ]
        expected.add(
            (
                key,
                *[
                    values[math.ceil(quantile * len(values)) - 1]
                    for quantile in quantiles.values()
                ],
            )
        )
    assert (
        set(
            row_counts(
                with_quantiles(series.frame, ["key"], "step", "value", quantiles),
                "key",
                *quantiles
            )
        )
        == expected
    )
