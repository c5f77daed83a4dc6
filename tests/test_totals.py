"""Tests that compare cumulative sums with a pure Python reference."""

from collections import Counter

from stratiform.operators.totals import with_exclusive_cumsum
from stratiform.session import overriding
from tests.builders import row_counts, frame


def test_exclusive_cumsum_spans_range_partitions(spark):
    rows = [
        (None if i % 7 == 0 else "hot" if i % 5 else "cold", i, i % 4)
        for i in range(400)
    ]
    # Disable AQE coalescing, which would merge this small input into a single range partition.
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = row_counts(
            with_exclusive_cumsum(
                frame(spark, rows, "key string, at int, n int"),
                ["key"],
                ["at"],
                "n",
                "before",
            )
        )
    assert actual == Counter(
        (*row, sum(n for key, _, n in rows[: row[1]] if key == row[0])) for row in rows
    )
