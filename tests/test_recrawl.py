"""Tests that a crawl registers new partitions, logs missing ones without removing them, and adds nothing on rerun."""

from collections import Counter

import pytest
from stratiform.plans.recrawl import CrawlRegistry, update_partitions
from tests.builders import NOON, row_counts, frame, reading, readings


@pytest.fixture
def registry(spark, tmp_path):
    return CrawlRegistry(spark, str(tmp_path))


def test_update_partitions_registers_new_and_logs_missing(spark, registry):
    registered_partitions = [("Gone", NOON.date(), NOON), (None, NOON.date(), NOON)]
    registry.partitions.append(
        frame(spark, registered_partitions, registry.partitions.schema)
    )
    curated_df = readings(spark, reading(""), reading(None), reading("New", None))

    expected_first_run = [
        ("Gone", "vanished", 0),
        (None, "unchanged", 2),
        ("New", "added", 1),
    ]
    assert row_counts(
        update_partitions(registry, curated_df), "areaName", "change", "row_count"
    ) == Counter(expected_first_run)
    assert row_counts(update_partitions(registry, curated_df), "change") == {
        ("unchanged",): 2,
        ("vanished",): 1,
    }
    assert row_counts(registry.partitions.read(), "areaName") == Counter(
        [("Gone",), (None,), ("New",)]
    )
    log_df = spark.read.parquet(f"{registry.folder}/log/partitions/*")
    assert row_counts(log_df.filter("change = 'vanished'"), "areaName") == {
        ("Gone",): 2
    }
