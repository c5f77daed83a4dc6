"""Deterministic partitioning of training data for reproducible models."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 4


@contextmanager
def training_set(examples: DataFrame, key: str, count: int) -> Iterator[DataFrame]:
    """Yield ``examples`` cached, partitioned and sorted deterministically by their unique ``key``.

    ``count`` is the number of examples and determines the number of partitions. MLlib samples per partition,
    so with a seed alone the model would still depend on the input file layout and the cluster size.
    """
    n_partitions = max(MIN_PARTITIONS, count // ROWS_PER_PARTITION)
    cached_df = (
        examples.repartition(n_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
