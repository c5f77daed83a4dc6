"""Distributed listing and reading of a mounted directory that contains many small files.

Spark's file sources keep the status of every file on the driver. Here the listing is a regular DataFrame instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.schemas import TEXT, build_struct
from stratiform.sources.storage import materialize
from stratiform.sources.tables import create_local_dataframe

FILE_LISTING_SCHEMA = build_struct(file=TEXT)

_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition paths across all cores, since the size of the listing does not reflect the I/O it requires."""
    return paths_df.repartition(
        2 * paths_df.sparkSession.sparkContext.defaultParallelism, "file"
    )


def list_files(spark: SparkSession, root_dir: str, suffix: str) -> DataFrame:
    """Recursively list paths under ``root_dir`` ending in ``suffix`` as a ``file`` column, skipping names Spark ignores."""

    def is_hidden(name: str) -> bool:
        return (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = (
                entry
                for path in batch["file"].to_pylist()
                for entry in os.scandir(path)
            )
            for chunk in batched(
                (entry for entry in entries if not is_hidden(entry.name)),
                _NAMES_PER_BATCH,
            ):
                paths = [entry.path for entry in chunk]
                is_dir_flags = [entry.is_dir() for entry in chunk]
                yield pa.record_batch([paths, is_dir_flags], ["file", "is_folder"])

    level_dfs = []
    pending_dirs_df = create_local_dataframe(spark, [(root_dir,)], FILE_LISTING_SCHEMA)
    while not pending_dirs_df.isEmpty():
        level_dfs.append(
            materialize(
                pending_dirs_df.mapInArrow(
                    list_entries, "file string, is_folder boolean"
                ),
                "listing",
            )
        )
        pending_dirs_df = _repartition_paths(level_dfs[-1].filter("is_folder"))
    return (
        reduce(DataFrame.union, level_dfs)
        .filter(~F.col("is_folder") & F.col("file").endswith(suffix))
        .select("file")
    )


def read_files(listing_df: DataFrame) -> DataFrame:
    """Read each ``file`` in a batch or streaming listing into ``path`` and ``content``. Missing files read as empty."""

    def read_bytes(path: str) -> bytes:
        try:
            with open(path, "rb") as file:
                return file.read()
        except FileNotFoundError:
            return b""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for paths in batched(batch["file"].to_pylist(), _FILES_PER_BATCH):
                yield pa.record_batch(
                    [list(paths), list(map(read_bytes, paths))], ["path", "content"]
                )

    return _repartition_paths(listing_df).mapInArrow(
        read_batches, "path string, content binary"
    )
