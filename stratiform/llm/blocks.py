"""Store a corpus as compressed blocks of a few megabytes, for operators that make multiple passes over the texts.

Rows are identified by block ID and position within the block, so null and duplicate IDs need no special handling.
Per-row results are cogrouped with their blocks, which avoids a row-level join against the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratiform.llm.runtime import (
    checkpoint_and_clean_shuffle,
    ship_package_to_executors,
)

BLOCK_BYTES = 3 << 20

# Minimum per-row overhead in bytes, excluding the text. This bounds the number of empty texts in a block.
ROW_BYTES = 64


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that have a ``text`` column, ending each batch with the row that reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        row_overhead = max(
            (batch.nbytes - batch["text"].nbytes) // max(batch.num_rows, 1), ROW_BYTES
        )
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + row_overhead
            )
            count = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffered.append(batch.slice(0, count))
            batch = batch.slice(count)
            remaining_bytes = remaining_bytes - cumulative_bytes[count - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def task_unique_id(index: int) -> int:
    """Return the task's ``index``-th ID (up to 2**20). IDs increase with the partition and are stable on retry."""
    return TaskContext.get().partitionId() << 20 | index


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


@dataclass(frozen=True)
class Blocks:
    """A table stored as blocks in the shared checkpoint directory, with its row count and total text size in bytes."""

    stored: DataFrame
    schema: StructType
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Pack a DataFrame with a ``text`` column into blocks in one pass, without a shuffle. Rows are never split."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, block in enumerate(rebatch_by_bytes(batches, block_bytes)):
                sizes = {"n_rows": [block.num_rows], "n_bytes": [block["text"].nbytes]}
                yield pa.record_batch(
                    {
                        "block": [task_unique_id(index)],
                        **sizes,
                        "rows": [_serialize_batch(block)],
                    }
                )

        packed_df = ship_package_to_executors(df).mapInArrow(
            pack_blocks, "block long, n_rows long, n_bytes long, rows binary"
        )
        checkpointed_df = checkpoint_and_clean_shuffle(packed_df)
        n_rows, n_bytes = checkpointed_df.agg(F.sum("n_rows"), F.sum("n_bytes")).first()
        return cls(
            checkpointed_df.select("block", "rows"),
            df.schema,
            n_rows or 0,
            n_bytes or 0,
        )

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's ID and rows, and return the results as a DataFrame."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield func(block_id, _deserialize_batch(payload))

        return self.stored.mapInArrow(map_blocks, schema)

    def join(
        self,
        other: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``func`` to each block's ID, its rows and the matching rows."""

        def join_block(block: pa.Table, matches: pa.Table) -> pa.Table:
            return func(
                block["block"][0].as_py(), _deserialize_batch(block["rows"][0]), matches
            )

        return (
            self.stored.groupBy("block")
            .cogroup(other.groupBy("block"))
            .applyInArrow(join_block, schema)
        )

    def revised(
        self, updates: DataFrame, func: Callable[[pa.RecordBatch, pa.Table], pa.Table]
    ) -> DataFrame:
        """Return the table in its original schema after ``func`` modifies or drops each block's rows per ``updates``."""
        # Spark passes timestamps to a task in the session time zone, but only accepts them back in UTC.
        use_large_types = (
            self.stored.sparkSession.conf.get(
                "spark.sql.execution.arrow.useLargeVarTypes"
            ).lower()
            == "true"
        )
        arrow_schema = to_arrow_schema(self.schema, prefers_large_types=use_large_types)
        return self.join(
            updates,
            lambda _, rows, matches: func(rows, matches).cast(arrow_schema),
            self.schema,
        )


def pack_passthrough_columns(docs: DataFrame, text: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``rest`` struct that passes all non-text columns through an operator."""
    renamed_df = docs.select(F.col("doc_id").cast("long"), text, "*")
    renamed_df = renamed_df.toDF(
        "doc_id", "text", *(f"c{index}" for index in range(len(docs.columns)))
    )
    passthrough_columns = [
        f"c{index}" for index, name in enumerate(docs.columns) if name != "text"
    ]
    return renamed_df.select(
        "doc_id", "text", F.struct(*passthrough_columns).alias("rest")
    )


def unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from the output of ``pack_passthrough_columns``."""
    columns = [
        "text" if name == "text" else f"rest.c{index}"
        for index, name in enumerate(docs.columns)
    ]
    return packed_df.select(*columns).toDF(*docs.columns)
