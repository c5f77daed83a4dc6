"""Aggregate a corpus's fingerprints into hash-partitioned tables and join the results back to the texts.

This is an explode, a group-by and a join in which each Spark row holds a sorted run of fingerprints: those of one block
that fall in one partition. A fingerprint therefore costs about seven bytes of shuffle instead of a whole row. Each
block emits a fingerprint only once, which limits skew: even a key present in every document adds only one entry per
block to its partition.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratiform.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    read_little_endian,
    run_offsets,
    stable_argsort,
)
from stratiform.llm.blocks import Blocks

# Each partition holds the fingerprints of this many bytes of text, so partition size is independent of corpus size.
PARTITION_BYTES = 4 << 20

_RUN_SCHEMA = "part long, size long, first long, gaps binary, values binary"

# Takes the values and block IDs of a partition's entries, sorted by key, and the offsets of each key's group.
Reducer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class FingerprintCounts:
    """A block's fingerprints grouped by value. The input must be ordered by its row indices, ``rows``."""

    def __init__(self, fingerprints: np.ndarray, rows: np.ndarray) -> None:
        self._order = stable_argsort(fingerprints)
        self._rows = rows
        sorted_fingerprints = fingerprints[self._order]
        self._runs = run_offsets(sorted_fingerprints)
        self.keys = sorted_fingerprints[self._runs[:-1]]

    @property
    def occurrences(self) -> np.ndarray:
        """The number of occurrences of each key."""
        return np.diff(self._runs)

    @property
    def firsts(self) -> np.ndarray:
        """The index of each key's first occurrence."""
        return self._order[self._runs[:-1]]

    @cached_property
    def _opens_row(self) -> np.ndarray:
        rows = self._rows[self._order]
        is_group_start = np.append(rows != np.roll(rows, 1), True)
        is_group_start[self._runs] = True
        return is_group_start

    @property
    def documents(self) -> np.ndarray:
        """The document frequency of each key: the number of rows that contain it."""
        return np.diff(lengths_to_offsets(self._opens_row)[self._runs])

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self._order] = values
        return result

    @property
    def in_own_row(self) -> np.ndarray:
        """For each occurrence, the count of its key within the same row."""
        counts = np.diff(np.flatnonzero(self._opens_row))
        return self._unsorted(np.repeat(counts, counts))

    @property
    def is_first_in_row(self) -> np.ndarray:
        """For each occurrence, whether it is the first of its key within its row."""
        return self._unsorted(self._opens_row[:-1])

    def spread(self, lookup_result: pa.Table) -> np.ndarray:
        """Expand this block's ``lookup_values`` output from one value per key to one value per occurrence."""
        lookup_result = lookup_result.sort_by("part")
        values = _unpack_integers(
            lookup_result["values"], lookup_result["size"].to_numpy()
        ).view(np.int64)
        return self._unsorted(np.repeat(values, self.occurrences))


def _pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack non-negative integers into binary rows, using the smallest byte width that fits the maximum value."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return to_binary_array(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].ravel(),
        offsets * width,
    )


def _unpack_integers(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(column)
    widths = np.repeat(np.diff(offsets) // sizes, sizes)
    return read_little_endian(data, lengths_to_offsets(widths)[:-1], widths)


def _encode_runs(
    partition_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    offsets = run_offsets(partition_ids)
    run_starts = offsets[:-1]
    deltas = keys - np.roll(keys, 1)
    deltas[run_starts] = 0
    header = {
        "part": partition_ids[run_starts],
        "size": np.diff(offsets),
        "first": keys[run_starts].view(np.int64),
    }
    return header | {
        "gaps": _pack_integers(deltas, offsets),
        "values": _pack_integers(values, offsets),
    }


def _decode_run_keys(runs: pa.Table) -> np.ndarray:
    sizes = runs["size"].to_numpy()
    prefix_sums = _unpack_integers(runs["gaps"], sizes).cumsum()
    return prefix_sums + np.repeat(
        runs["first"].to_numpy().view(np.uint64)
        - prefix_sums[lengths_to_offsets(sizes)[:-1]],
        sizes,
    )


def estimate_num_partitions(*corpora: Blocks) -> int:
    """Return the number of partitions needed for the fingerprint tables of the largest corpus."""
    return max(blocks.n_bytes for blocks in corpora) // PARTITION_BYTES + 2


def explode_keys(
    blocks: Blocks,
    extract_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_partitions: int,
) -> DataFrame:
    """Explode blocks into one run of entries per block and partition.

    ``extract_entries`` returns a block's sorted, distinct keys and a value for each.
    """

    def explode_block(block_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
        keys, values = extract_entries(rows)
        runs = _encode_runs(
            ((keys >> 32) * num_partitions >> 32).view(np.int64), keys, values
        )
        return pa.record_batch(runs | {"block": np.full(len(runs["part"]), block_id)})

    return blocks.map(explode_block, f"{_RUN_SCHEMA}, block long")


def reduce_by_key(exploded_df: DataFrame, reducer: Reducer) -> DataFrame:
    """Aggregate each key's entries with ``reducer``, dropping keys whose result is 0."""

    def reduce_partition(runs: pa.Table) -> pa.Table:
        keys = _decode_run_keys(runs)
        sizes = runs["size"].to_numpy()
        order = stable_argsort(keys)
        keys = keys[order]
        offsets = run_offsets(keys)
        block_ids = np.repeat(runs["block"].to_numpy(), sizes)[order]
        values = reducer(
            _unpack_integers(runs["values"], sizes).view(np.int64)[order],
            block_ids,
            offsets,
        )
        nonzero = np.flatnonzero(values)
        return pa.table(
            _encode_runs(
                np.full(len(nonzero), runs["part"][0].as_py()),
                keys[offsets[nonzero]],
                values[nonzero],
            )
        )

    return exploded_df.groupBy("part").applyInArrow(reduce_partition, _RUN_SCHEMA)


def sum_by_key(exploded_df: DataFrame, least: int = 1) -> DataFrame:
    """Sum the values for each key, dropping keys whose sum is below ``least``."""

    def sum_values(
        values: np.ndarray, _: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        sums = np.diff(lengths_to_offsets(values)[offsets])
        return sums * (sums >= least)

    return reduce_by_key(exploded_df, sum_values)


def lookup_values(exploded_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join entries to a co-partitioned table, returning the values of each ``block``'s keys (0 if missing)."""

    def join_partition(query_runs: pa.Table, lookup_runs: pa.Table) -> pa.Table:
        keys = _decode_run_keys(query_runs)
        matched_values = np.zeros(len(keys), np.uint64)
        if lookup_runs.num_rows:
            lookup_keys = _decode_run_keys(lookup_runs)
            values = _unpack_integers(
                lookup_runs["values"], lookup_runs["size"].to_numpy()
            )
            indices = np.searchsorted(lookup_keys[:-1], keys)
            matched_values = values[indices] * (lookup_keys[indices] == keys)
        values = _pack_integers(
            matched_values, lengths_to_offsets(query_runs["size"].to_numpy())
        )
        return query_runs.select(["block", "part", "size"]).append_column(
            "values", values
        )

    cogrouped = exploded_df.groupBy("part").cogroup(lookup_df.groupBy("part"))
    return cogrouped.applyInArrow(
        join_partition, "block long, part long, size long, values binary"
    )
