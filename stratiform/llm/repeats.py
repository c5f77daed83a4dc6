"""Remove passages that already occur in an earlier document, detected as LCP intervals of merged suffix arrays.

A single global merge of all shards would shuffle the whole corpus once per symbol of depth. Instead, the corpus is
partitioned into many small merge groups so that identical byte windows always land in the same group:

1. A window's minimizer is the minimum hash over its substrings of about half its length. A minimizer's home bucket
   (``home``) is where it first occurs in the corpus. Identical windows share a minimizer, and therefore a bucket.
2. A window whose minimizer occurs in no other document cannot be a duplicate. All others are shuffled by bucket. The
   windows of a copied passage mostly share a bucket, so they are shuffled as whole passages.
3. Each task shards the passages of several buckets, merges the shards' Burrows-Wheeler transforms, and derives the
   repeated intervals from the longest common prefixes (LCP). Each interval keeps only the lowest ``doc_id``'s windows.
4. A skewed bucket is salted across several merge groups. The surviving windows form a much smaller corpus, which is
   reprocessed with minimizers spanning nearly the whole window. Once a round fails to halve its input, the remaining
   windows are compared directly.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm import bwt
from stratiform.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    sliding_uint64_view,
    splitmix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    run_offsets,
    to_struct_list_array,
    find_true_runs,
)
from stratiform.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from stratiform.llm.counting import (
    FingerprintCounts,
    explode_keys,
    lookup_values,
    estimate_num_partitions,
    reduce_by_key,
)
from stratiform.llm.runtime import checkpoint_and_clean_shuffle
from stratiform.llm.words import WORD_PATTERN
from stratiform.operators.joins import join_skewed_aggregate
from stratiform.sources.storage import materialize
from stratiform.sources.tables import read_table

MIN_BYTES = 50

# Target size of a merge group in bytes. Larger home buckets are split.
MERGE_BYTES = 1 << 18

# A home bucket covers 2^12 bytes. The number of windows per passage is capped so that a passage always fits in a shard.
_HOME_BITS = 12
_PASSAGE_WINDOWS = 1 << 13
_MAX_MIN_BYTES = bwt.SHARD_SYMBOLS - _PASSAGE_WINDOWS

_WINDOWS_AT_ONCE = 1 << 15


class _MinimizerConfig(NamedTuple):
    """Window ``width`` and minimizer ``length`` in bytes. ``length`` must be a multiple of eight."""

    width: int
    length: int


def _compute_minimizers(data: np.ndarray, anchoring: _MinimizerConfig) -> np.ndarray:
    """Return the minimizer of each sliding window over ``data``."""
    width, length = anchoring
    uint64_hashes = splitmix64(sliding_uint64_view(data))
    hashes = uint64_hashes[: len(data) - length + 1]
    for shift in range(8, length, 8):
        hashes = hashes * 3 + uint64_hashes[shift : shift + len(hashes)]
    n_covered, n_substrings = 1, width - length + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_minimizer_runs(
    docs: pa.RecordBatch, anchoring: _MinimizerConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, FingerprintCounts]:
    """Find runs of windows that share a minimizer. Return their starts, ends and rows, and the minimizer counts."""
    (data, offsets), width = get_bytes_and_offsets(docs["text"]), anchoring.width
    row_limits = np.where(
        docs["doc_id"].is_valid(),
        np.maximum(offsets[1:] - width + 1, offsets[:-1]),
        offsets[:-1],
    )
    is_row_start = np.zeros(len(data) + 1, bool)
    is_row_start[offsets] = True
    starts = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - width + 1, _WINDOWS_AT_ONCE):
        min_hashes = _compute_minimizers(
            data[chunk_start : chunk_start + _WINDOWS_AT_ONCE + width - 1], anchoring
        )
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes)
            | is_row_start[chunk_start : chunk_start + len(min_hashes)]
        )
        starts.append(chunk_start + run_starts)
        minimizers.append(splitmix64(min_hashes[run_starts]))
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts, len(data))[1:], row_limits[rows])
    valid = np.flatnonzero(starts < ends)
    return (
        starts[valid],
        ends[valid],
        rows[valid],
        FingerprintCounts(minimizers[valid], rows[valid]),
    )


def _find_first_occurrences(
    anchoring: _MinimizerConfig, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each minimizer and its first bucket in the block, with the low bit set if it occurs in multiple rows."""
    starts, _, _, counts = _find_minimizer_runs(docs, anchoring)
    return counts.keys, starts[counts.firsts] >> _HOME_BITS << 1 | (
        counts.documents > 1
    )


def _hash_first_occurrence(
    values: np.ndarray, blocks: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return an odd 32-bit hash of each minimizer's first location, or 0 if it occurs in only one document."""
    first_locations = np.minimum.reduceat(
        blocks << 31 - _HOME_BITS | values >> 1, offsets[:-1]
    )
    is_shared = (np.diff(offsets) > 1) | (values[offsets[:-1]] & 1 == 1)
    return (splitmix64(first_locations.view(np.uint64)) >> 32 | 1) * is_shared


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    content, ends = data.tobytes(), starts + lengths
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _extract_passages(
    anchoring: _MinimizerConfig, block: int, docs: pa.RecordBatch, found: pa.Table
) -> pa.Table:
    """Return the runs of a block's windows that share a home bucket, with their bytes and corpus location."""
    starts, ends, rows, counts = _find_minimizer_runs(docs, anchoring)
    buckets = counts.spread(found)
    run_bounds = run_offsets(buckets, rows)
    first_runs = run_bounds[:-1]
    ends = ends[run_bounds[1:] - 1]
    n_chunks = -((starts[first_runs] - ends) // _PASSAGE_WINDOWS) * (
        buckets[first_runs] != 0
    )
    first_runs = np.repeat(first_runs, n_chunks)
    ends = np.repeat(ends, n_chunks)
    starts = starts[first_runs] + _PASSAGE_WINDOWS * ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    (data, offsets), rows = get_bytes_and_offsets(docs["text"]), rows[first_runs]
    content = _slice_bytes(
        data, starts, np.minimum(ends - starts, _PASSAGE_WINDOWS) + anchoring.width - 1
    )
    location = {"block": np.full(len(starts), block), "start": starts}
    if "start" in docs.column_names:
        # Rows left unresolved by an earlier round carry their original corpus location.
        location = {
            "block": docs["block"].take(rows),
            "start": docs["start"].to_numpy()[rows] + starts - offsets[rows],
        }
    return pa.table(
        {
            "home": buckets[first_runs],
            **location,
            "doc_id": docs["doc_id"].take(rows),
            "bytes": content,
        }
    )


def _merge_passages(width: int, passages: pa.Table) -> pa.Table:
    """Return the runs of windows that duplicate an earlier document in this merge group, plus the unresolved runs.

    Unresolved runs carry their bytes in the ``open`` column, which is null for duplicates.
    """
    data, offsets = get_bytes_and_offsets(passages["bytes"])
    text = np.insert(
        data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1, offsets[1:], 0
    )
    passage_indices = np.repeat(np.arange(passages.num_rows), np.diff(offsets) + 1)

    suffix_array, lcp = bwt.merge(bwt.build_shard_transforms(text), width)
    doc_ids = passages["doc_id"].to_numpy()[passage_indices[suffix_array]]
    is_interval_start = lcp < width
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_interval_start))[
        is_interval_start.cumsum() - 1
    ]
    is_repeat = np.zeros(len(text), bool)
    is_repeat[suffix_array] = doc_ids > min_doc_ids

    is_full_window = (
        np.arange(len(text)) - passage_indices + width <= offsets[1:][passage_indices]
    )
    is_unresolved = (
        passages["is_split"].to_numpy()[passage_indices] & is_full_window & ~is_repeat
    )

    def build_runs_table(mask: np.ndarray, with_bytes: bool) -> pa.Table:
        starts, counts = find_true_runs(mask)
        rows = passage_indices[starts]
        lengths = counts + width - 1
        columns = {
            "block": passages["block"].take(rows),
            "start": passages["start"].to_numpy()[rows] + starts - rows - offsets[rows],
            "length": lengths,
            "doc_id": passages["doc_id"].take(rows),
            "open": (
                _slice_bytes(data, starts - rows, lengths)
                if with_bytes
                else pa.nulls(len(rows), pa.binary())
            ),
        }
        return pa.table(columns)

    return pa.concat_tables(
        [
            build_runs_table(is_repeat, with_bytes=False),
            build_runs_table(is_unresolved, with_bytes=True),
        ]
    )


def _repeats_among(runs: DataFrame, width: int) -> DataFrame:
    """Compare the windows of unresolved runs directly, and return the ranges that duplicate an earlier document."""
    exploded_df = runs.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("open") - width))
    )
    windows_df = exploded_df.select(
        "block",
        (F.col("start") + F.col("shift")).alias("start"),
        "doc_id",
        F.substring("open", F.col("shift") + 1, width).alias("window"),
    )
    id_bounds_df = windows_df.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    repeated_df = join_skewed_aggregate(
        windows_df, id_bounds_df.filter(F.col("earliest") < F.col("latest")), ["window"]
    )
    # Windows that start within one width of each other overlap, so they can be merged into a single range.
    overlap_groups = repeated_df.filter(F.col("doc_id") > F.col("earliest")).groupBy(
        "block", F.floor(F.col("start") / width)
    )
    length = F.max("start") - F.min("start") + width
    return overlap_groups.agg(
        F.min("start").alias("start"), length.alias("length")
    ).select("block", "start", "length")


def _merge_round(
    blocks: Blocks, anchoring: _MinimizerConfig, merge_bytes: int
) -> DataFrame:
    """Partition the blocks' windows into merge groups by home bucket, and apply ``_merge_passages`` to each group."""
    minimizers_df = explode_keys(
        blocks,
        partial(_find_first_occurrences, anchoring),
        estimate_num_partitions(blocks),
    )
    buckets_df = checkpoint_and_clean_shuffle(
        lookup_values(
            minimizers_df, reduce_by_key(minimizers_df, _hash_first_occurrence)
        )
    )
    schema = "home long, block long, start long, doc_id long, bytes binary"
    passages_df = checkpoint_and_clean_shuffle(
        blocks.join(buckets_df, partial(_extract_passages, anchoring), schema)
    )

    bucket_sizes_df = materialize(
        passages_df.groupBy("home").agg(F.sum(F.length("bytes")).alias("load")), "homes"
    )
    n_groups = (bucket_sizes_df.agg(F.sum("load")).first()[0] or 0) // merge_bytes + 1
    n_splits = F.ceil(F.col("load") / merge_bytes)
    skewed_df = bucket_sizes_df.filter(n_splits > 1).select(
        "home", n_splits.alias("splits")
    )
    salt = F.pmod(F.xxhash64("block", "start"), "splits")
    salted_df = passages_df.join(
        materialize(skewed_df, "crowded"), "home", "left"
    ).withColumns(
        {
            "merge": F.pmod(F.xxhash64("home", salt), F.lit(n_groups)),
            "is_split": F.col("splits").isNotNull(),
        }
    )
    schema = "block long, start long, length long, doc_id long, open binary"
    merged_df = salted_df.groupBy("merge").applyInArrow(
        lambda group: _merge_passages(anchoring.width, group), schema
    )
    return materialize(merged_df, "repeats")


def _find_repeated_ranges(blocks: Blocks, width: int, merge_bytes: int) -> DataFrame:
    """Return possibly overlapping ranges (``block``, ``start``, ``length``) that cover exactly the bytes to remove."""
    if not 8 <= width <= _MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {_MAX_MIN_BYTES}")
    anchoring = _MinimizerConfig(width, 8 * max(width // 16, 1))
    range_dfs = []
    while True:
        merged_df = _merge_round(blocks, anchoring, merge_bytes)
        range_dfs.append(
            merged_df.filter(F.col("open").isNull()).select("block", "start", "length")
        )
        unresolved_df = merged_df.filter(F.col("open").isNotNull())
        unresolved_bytes = unresolved_df.agg(F.sum("length")).first()[0]
        if not unresolved_bytes:
            return reduce(DataFrame.union, range_dfs)
        if 2 * unresolved_bytes > blocks.n_bytes:
            return reduce(
                DataFrame.union, range_dfs, _repeats_among(unresolved_df, width)
            )
        blocks = Blocks.of(
            unresolved_df.select(
                "doc_id", F.col("open").alias("text"), "block", "start"
            )
        )
        anchoring = _MinimizerConfig(width, 8 * (width // 8))


def _remove_spans(
    texts: pa.Array, repeated_ranges: pa.Table, align_to_chars: bool
) -> tuple[pa.Array, pa.Array]:
    """Return the maximal removed spans and the remaining bytes for each text in a block."""
    data, offsets = get_bytes_and_offsets(texts)
    repeated_ranges = repeated_ranges.sort_by("start")
    starts = repeated_ranges["start"].to_numpy()
    ends = np.maximum.accumulate(starts + repeated_ranges["length"].to_numpy())
    rows = np.searchsorted(offsets, starts, "right") - 1
    if align_to_chars:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = to_struct_list_array(
        span_offsets, start=starts - offsets[rows], length=ends - starts
    )
    return spans, to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    merge_bytes: int = MERGE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, the maximal byte ``spans`` to remove, and the remaining bytes as ``kept``.

    A byte of a UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also occurs anywhere in the
    original text of a document with a smaller id. Repeats within a document, or between rows with the same id, are
    therefore kept. Rows with a null id never match other rows, and a null text is treated as empty. Other columns are
    ignored, and empty input produces empty output.
    """

    def compute_spans(
        _: int, batch: pa.RecordBatch, repeated_ranges: pa.Table
    ) -> pa.Table:
        return pa.table(
            [batch["doc_id"], *_remove_spans(batch["text"], repeated_ranges, False)],
            ["doc_id", "spans", "kept"],
        )

    blocks = Blocks.of(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")),
        block_bytes,
    )
    schema = "doc_id long, spans array<struct<start: long, length: long>>, kept binary"
    return blocks.join(
        _find_repeated_ranges(blocks, min_bytes, merge_bytes), compute_spans, schema
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    merge_bytes: int = MERGE_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from each text, preserving all columns of ``docs``.

    A character partially covered by a span is removed entirely. Rows that lose all their words are dropped. Rows with
    no repeated spans are unchanged, including those with null text.
    """

    def deduplicate_batch(batch: pa.RecordBatch, repeated_ranges: pa.Table) -> pa.Table:
        spans, remaining_texts = _remove_spans(batch["text"], repeated_ranges, True)
        is_unchanged = pc.equal(spans.value_lengths(), 0)
        texts = pc.if_else(is_unchanged, batch["text"], remaining_texts)
        batch = pa.table([batch["doc_id"], texts, batch["rest"]], schema=batch.schema)
        return batch.filter(
            pc.or_(
                is_unchanged, pc.match_substring_regex(remaining_texts, WORD_PATTERN)
            )
        )

    blocks = Blocks.of(
        pack_passthrough_columns(docs, F.col("text").cast("binary")), block_bytes
    )
    deduplicated_df = blocks.revised(
        _find_repeated_ranges(blocks, min_bytes, merge_bytes), deduplicate_batch
    )
    return unpack_passthrough_columns(
        deduplicated_df.withColumn("text", F.col("text").cast("string")), docs
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte windows shared with an earlier document, and hash the remaining text."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )
    return find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
