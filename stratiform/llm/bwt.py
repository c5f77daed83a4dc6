"""Build Burrows-Wheeler transforms of small shards and merge them by interleave refinement (Holt and McMillan, 2014).

A text is a concatenation of 0-terminated strings whose symbols start at 1. Comparison sorting is only applied to the
suffixes within a single shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stratiform.llm.arrays import lengths_to_offsets, run_start_mask

# Positions and ranks within a shard must fit in 16 bits, and a small shard can be sorted within the CPU cache.
SHARD_SYMBOLS = 1 << 14


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix tripling. Each pass re-sorts only the suffixes that are still tied."""
    size = len(text)
    ranks = np.append(text.astype(np.uint64) + 1, np.uint64(0))
    suffixes, tied, slots, prefix_length = (
        np.empty(size, np.int64),
        np.arange(size),
        np.arange(size),
        1,
    )
    while len(tied):
        second_ranks, third_ranks = (
            ranks.take(tied + step * prefix_length, mode="clip") for step in (1, 2)
        )
        sort_keys = np.sort(
            ranks[tied] << 48
            | second_ranks << 32
            | third_ranks << 16
            | tied.view(np.uint64)
        )
        suffixes[slots] = tied = (sort_keys & 0xFFFF).view(np.int64)
        is_run_start = run_start_mask(sort_keys >> 16)
        ranks[tied] = np.maximum.accumulate(slots * is_run_start) + 1
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied, slots, prefix_length = (
            tied[still_tied],
            slots[still_tied],
            3 * prefix_length,
        )
    return suffixes


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT of a shard: the start position and preceding symbol of each suffix, in sorted order."""

    starts: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> BurrowsWheelerTransform:
        """Build the transform of a text of at most ``SHARD_SYMBOLS`` symbols."""
        starts = suffix_array(text)
        return cls(starts, text[starts - 1])

    def extensions(self) -> np.ndarray:
        """Return the LF mapping: for each row, the row of the suffix that is one symbol longer."""
        lf_mapping = np.empty(len(self.symbols), np.int64)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = np.arange(len(lf_mapping))
        return lf_mapping


def build_shard_transforms(
    text: np.ndarray, shard_symbols: int = SHARD_SYMBOLS
) -> list[BurrowsWheelerTransform]:
    """Split a text into shards at string boundaries and return the transform of each shard."""
    string_ends = np.flatnonzero(text == 0) + 1
    start = 0
    shards = []
    if np.diff(string_ends, prepend=0).max() > shard_symbols:
        raise ValueError(
            f"a string does not fit into a shard of {shard_symbols} symbols"
        )
    while start < len(text):
        end = string_ends[
            np.searchsorted(string_ends, start + shard_symbols, "right") - 1
        ]
        shards.append(BurrowsWheelerTransform.of(text[start:end]))
        start = end
    return shards


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards into a suffix array sorted on the first ``depth`` symbols, and return it with its LCP array.

    A suffix's LCP (longest common prefix) is the number of leading symbols it shares with the previous suffix, capped
    at ``depth``. String terminators never match, even each other.

    The interleave lists the rows of all shards, preserving the order within each shard. If it is sorted on the first h
    symbols, a stable bucket sort by preceding symbol sorts it on h + 1. Adjacent rows then share h + 1 symbols if they
    went to the same bucket from the same interval of equal h-symbol prefixes. Only intervals split in one pass can
    split others in the next, so the passes shrink quickly regardless of repeat length.
    """
    shard_offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf_mapping = np.concatenate(
        [shard.extensions() + offset for shard, offset in zip(shards, shard_offsets)]
    )

    order = np.argsort(symbols, kind="stable")
    interleave = lf_mapping[order]
    first_symbols = symbols[order]
    indices = np.arange(len(symbols), dtype=np.int32)
    is_start = run_start_mask(first_symbols) | (first_symbols == 0)
    lcp = np.where(is_start, 0, depth).astype(np.min_scalar_type(depth))
    # Track the rows of the split intervals in interleave order, along with the start of each row's interval.
    rows = interleave.copy()
    interval_starts = np.maximum.accumulate(indices * is_start)
    start_by_row = np.empty_like(interval_starts)
    for prefix_length in range(1, depth):
        start_by_row[rows] = interval_starts
        prev_symbols = symbols.take(rows)
        order = np.argsort(prev_symbols, kind="stable")[
            len(rows) - np.count_nonzero(prev_symbols) :
        ]
        rows = lf_mapping.take(rows).take(order)
        old_starts = start_by_row.take(rows)
        was_start = run_start_mask(old_starts)
        is_start = run_start_mask(old_starts, interval_starts.take(order))
        if not (is_split := is_start & ~was_start).any():
            break
        run_starts = np.flatnonzero(was_start)
        sizes = np.diff(run_starts, append=len(rows))
        slots = (
            np.repeat(old_starts[run_starts] - indices[run_starts], sizes)
            + indices[: len(rows)]
        )
        changed = np.flatnonzero(
            np.repeat(np.logical_or.reduceat(is_split, run_starts), sizes)
        )
        lcp[slots[is_split]] = prefix_length
        rows = rows.take(changed)
        slots = slots.take(changed)
        interleave[slots] = rows
        interval_starts = np.maximum.accumulate(slots * is_start.take(changed))
    return (
        np.concatenate(
            [shard.starts + offset for shard, offset in zip(shards, shard_offsets)]
        )[interleave],
        lcp,
    )
