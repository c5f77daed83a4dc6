"""Weighted MinHash signatures and exact weighted Jaccard similarity for sets of hashed keys."""

from __future__ import annotations

from functools import cache

import numpy as np

from stratiform.llm.arrays import (
    splitmix64,
    ranges,
    offsets_to_row_indices,
    run_start_mask,
)

# Process elements and columns in chunks small enough to fit in the CPU cache.
_ELEMENTS_PER_CHUNK = 512
_COLUMNS_PER_CHUNK = 2048


@cache
def _generate_multipliers(draw: int, n_samples: int) -> np.ndarray:
    return (
        splitmix64(np.arange(n_samples, dtype=np.uint64), draw).astype(np.uint32)[
            :, None
        ]
        | 1
    )


def _hash_to_uniform(keys: np.ndarray, draw: int, n_samples: int) -> np.ndarray:
    """Hash each (sample, key) pair to a deterministic value in the open interval (0, 1), seeded by ``draw``."""
    bits = (
        _generate_multipliers(draw, n_samples)
        * splitmix64(keys, draw).astype(np.uint32)
    ) >> 8 | 1
    return bits.view(np.int32).astype(np.float32) * np.float32(2.0**-24)


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a MinHash signature whose per-sample collision probability is the weighted Jaccard similarity.

    Implements improved consistent weighted sampling (Ioffe, 2010). Variable names follow the paper.
    """
    signature = np.zeros(n_samples, np.uint64)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    for start in range(0, len(keys), _ELEMENTS_PER_CHUNK):
        chunk = slice(start, start + _ELEMENTS_PER_CHUNK)
        beta, *uniforms = (
            _hash_to_uniform(keys[chunk], draw, n_samples) for draw in range(5)
        )
        r = -np.log(uniforms[0] * uniforms[1])
        c = -np.log(uniforms[2] * uniforms[3])
        t = np.floor(np.log(weights[chunk]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_index = np.arange(n_samples), log_a.argmin(axis=1)
        hashes = splitmix64(keys[chunk][min_index[1]]) + t[min_index].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(log_a[min_index] < min_log_a, hashes, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_index])
    return signature


def weighted_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    total_weights: np.ndarray,
) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix for a small number of sets.

    ``total_weights`` holds the total weight of each set, including keys it shares with no other set.

    The distinct weights of each key are encoded as cumulative levels, and a set contains every level up to its own
    weight. The minimum of two weights is then the sum of the increments of their shared levels, so all intersections
    reduce to one matrix multiplication.
    """
    order = np.lexsort((weights, keys))
    keys = keys[order]
    weights = weights[order].astype(float)
    set_ids = offsets_to_row_indices(offsets)[order]
    is_key_start = run_start_mask(keys)
    is_level_start = run_start_mask(keys, weights)
    increments = (weights - np.where(is_key_start, 0, np.roll(weights, 1)))[
        is_level_start
    ]
    last_levels = is_level_start.cumsum() - 1
    first_levels = np.maximum.accumulate(last_levels * is_key_start)
    levels = ranges(first_levels, last_levels - first_levels + 1)
    set_ids = np.repeat(set_ids, last_levels - first_levels + 1)

    is_shared = np.bincount(levels) > 1
    order = np.flatnonzero(is_shared[levels])
    order = order[np.argsort(levels[order], kind="stable")]
    columns = (is_shared.cumsum() - 1)[levels[order]]
    set_ids = set_ids[order]
    increments = increments[is_shared]
    intersections = np.zeros((len(total_weights), len(total_weights)))
    for start in range(0, len(increments), _COLUMNS_PER_CHUNK):
        chunk_increments = increments[start : start + _COLUMNS_PER_CHUNK]
        entries = slice(
            *np.searchsorted(columns, [start, start + len(chunk_increments)])
        )
        membership = np.zeros((len(total_weights), len(chunk_increments)))
        membership[set_ids[entries], columns[entries] - start] = 1
        intersections += (membership * chunk_increments) @ membership.T
    np.fill_diagonal(intersections, total_weights)
    return intersections / (total_weights[:, None] + total_weights - intersections)
