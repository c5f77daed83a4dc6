"""Exact maximum inner product search (MIPS), using branch and bound over blocks of dimensions.

Queries and candidates are partitioned into blocks, and each task processes one pair of blocks. It stores candidates in
dimension-major order and accumulates scores a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions
contribute at most the product of the two residual norms, so candidates that can no longer reach the top ``k`` are
pruned before those dimensions are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.runtime import ship_package_to_executors
from stratiform.operators.ranking import top_n_per_group
from stratiform.sources.tables import read_table

# Target number of vector components per block.
BLOCK_VALUES = 1 << 20

# Scores are accumulated over the dimensions in this many steps.
_NUM_PRUNING_STEPS = 8

# Gathering candidates costs more than scoring them contiguously, so compact only when less than this fraction is active.
_COMPACTION_THRESHOLD = 0.25

# No score or bound can overflow int64 while the product of the two norms is below this limit.
_MAX_PRODUCT = 2.0**62
_INT64_INFO = np.iinfo(np.int64)

# Norms are rounded up by a margin larger than any floating-point error.
_ROUNDING_MARGIN = 1 + 1e-9


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null, non-finite or overflows int64."""
    fits_int64 = F.forall(
        vector, lambda value: F.abs(value.cast("double") * scale) < 2.0**63
    )
    return F.when(
        fits_int64,
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _VectorBlock:
    """Vectors as ``values[step, dimension, vector]``, their norms, and upper bounds on each step's residual norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(
        cls, ids: pa.ChunkedArray, matrix: np.ndarray, dim_order: np.ndarray
    ) -> _VectorBlock:
        values = np.ascontiguousarray(matrix.T[dim_order]).reshape(
            _NUM_PRUNING_STEPS, -1, len(matrix)
        )
        suffix_norms = np.sqrt(
            np.square(values, dtype=float).sum(axis=1)[::-1].cumsum(axis=0)[::-1]
        )
        residual_norms = np.ceil(
            np.vstack([suffix_norms[1:], np.zeros(len(matrix))]) * _ROUNDING_MARGIN
        )
        return cls(
            ids.to_numpy(),
            values,
            suffix_norms[0],
            residual_norms.clip(max=_MAX_PRODUCT).astype(np.int64),
        )


def _compute_exact_scores(
    candidates: _VectorBlock, indices: np.ndarray, query_vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score the selected candidates with arbitrary precision, and return the indices and scores that fit in int64."""
    scores = query_vector.ravel().astype(object) @ candidates.values.reshape(
        query_vector.size, -1
    )[:, indices].astype(object)
    fits_int64 = (scores >= _INT64_INFO.min) & (scores <= _INT64_INFO.max)
    return indices[fits_int64], scores[fits_int64].astype(np.int64)


def _prune_candidates(
    candidates: _VectorBlock,
    is_active: np.ndarray,
    queries: _VectorBlock,
    query_index: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune active candidates that cannot reach a query's top ``k``, and return the remaining indices and scores."""
    query_vector = queries.values[:, :, query_index]
    indices = np.arange(len(is_active))
    scores = np.zeros(len(is_active), np.int64)
    threshold = _INT64_INFO.min
    for step, (values, residual_norms) in enumerate(
        zip(candidates.values, candidates.remaining)
    ):
        if len(indices) < len(residual_norms):
            values = values.take(indices, axis=1)
            residual_norms = residual_norms.take(indices)
        scores += np.einsum("d,dc->c", query_vector[step], values)
        if np.count_nonzero(is_active) > k:
            # The minimum full score of any k candidates is a lower bound on the top k scores.
            current_top_k = np.argpartition(
                np.where(is_active, scores, _INT64_INFO.min), -k
            )[-k:]
            residual_scores = np.einsum(
                "sd,sdc->c",
                query_vector[step + 1 :],
                candidates.values[step + 1 :, :, indices[current_top_k]],
            )
            threshold = max(threshold, (scores[current_top_k] + residual_scores).min())
            is_active = is_active & (
                scores + queries.remaining[step, query_index] * residual_norms
                >= threshold
            )
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * len(indices):
            active = np.flatnonzero(is_active)
            indices = indices[active]
            scores = scores[active]
            is_active = is_active[active]
    return indices[is_active], scores[is_active]


def _find_top_k(
    candidates: _VectorBlock, queries: _VectorBlock, query_index: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k`` candidates for one query."""
    query_vector = queries.values[:, :, query_index]
    is_not_self = candidates.ids != queries.ids[query_index]
    can_overflow = candidates.norms * queries.norms[query_index] >= _MAX_PRODUCT
    indices, scores = _prune_candidates(
        candidates, is_not_self & ~can_overflow, queries, query_index, k
    )
    if can_overflow.any():
        large_indices, large_scores = _compute_exact_scores(
            candidates, np.flatnonzero(is_not_self & can_overflow), query_vector
        )
        indices = np.append(indices, large_indices)
        scores = np.append(scores, large_scores)
    # Sort descending by bitwise complement, because negation overflows on the minimum int64 value.
    top_k = np.lexsort((candidates.ids[indices], ~scores))[:k]
    return candidates.ids[indices[top_k]], scores[top_k]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, n_dims: int, k: int
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        query_block = _to_matrix(queries["vector"], n_dims)
        candidate_block = _to_matrix(candidates["vector"], n_dims)
        dims_by_magnitude = np.argsort(
            -np.abs(query_block).mean(axis=0) * np.abs(candidate_block).mean(axis=0)
        )
        query_block = _VectorBlock.of(queries["vec_id"], query_block, dims_by_magnitude)
        candidate_block = _VectorBlock.of(
            candidates["vec_id"], candidate_block, dims_by_magnitude
        )
        for query_index, query_id in enumerate(query_block.ids):
            ids, scores = _find_top_k(candidate_block, query_block, query_index, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull))


def _replicate_to_tiles(
    vectors_df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash-partition vectors into blocks, and replicate each vector once per block of the other side."""
    blocked_df = vectors_df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int")
    )
    return blocked_df.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates with the query's own
    id are excluded, and ties are broken by the smaller id. Short vectors are zero-padded. Rows with a null id, vector
    or component are skipped. Otherwise, a pair is dropped only if its exact score overflows int64. Duplicate
    candidates receive consecutive ranks. Identical queries are deduplicated, and different queries with the same id
    share one ranking. If either input is empty, the result is empty.
    """
    (n_queries, query_dims), (n_candidates, candidate_dims) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    n_dims = _NUM_PRUNING_STEPS * ceil(
        max(query_dims or 1, candidate_dims or 1) / _NUM_PRUNING_STEPS
    )
    n_query_blocks, n_candidate_blocks = (
        max(1, ceil(count * n_dims / block_values))
        for count in (n_queries, n_candidates)
    )
    query_tiles_df = _replicate_to_tiles(
        _filter_valid_vectors(queries).distinct(),
        "asked",
        n_query_blocks,
        "stored",
        n_candidate_blocks,
    )
    candidate_tiles_df = _replicate_to_tiles(
        ship_package_to_executors(_filter_valid_vectors(candidates)),
        "stored",
        n_candidate_blocks,
        "asked",
        n_query_blocks,
    )
    tiles = query_tiles_df.groupBy("asked", "stored").cogroup(
        candidate_tiles_df.groupBy("asked", "stored")
    )
    scores_df = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, n_dims, k),
        "query_id long, vec_id long, score long",
    )
    ranked_df = top_n_per_group(
        scores_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantized with a scale of 256."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )
