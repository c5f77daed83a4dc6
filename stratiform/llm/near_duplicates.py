"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingle vectors.

1. Count each shingle's document frequency over the whole corpus. This gives the weights and prunes documents that
   overlap too little with the rest of the corpus to have a near duplicate.
2. Collapse documents with identical shingles into one node, so any number of exact duplicates is compared only once.
3. Compute a weighted MinHash signature for each remaining node and hash each band to an LSH bucket.
4. Merge buckets with the same minimum node (the leader) into a candidate group. Groups are split into tiles of bounded
   size, and each tile is verified with exact similarities, returning only a spanning forest of its similar pairs.
5. Take the connected components of these forests as the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    splitmix64,
    lengths_to_offsets,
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
    sum_by_key,
)
from stratiform.llm.runtime import checkpoint_and_clean_shuffle
from stratiform.llm.weighted_sets import compute_weighted_minhash, weighted_jaccard
from stratiform.llm.words import TokenizedTexts, select_id_and_text
from stratiform.operators.components import connected_components, label_components
from stratiform.operators.joins import join_skewed_aggregate
from stratiform.operators.ranking import top_n_per_group
from stratiform.sources.storage import materialize
from stratiform.sources.tables import read_table

# Prevents floating-point error from dropping a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH search parameters for near-duplicate detection.

    With the default bands, the LSH false negative rate is 1 in 20,000 at the threshold and 1 in 5 billion at a
    similarity of 0.9. A tile has one or two slices, each of about ``slice_nodes`` nodes or ``slice_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_samples: int = 5
    slice_nodes: int = 512
    slice_shingles: int = 1 << 18


def _hash_shingles(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's fingerprint and row index. A text shorter than ``size`` words is a single shingle."""
    words = TokenizedTexts.of(pc.utf8_lower(rows["text"].fill_null("")))
    is_complete = words.positions >= np.minimum(words.counts, size)[words.rows] - 1
    return words.ngrams(size)[is_complete], words.rows[is_complete]


def _document_frequencies(
    size: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    counts = FingerprintCounts(*_hash_shingles(rows, size))
    return counts.keys, counts.documents


def idf(doc_frequency: np.ndarray, n_documents: int) -> np.ndarray:
    """Compute inverse document frequency, scaled from 1 (shingle in every document) to 2 (in a single document).

    With standard zero-based IDF, the shingles shared by a large cluster of near duplicates would get so little weight
    that the cluster would go undetected.
    """
    return 2 - np.log(doc_frequency) / np.log(max(n_documents, 2))


def _compute_shingle_weights(
    similarity: SimilarityConfig,
    n_documents: int,
    block: int,
    docs: pa.RecordBatch,
    frequencies: pa.Table,
) -> pa.Table:
    """Return each row's node ID and total weight, plus its shared shingles if they could reach the threshold."""
    keys, rows = _hash_shingles(docs, similarity.shingle_words)
    row_offsets = lengths_to_offsets(np.bincount(rows, minlength=docs.num_rows))
    hash_halves = [
        np.diff(lengths_to_offsets(splitmix64(keys, seed).view(np.int64))[row_offsets])
        for seed in (0, 1)
    ]

    counts = FingerprintCounts(keys, rows)
    first_indices = np.flatnonzero(counts.is_first_in_row)
    doc_frequency = np.maximum(counts.spread(frequencies)[first_indices], 1)
    weights = (
        counts.in_own_row[first_indices] * idf(doc_frequency, n_documents)
    ).astype(np.float32)
    keys, rows, is_shared = keys[first_indices], rows[first_indices], doc_frequency > 1
    total_weight = np.bincount(rows, weights, docs.num_rows).astype(float)
    can_match = (
        np.bincount(rows, weights * is_shared, docs.num_rows)
        >= (similarity.threshold - _ROUNDING_TOLERANCE) * total_weight
    )
    output_indices = np.flatnonzero(is_shared & can_match[rows])
    offsets = lengths_to_offsets(
        np.bincount(rows[output_indices], minlength=docs.num_rows)
    )
    columns = {
        "block": np.full(docs.num_rows, block),
        "row": np.arange(docs.num_rows),
        "doc_id": docs["doc_id"],
        "node": to_binary_array(
            np.stack(hash_halves, axis=1).ravel(), 2 * np.arange(docs.num_rows + 1)
        ),
        "mass": total_weight,
        "keys": to_binary_array(keys[output_indices], offsets),
        "weights": to_binary_array(weights[output_indices], offsets),
    }
    return pa.table(columns)


def _build_document_vectors(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    shingles = explode_keys(
        blocks,
        partial(_document_frequencies, similarity.shingle_words),
        estimate_num_partitions(blocks),
    )
    frequencies = checkpoint_and_clean_shuffle(
        lookup_values(shingles, sum_by_key(shingles, least=2))
    )
    schema = "block long, row long, doc_id long, node binary, mass double, keys binary, weights binary"
    return checkpoint_and_clean_shuffle(
        blocks.join(
            frequencies,
            partial(_compute_shingle_weights, similarity, blocks.n_rows),
            schema,
        )
    )


def _unpack_vectors(
    vectors: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (keys, offsets), (weights, _) = get_bytes_and_offsets(
        vectors["keys"]
    ), get_bytes_and_offsets(vectors["weights"])
    return keys.view(np.uint64), weights.view(np.float32), offsets // 8


def _assign_lsh_buckets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands = similarity.bands
    n_samples = similarity.bands * similarity.band_samples
    for vectors in batches:
        keys, weights, offsets = _unpack_vectors(vectors)
        spans = [slice(start, end) for start, end in pairwise(offsets)]
        signatures = [
            compute_weighted_minhash(keys[span], weights[span], n_samples)
            for span in spans
        ]
        buckets = np.tile(np.arange(bands, dtype=np.uint64), vectors.num_rows)
        for sample in (
            np.array(signatures, np.uint64).reshape(-1, similarity.band_samples).T
        ):
            buckets = splitmix64(buckets) + sample
        rows = np.repeat(np.arange(vectors.num_rows), bands)
        load = np.maximum(
            np.diff(offsets) / similarity.slice_shingles, 1 / similarity.slice_nodes
        ).clip(max=1)
        names = ["bucket", "node", "load"]
        yield pa.record_batch(
            [buckets.view(np.int64), vectors["node"].take(rows), load[rows]], names
        )


def _build_candidate_groups(
    vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``leader`` (a bucket's minimum node) with every ``node`` in its buckets.

    ``load`` is the fraction of a slice's capacity that the node uses.
    """
    buckets = vectors.mapInArrow(
        partial(_assign_lsh_buckets, similarity),
        "bucket long, node binary, load double",
    )
    buckets = materialize(buckets, "buckets")
    leaders = buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    members = join_skewed_aggregate(
        buckets, leaders.filter(F.col("size") > 1), ["bucket"]
    ).select("leader", "node", "load")
    return materialize(members.distinct(), "neighbourhoods")


def _find_similarity_edges(
    members: DataFrame, tile_ids: Column, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Replicate each member to its ``tile_ids`` and return a spanning forest of the similar pairs in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        is_similar = (
            weighted_jaccard(*_unpack_vectors(tile), tile["mass"].to_numpy())
            >= threshold - _ROUNDING_TOLERANCE
        )
        roots = label_components(tile.num_rows, *np.nonzero(np.triu(is_similar, 1)))
        non_roots = np.flatnonzero(roots != np.arange(tile.num_rows))
        return pa.table(
            {
                "source": tile["node"].take(non_roots),
                "target": tile["node"].take(roots[non_roots]),
            }
        )

    tiled = members.join(vectors, "node").select(
        "leader", F.explode(tile_ids).alias("tile"), *vectors.columns
    )
    return tiled.groupBy("leader", "tile").applyInArrow(
        verify_tile, "source binary, target binary"
    )


def _num_slices(load: Column | str) -> Column:
    return F.coalesce(F.ceil(F.sum(load)), F.lit(0))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of candidate groups that span multiple components, each assigned to a ``slice``.

    Nodes outside the group's largest component go to the first ``outer`` slices, and nodes inside it go to the rest.
    """
    labeled = materialize(_with_component(members, components), "members")
    component_sizes = labeled.groupBy(
        "leader", F.col("component").alias("largest")
    ).count()
    labeled = join_skewed_aggregate(
        labeled,
        top_n_per_group(
            component_sizes, ["leader"], [F.desc("count"), "largest"], 1, "place"
        ),
        ["leader"],
    )
    is_in_largest = F.col("component") == F.col("largest")
    slice_counts = labeled.groupBy("leader").agg(
        _num_slices(F.when(~is_in_largest, F.col("load"))).alias("outer"),
        _num_slices(F.when(is_in_largest, F.col("load"))).alias("inner"),
    )
    slice_counts = materialize(slice_counts.filter(F.col("outer") > 0), "slices")
    salt = F.xxhash64("node")
    slice_id = F.when(is_in_largest, F.col("outer") + F.pmod(salt, "inner")).otherwise(
        F.pmod(salt, "outer")
    )
    return labeled.join(slice_counts, "leader").select(
        "leader", "node", "outer", "inner", slice_id.alias("slice")
    )


def _find_similarity_components(
    vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components of similar pairs that share a bucket, skipping nodes known to be connected.

    The first pass verifies each slice of a candidate group together with the leader, which connects a large cluster of
    close duplicates in linear time. The second pass compares only the nodes still outside the group's largest component
    against its other slices.
    """
    members = _build_candidate_groups(vectors, similarity)
    slice_counts = materialize(
        members.groupBy("leader").agg(_num_slices("load").alias("slices")), "slices"
    )
    members = members.join(slice_counts, "leader")
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    assigned_slice = F.array(F.pmod(F.xxhash64("node"), "slices"))
    tile_ids = F.when(F.col("node") == F.col("leader"), all_slices).otherwise(
        assigned_slice
    )
    components = materialize(
        connected_components(
            _find_similarity_edges(members, tile_ids, vectors, similarity.threshold)
        ),
        "classes",
    )

    unresolved = _find_unresolved_members(
        members.filter(F.col("slices") > 1), components
    )
    if unresolved.isEmpty():
        return components
    slice_id = F.col("slice")
    n_slices = F.col("outer") + F.col("inner")
    paired_slices = F.sequence(
        F.lit(0),
        F.when(slice_id < F.col("outer"), n_slices).otherwise(F.col("outer")) - 1,
    )
    tile_ids = F.transform(
        paired_slices,
        lambda other_id: F.least(slice_id, other_id) * n_slices
        + F.greatest(slice_id, other_id),
    )
    return connected_components(
        _find_similarity_edges(
            unresolved, tile_ids, vectors, similarity.threshold
        ).union(components)
    )


def _assign_clusters(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    doc_vectors = _build_document_vectors(blocks, similarity)
    candidate_vectors = doc_vectors.filter(F.length("keys") > 0).select(
        "node", "mass", "keys", "weights"
    )
    components = _find_similarity_components(
        checkpoint_and_clean_shuffle(candidate_vectors.dropDuplicates(["node"])),
        similarity,
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "node", "block", "row"
    )
    labeled = materialize(
        _with_component(doc_vectors, components).select(
            "component", sort_key.alias("rank")
        ),
        "rows",
    )
    labeled = join_skewed_aggregate(
        labeled,
        labeled.groupBy("component").agg(F.min("rank").alias("first")),
        ["component"],
    )
    is_representative = F.col("rank") == F.col("first")
    return labeled.select(
        "rank.*",
        F.col("first.doc_id").alias("class_id"),
        is_representative.alias("kept"),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum ID in its cluster) and ``kept`` flag.

    Shingles are lowercased word n-grams over the full text, weighted by their count times their ``idf``. Exactly one
    row per cluster is kept: one with the minimum ID, with nulls last. Repeated rows count as duplicates. Texts with no
    words, including nulls, form a single cluster. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_clusters(
        Blocks.of(select_id_and_text(docs), block_bytes), similarity
    ).select("doc_id", "class_id", "kept")


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, preserving all columns."""

    def drop_duplicate_rows(rows: pa.RecordBatch, duplicates: pa.Table) -> pa.Table:
        return pa.table(
            rows.take(np.delete(np.arange(rows.num_rows), duplicates["row"].to_numpy()))
        )

    blocks = Blocks.of(
        pack_passthrough_columns(docs, F.make_valid_utf8("text")), block_bytes
    )
    duplicates = (
        _assign_clusters(blocks, similarity)
        .filter(~F.col("kept"))
        .select("block", "row")
    )
    return unpack_passthrough_columns(
        blocks.revised(duplicates, drop_duplicate_rows), docs
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
