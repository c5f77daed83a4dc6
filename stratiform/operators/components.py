"""Distributed connected components for arbitrarily large graphs."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.sources.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum Arrow batches a task buffers at once: two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def label_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component."""
    roots = np.arange(n_nodes)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of a partition's edges with one edge from each node to the smallest node in its local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        sources, targets = pa.Table.from_batches(chunk).columns
        nodes = pc.unique(pa.chunked_array(sources.chunks + targets.chunks)).sort()
        edge_indices = [
            pc.index_in(endpoints, value_set=nodes).to_numpy()
            for endpoints in (sources, targets)
        ]
        yield pa.record_batch(
            [nodes, nodes.take(label_components(len(nodes), *edge_indices))],
            ["source", "target"],
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(source, target)`` edges with its ``component``, identified by its smallest node.

    The graph is contracted iteratively. Edges are range-partitioned, which co-locates a node's edges but
    splits those of a high-degree node, and each task computes its local components. A node seen by several
    tasks links their components, and those links form the much smaller graph of the next iteration. The
    distance an edge spans doubles with each iteration, so long chains converge quickly. Each iteration is
    materialized to scratch storage, so losing an executor does not recompute earlier ones.
    """
    edges = materialize(edges.select("source", "target"), "edges")
    labels_by_iteration = []
    while True:
        symmetric_edges = edges.union(edges.select("target", "source"))
        # Sort so that a retried task sees the same batches and produces the same output.
        sorted_edges = symmetric_edges.repartitionByRange(
            "source", "target"
        ).sortWithinPartitions("source", "target")
        nodes = materialize(
            sorted_edges.mapInArrow(_contract_edges, sorted_edges.schema)
            .groupBy(F.col("source").alias("node"))
            .agg(
                F.min("target").alias("component"),
                F.collect_set("target").alias("groups"),
            ),
            "components",
        )
        labels_by_iteration.append(nodes.select("node", "component"))
        boundary_nodes = nodes.filter(F.size("groups") > 1)
        if boundary_nodes.isEmpty():
            break
        component_edges = boundary_nodes.select(
            F.explode("groups").alias("source"), F.col("component").alias("target")
        )
        edges = component_edges.filter(F.col("source") != F.col("target")).distinct()

    labels = labels_by_iteration.pop()
    for nodes in reversed(labels_by_iteration):
        merged = nodes.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels
