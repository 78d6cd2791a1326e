"""Compute connected components without collecting a whole component in one task.

Each task first merges its local edges in bounded batches, which does most of the work if related edges are
co-located. The remaining edges are merged by alternating large-star and small-star steps; see Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the path
length, and the number of edges never grows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from lotbook.operators.joins import join_salted
from lotbook.session import staged
from lotbook.workers import Batches, map_batches

MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(
    input_edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each non-isolated node with its component's minimum node id, given edges as two bigint columns."""
    input_edges = staged(input_edges.dropna())
    # Coalesce small files, because a task with more edges can do more of the merging locally.
    edges = staged(
        _merge_local_components(
            input_edges.coalesce(input_edges.count() // links_at_once + 1),
            links_at_once,
        )
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges), links_at_once))
    members = edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    )
    return members.distinct()


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src[i]`` with ``dst[i]`` and return the updated roots. A root is its component's minimum index."""
    root = root.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its component's minimum node, in ascending node order."""
    nodes, indices = np.unique(edges, return_inverse=True)
    roots = nodes[union_components(np.arange(len(nodes)), *indices.reshape(-1, 2).T)]
    return np.column_stack([nodes, roots])[nodes != roots]


def _merge_local_components(input_edges: DataFrame, links_at_once: int) -> DataFrame:
    def to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"high": edges[:, 0], "low": edges[:, 1]})

    def merge_batches(batches: Batches) -> Batches:
        buffer = [np.empty((0, 2), np.int64)]
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if sum(map(len, buffer)) >= links_at_once:
                # In sorted input, only the highest node can have more edges in later batches, so carry it over.
                edges = _build_star_edges(np.concatenate(buffer))
                yield to_record_batch(edges[:-1])
                buffer = [edges[-1:]]
        yield to_record_batch(_build_star_edges(np.concatenate(buffer)))

    return map_batches(input_edges, merge_batches, "high long, low long")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a lower one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return join_salted(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, links_at_once: int) -> DataFrame:
    """Connect each node and its lower neighbours (at most one per earlier merge) to the minimum among them."""
    return _merge_local_components(
        edges.repartition("high").sortWithinPartitions("high"), links_at_once
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where((col("is_high") == 1) & (col("edges") > 1)).count() == 0
