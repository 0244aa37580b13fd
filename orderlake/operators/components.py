"""Connected components for graphs whose edges do not fit on one machine.

Passes of small-star and large-star (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) alternate with a union-find inside each task, which saves most of the passes. Adjacency lists
are never collected: minima are aggregated before the shuffle, and skewed joins can be split.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import shuffle_join
from orderlake.session import checkpoint_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGE_SCHEMA = "node long, parent long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. Invariant: ``roots`` maps each element to its set minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root."""
    is_leaf = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _contract_locally(edges: DataFrame, links_at_once: int) -> DataFrame:
    """Contract the subgraphs within each partition into stars, preserving connectivity."""

    def contract(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        return build_star_edges(nodes, roots)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_at_once:
                yield contract(buffer)
                buffer = []
        if buffer:
            yield contract(buffer)

    return (
        edges.hint("rebalance", "node")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    return shuffle_join(edges, _min_parents(edges), "node", "inner").selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return shuffle_join(edges, grandparents, "parent").selectExpr(
        "node", "nvl(least, parent) AS parent"
    )


def connected_components(edges: DataFrame, links_at_once: int = 1_000_000) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    ``edges`` has the same two columns and is undirected. Duplicate edges, self-loops and edges with
    a null endpoint are ignored. Each task buffers about ``links_at_once`` edges in memory.
    """
    oriented = edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = checkpoint_to_parquet(_contract_locally(oriented, links_at_once))
    while not _is_star_forest(edges):
        rewired = _large_star(checkpoint_to_parquet(_small_star(edges)))
        edges = checkpoint_to_parquet(_contract_locally(rewired, links_at_once))
    return edges
