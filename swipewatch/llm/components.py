"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import map_partitions
from swipewatch.session import materialize_as_table

EDGE_SCHEMA = "node long, root long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each index pair (union-find), updating ``roots`` in place to each set's minimum index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Each task contracts its edges into star graphs, then each edge is rewired
    to its endpoints' minimum neighbours, repeating until only stars remain. Data is partitioned by edge and neighbours
    are aggregated before the shuffle, so no single task has to hold a large component.
    """
    edges_df = materialize_as_table(edges_df.distinct(), "links")
    while True:
        num_partitions = math.ceil(edges_df.count() / links_per_task) or 1
        edges_df = materialize_as_table(
            map_partitions(
                edges_df.repartition(num_partitions), _contract_edges, EDGE_SCHEMA
            ).distinct(),
            "links",
        )
        if num_partitions == 1:
            return edges_df
        parents_df = materialize_as_table(
            edges_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        grandparents_df = parents_df.toDF("root", "grandparent")
        endpoints_df = edges_df.join(parents_df, "node").join(
            grandparents_df, "root", "left"
        )
        endpoints_df = materialize_as_table(
            endpoints_df.selectExpr(
                "node", "root", "parent", "coalesce(grandparent, root) AS other"
            ),
            "ends",
        )
        if endpoints_df.filter("root != parent OR root != other").isEmpty():
            return edges_df
        # Shortcut each node's edge to its parent (minimum neighbour) by one hop, and move its other edges to that parent.
        rewired_df = endpoints_df.selectExpr(
            "if(root = parent, node, parent) AS one", "other"
        ).filter("one != other")
        edges_df = materialize_as_table(
            rewired_df.selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS root"
            ).distinct(),
            "links",
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *indices.reshape(2, -1))
        has_parent = roots != np.arange(len(nodes))
        yield {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
