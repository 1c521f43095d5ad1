"""Distributed connected components."""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, when

from tonewright.llm.batches import Arrays, map_batches
from tonewright.sources.scratch import checkpoint_table, stored

EDGE_SCHEMA = "node long, root long"


class LocalComponents:
    """Task-local union-find that reduces the edges among a set of nodes to at most one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._numbers[left]
        right = self._numbers[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> Arrays:
        """Return an edge from each non-root node to the smallest node in its component."""
        is_non_root = self._roots != np.arange(len(self._roots))
        return self._nodes[is_non_root], self._nodes[self._roots[is_non_root]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node itself has no output row. Each iteration halves the paths to it and never adds edges.
    Both sides of the join are materialised, which lets Spark split the skewed partition of a high-degree root.
    """
    with ExitStack() as stack:
        while True:
            nodes_df = stack.enter_context(
                stored(edges_df.groupBy("node").agg(collect_set("root").alias("roots")))
            )
            updated_df = stack.enter_context(stored(_propagate_min_roots(nodes_df)))
            if updated_df.filter("unsettled").isEmpty():
                return checkpoint_table(updated_df.select("node", "root"), "components")
            edges_df = map_batches(
                updated_df.select("node", "root"), EDGE_SCHEMA, _contract_edges
            )


def _propagate_min_roots(nodes_df: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum root, and move a node's extra edges to its own minimum root."""
    min_root = array_min("roots")
    edges_df = nodes_df.select(
        "node", min_root.alias("parent"), explode("roots").alias("root")
    )
    next_hop_df = nodes_df.select(col("node").alias("root"), min_root.alias("beyond"))
    is_extra_edge = col("root") != col("parent")
    return edges_df.join(next_hop_df, "root", "left").select(
        when(is_extra_edge, col("parent")).otherwise(col("node")).alias("node"),
        coalesce("beyond", "root").alias("root"),
        (is_extra_edge | col("beyond").isNotNull()).alias("unsettled"),
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for edges in batches:
        components = LocalComponents(np.concatenate([edges["node"], edges["root"]]))
        components.link(*np.arange(2 * len(edges)).reshape(2, -1))
        yield components.stars()
