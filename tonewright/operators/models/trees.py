"""The fitted random forest model: tree nodes, sparse vector scoring and feature importance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    flatten,
    lit,
)

from tonewright.frames import frame_from_rows
from tonewright.functions.vectors import constant_array, stored_indices

ROOT = 1
LOWER, UPPER = 0, 1

NODE_SCHEMA = (
    "tree int, node int, n_rows bigint, n_good bigint, idx int, threshold double"
)


class Node(NamedTuple):
    """A tree node with counts of the sampled training rows that reach it.

    Rows whose feature ``idx`` is at most ``threshold`` go to child ``2 * node``, the others to
    ``2 * node + 1``. Both ``idx`` and ``threshold`` are None for a leaf. Thresholds are positive.
    """

    tree: int
    node: int
    n_rows: int
    n_good: int
    idx: int | None = None
    threshold: float | None = None

    @property
    def key(self) -> tuple[int, int]:
        return self.tree, self.node

    @property
    def level(self) -> int:
        return self.node.bit_length() - 1

    @property
    def impurity(self) -> float:
        """Gini impurity times the number of rows."""
        return 2 * self.n_good * (self.n_rows - self.n_good) / self.n_rows

    def child(self, side: int) -> tuple[int, int]:
        """Return the key of the ``LOWER`` or ``UPPER`` child."""
        return self.tree, 2 * self.node + side


@dataclass(frozen=True)
class Forest:
    """A random forest stored as ``nodes`` keyed by ``(tree, node)``. Trees are numbered from 0."""

    nodes: dict[tuple[int, int], Node]

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add ``score``, the leaf probability of the good class averaged over all trees, and ``prediction``."""
        positions = index_features(node.idx for node in self.nodes.values())
        return (
            slice_features(vectors, positions)
            .withColumn("score", self._mean_leaf_share(positions))
            .withColumn("prediction", (col("score") > 0.5).cast("double"))
            .drop("tested")
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return the split features ranked by ``importance``, with their split and tree counts.

        Importance is the feature's fraction of a tree's total impurity decrease, averaged over the
        trees with at least one split, so it sums to 1.
        """
        splits = pd.DataFrame(
            [
                (node.tree, node.idx, self._fall(node))
                for node in self.nodes.values()
                if node.idx is not None
            ],
            columns=["tree", "idx", "fall"],
        )
        gains_by_tree = splits.groupby("tree")["fall"]
        ranked = (
            splits.assign(
                share=splits["fall"]
                / gains_by_tree.transform("sum")
                / gains_by_tree.ngroups
            )
            .groupby("idx", as_index=False)
            .agg(
                importance=("share", "sum"),
                n_splits=("tree", "size"),
                n_trees=("tree", "nunique"),
            )
            .sort_values(["importance", "idx"], ascending=[False, True])
        )
        return frame_from_rows(
            spark,
            "rank int, idx int, importance double, n_splits bigint, n_trees bigint",
            (
                (rank, *row)
                for rank, row in enumerate(ranked.itertuples(index=False), start=1)
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the forest as a DataFrame with one row per node."""
        return frame_from_rows(spark, NODE_SCHEMA, self.nodes.values())

    def _fall(self, node: Node) -> float:
        return node.impurity - sum(
            self.nodes[node.child(side)].impurity for side in (LOWER, UPPER)
        )

    def _mean_leaf_share(self, positions: dict[int, int]) -> Column:
        """Build the expression for the mean leaf probability of the ``tested`` vector.

        An empty text always takes the lower branch, and in most trees so does any other text. Each row
        therefore uses the empty text's score as a baseline and traverses only the trees whose leftmost
        path splits on one of its features. Probabilities are summed as fixed-point integers, so the
        result does not depend on tree order.
        """
        nodes = sorted(self.nodes.values())
        index_by_key = {node.key: node_index for node_index, node in enumerate(nodes)}
        n_trees = nodes[-1].tree + 1
        scale = 2**62 >> n_trees.bit_length()
        scaled_probs = [node.n_good * scale // node.n_rows for node in nodes]

        baselines = {}
        roots_by_feature = [[] for _ in positions]
        for node, prob in zip(nodes, scaled_probs):
            if node.node == ROOT << node.level and node.idx is None:
                baselines[node.tree] = prob
            elif node.node == ROOT << node.level:
                roots_by_feature[positions[node.idx]].append(
                    index_by_key[node.tree, ROOT]
                )

        position = constant_array([positions.get(node.idx) for node in nodes], "int")
        threshold = constant_array([node.threshold for node in nodes], "double")
        lower_child = constant_array(
            [index_by_key.get(node.child(LOWER)) for node in nodes], "int"
        )
        delta = constant_array(
            [prob - baselines[node.tree] for node, prob in zip(nodes, scaled_probs)],
            "bigint",
        )
        levels = array_repeat(lit(0), max(node.level for node in nodes))
        roots = array_distinct(
            _lookup_and_flatten(stored_indices("tested"), roots_by_feature)
        )

        def sum_leaf_probs(values: Column) -> Column:
            def descend(node_index: Column, _level: Column) -> Column:
                side = (values[position[node_index]] > threshold[node_index]).cast(
                    "int"
                )
                return coalesce(lower_child[node_index] + side, node_index)

            def add_tree_delta(acc: Column, root: Column) -> Column:
                return acc + delta[aggregate(levels, root, descend)]

            return aggregate(
                roots, lit(sum(baselines.values())).cast("bigint"), add_tree_delta
            )

        # Bind the dense array to a lambda argument so it is built once per row. Inlining rebuilds it at every step.
        return F.transform(array(vector_to_array(col("tested"))), sum_leaf_probs)[0] / (
            scale * n_trees
        )


def index_features(features: Iterable[int | None]) -> dict[int, int]:
    """Map each distinct feature to its sorted position. Feature 0 is always included so the result is never empty."""
    return {
        idx: position for position, idx in enumerate(sorted({0, *features} - {None}))
    }


def slice_features(vectors: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Add ``tested``: a vector of only the features in ``positions``, small enough to convert to dense."""
    return VectorSlicer(
        inputCol="features", outputCol="tested", indices=list(positions)
    ).transform(vectors)


def _lookup_and_flatten(keys: Column, lists: list[list[int]]) -> Column:
    """Concatenate ``lists[key]`` for each key in the array column ``keys``."""
    lengths = [len(elements) for elements in lists]
    flattened = constant_array(
        [element for elements in lists for element in elements], "int"
    )
    start = constant_array(np.cumsum([1, *lengths]).tolist(), "int")
    length = constant_array(lengths, "int")
    return flatten(
        F.transform(keys, lambda key: F.slice(flattened, start[key], length[key]))
    )
