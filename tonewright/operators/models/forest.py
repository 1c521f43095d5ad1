"""Level-wise random forest training on sparse text vectors.

MLlib's forest stores every row densely, which at 20,000 features is 80 KB for a review with about
thirty terms, and it visits every candidate feature of every tree for each row. This implementation
reads only non-zero entries. The vectors are materialized once as column blocks, and each level of
all trees takes one query: every task reads the nodes' candidate features and builds per-bin class
histograms, the histograms are shuffled by node, and each node selects its best split. Counts below
a threshold are derived by subtracting the counts above it from the node's totals.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonewright.blocks import map_batches, lengths_to_offsets, materialize_blocks
from tonewright.frames import sum_by_keys
from tonewright.operators.features.counts import FeatureSpace
from tonewright.operators.models.bins import (
    compute_bin_edges_from_blocks,
    build_column_blocks,
)
from tonewright.operators.models.splits import (
    POISSON_HASH_THRESHOLDS,
    MAX_BOOTSTRAP_COUNT,
    SplitSearch,
    sample_sizes,
)
from tonewright.operators.models.trees import LOWER, ROOT, UPPER, Forest, Node
from tonewright.operators.sampling import SEED

TREES = 100
DEPTH = 4
BINS = 32

# Per-query limits on the (node, feature) pairs broadcast and, approximately, on the histogram bins that
# tasks hold in memory. A level that exceeds them is processed in several queries.
MAX_CANDIDATES = 2_000_000
MAX_BIN_EDGES = 8_000_000

_MAX_DEPTH = 30


def fit_forest(
    vectors: DataFrame,
    feature_space: FeatureSpace,
    trees: int = TREES,
    depth: int = DEPTH,
    bins: int = BINS,
    seed: int = SEED,
) -> Forest:
    """Fit trees on bootstrap samples using Gini impurity and sqrt(n_features) candidates per node.

    All sampling is determined by ``seed`` and each row's ``id``, so the result is independent of
    partitioning and task retries.
    """
    if trees < 1 or not 0 <= depth <= _MAX_DEPTH or bins < 2:
        raise ValueError(
            f"A forest needs a tree, two bins and a depth from 0 to {_MAX_DEPTH}"
        )
    feature_space.counts.require_trainable()
    with materialize_blocks(build_column_blocks(vectors)) as blocks:
        builder = _ForestBuilder(
            blocks,
            compute_bin_edges_from_blocks(blocks, feature_space.counts.width, bins),
            seed,
        )
        builder.plant(trees)
        for level in range(depth):
            builder.split_level(level)
    return Forest(builder.nodes)


def draw_bootstrap_samples(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Keep the rows whose ``id`` is drawn in their bootstrap ``sample``, with the count as ``copies``.

    The count is Poisson(1), derived from a uniform 64-bit hash, so samples never need to be stored.
    These are the same rows that :func:`fit_forest` trains the sample's tree on.
    """
    cases = " ".join(
        f"WHEN draw < {limit} THEN {copies}"
        for copies, limit in enumerate(POISSON_HASH_THRESHOLDS)
    )
    return (
        rows.selectExpr("*", f"xxhash64(id, sample, {seed}) AS draw")
        .filter(f"draw >= {POISSON_HASH_THRESHOLDS[0]}")
        .selectExpr(
            "* EXCEPT (draw)", f"CASE {cases} ELSE {MAX_BOOTSTRAP_COUNT} END AS copies"
        )
    )


def sample_features(node: Node, width: int, seed: int = SEED) -> np.ndarray:
    """Sample the candidate features for splitting ``node``."""
    return np.random.default_rng([seed, *node.key]).choice(
        width, _features_per_node(width), replace=False
    )


class _ForestBuilder:
    """Forest training state: the training blocks, each tree's bootstrap sample and the nodes built so far."""

    def __init__(self, blocks: DataFrame, bin_edges: pa.ListArray, seed: int) -> None:
        self._blocks = blocks
        self._cuts = bin_edges.flatten().to_numpy()
        self._n_cuts = bin_edges.value_lengths().fill_null(0).to_numpy()
        self._seed = seed
        self._samples: list[int] = []
        self.nodes: dict[tuple[int, int], Node] = {}

    def plant(self, trees: int) -> None:
        """Initialise each tree's bootstrap sample and root. Empty samples, possible on tiny inputs, are redrawn."""
        n_drawn = 0
        rows = self._blocks.select("keys", "labels")
        while n_missing := trees - len(self._samples):
            count_rows = partial(
                sample_sizes,
                samples=range(n_drawn, n_drawn + n_missing),
                seed=self._seed,
            )
            totals = sum_by_keys(
                map_batches(rows, count_rows, "sample int, total bigint, good bigint"),
                "sample",
            )
            for sample, n_rows, n_good in sorted(totals.filter("total > 0").collect()):
                self._add(Node(len(self._samples), ROOT, n_rows, n_good))
                self._samples.append(sample)
            n_drawn += n_missing

    def split_level(self, level: int) -> None:
        """Split every impure node at ``level`` that has a split with positive gain."""
        impure_nodes = sorted(
            node
            for node in self.nodes.values()
            if node.level == level and node.impurity
        )
        n_candidates = min(
            MAX_CANDIDATES, int(MAX_BIN_EDGES / max(self._n_cuts.mean(), 1))
        )
        nodes_per_query = max(n_candidates // _features_per_node(len(self._n_cuts)), 1)
        for start in range(0, len(impure_nodes), nodes_per_query):
            parents = impure_nodes[start : start + nodes_per_query]
            for split in self._best_cuts(parents).collect():
                parent = parents[split.slot]
                self._add(parent._replace(idx=split.idx, threshold=split.cut))
                self._add(
                    Node(
                        *parent.child(LOWER),
                        parent.n_rows - split.total,
                        parent.n_good - split.good,
                    )
                )
                self._add(Node(*parent.child(UPPER), split.total, split.good))

    def _add(self, node: Node) -> None:
        self.nodes[node.key] = node

    def _best_cuts(self, parents: Sequence[Node]) -> DataFrame:
        """Find the best split, if any, for each of ``parents`` in a single pass over the blocks."""
        splits = {parent.tree: [] for parent in parents}
        for node in sorted(self.nodes.values()):
            if node.tree in splits and node.idx is not None:
                splits[node.tree].append(node)
        features = [
            np.sort(sample_features(parent, len(self._n_cuts), self._seed))
            for parent in parents
        ]
        search = SplitSearch(
            parents,
            features,
            splits,
            self._samples,
            self._cuts,
            lengths_to_offsets(self._n_cuts),
            self._seed,
        )
        histograms = map_batches(
            self._blocks, search.class_sums, "slot int, sums binary"
        ).repartition("slot")
        return map_batches(
            histograms,
            search.best_cuts,
            "slot bigint, idx bigint, cut double, total bigint, good bigint",
        )


def _features_per_node(width: int) -> int:
    return math.ceil(math.sqrt(width))
