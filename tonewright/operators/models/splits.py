"""What the tasks of a growing forest do: sum the sampled classes by cut, and choose each node's best one."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tonewright.blocks import Batches, iter_blocks, lengths_to_offsets
from tonewright.operators.models.trees import ROOT, Node

MAX_BOOTSTRAP_COUNT = 12

# A uniform 64-bit draw below the n-th of these stands for at most n copies, by the Poisson(1) distribution.
POISSON_HASH_THRESHOLDS = [
    int((share - 0.5) * 2**64)
    for share in np.cumsum(
        [math.exp(-1) / math.factorial(n) for n in range(MAX_BOOTSTRAP_COUNT)]
    )
]

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def sample_sizes(batches: Batches, samples: Sequence[int], seed: int) -> Batches:
    """For each block and ``sample``, the ``total`` of the sampled rows and how many are ``good``."""
    for block in iter_blocks(batches):
        keys, labels = np.frombuffer(block["keys"], np.uint64), np.frombuffer(
            block["labels"], np.int8
        )
        drawn = (_compute_bootstrap_counts(keys, sample, seed) for sample in samples)
        total, good = np.array([(copies.sum(), copies @ labels) for copies in drawn]).T
        yield pa.record_batch(
            {"sample": pa.array(samples, pa.int32()), "total": total, "good": good}
        )


@dataclass(frozen=True)
class SplitSearch:
    """The ``parents`` that one query splits, each with its rising ``features``. A parent's place is its ``slot``.

    ``splits`` holds each tree's inner nodes from the root down, and ``samples`` its sample. ``cuts`` holds
    those of all features in turn, each feature's from its ``first_cut`` on.
    """

    parents: Sequence[Node]
    features: Sequence[np.ndarray]
    splits: dict[int, list[Node]]
    samples: Sequence[int]
    cuts: np.ndarray
    first_cut: np.ndarray
    seed: int

    def class_sums(self, batches: Batches) -> Batches:
        """Per ``slot``, the ``sums`` of the sampled bad and good rows between each cut and the next."""
        slots_of = defaultdict(list)
        for slot, parent in enumerate(self.parents):
            slots_of[parent.tree].append(slot)
        n_cuts = np.diff(self.first_cut)
        sums = defaultdict(int)
        # Complex numbers sort by their real part first, so one search finds a value among its feature's cuts.
        all_cuts = np.repeat(np.arange(len(n_cuts)), n_cuts) + 1j * self.cuts
        for block in iter_blocks(batches):
            columns = _ColumnBlock(block, all_cuts, self.first_cut)
            for tree, slots in slots_of.items():
                idx = np.concatenate([self.features[slot] for slot in slots])
                nodes = np.repeat(
                    *zip(
                        *(
                            (self.parents[slot].node, len(self.features[slot]))
                            for slot in slots
                        )
                    )
                )
                candidate, entry = columns.entries_in(
                    idx, nodes, columns.nodes_reached(self.splits[tree])
                )
                row = columns.rows[entry]
                first_bin = lengths_to_offsets(n_cuts[idx])
                cell = (
                    2 * (first_bin[candidate] + columns.bins[entry])
                    + columns.labels[row]
                )
                copies = _compute_bootstrap_counts(
                    columns.keys[row], self.samples[tree], self.seed
                )
                sums[tree] += np.bincount(cell, copies, 2 * first_bin[-1]).astype(
                    np.int64
                )
        for tree, cells in sums.items():
            starts = lengths_to_offsets(
                [2 * n_cuts[self.features[slot]].sum() for slot in slots_of[tree]]
            )
            parts = [part.tobytes() for part in np.split(cells, starts[1:-1])]
            yield pa.record_batch(
                {"slot": pa.array(slots_of[tree], pa.int32()), "sums": parts}
            )

    def best_cuts(self, batches: Batches) -> Batches:
        """Add up the ``sums`` of each ``slot``, and give the cut that lowers Gini impurity most, if any does.

        ``total`` and ``good`` are the rows above it. Of equally good cuts the lowest wins.
        """
        n_cuts = np.diff(self.first_cut)
        sums = defaultdict(int)
        found = []
        for batch in batches:
            for slot, part in zip(batch["slot"].to_pylist(), batch["sums"].to_pylist()):
                sums[slot] += np.frombuffer(part, np.int64)
        for slot, cells in sums.items():
            parent = self.parents[slot]
            idx = self.features[slot]
            first_bin, owner = lengths_to_offsets(n_cuts[idx]), np.repeat(
                np.arange(len(idx)), n_cuts[idx]
            )
            so_far = lengths_to_offsets(cells[0::2] + cells[1::2]), lengths_to_offsets(
                cells[1::2]
            )
            total, good = (
                running[first_bin[owner + 1]] - running[:-1] for running in so_far
            )
            n_rows = float(parent.n_rows)
            n_good = float(parent.n_good)
            # The fall in impurity, up to a factor that is fixed for the node. It is 0 if a side is empty.
            gain = (good * n_rows - n_good * total) ** 2 / np.maximum(
                total * (n_rows - total), 1
            )
            if gain.any():
                best = gain.argmax()
                feature = idx[owner[best]]
                cut = self.cuts[self.first_cut[feature] + best - first_bin[owner[best]]]
                found.append(
                    {
                        "slot": slot,
                        "idx": int(feature),
                        "cut": cut,
                        "total": total[best],
                        "good": good[best],
                    }
                )
        if found:
            yield pa.RecordBatch.from_pylist(found)


class _ColumnBlock:
    """A block's entries, feature by feature: their ``rows``, their ``values`` and the highest cut below each."""

    def __init__(
        self, block: dict, all_cuts: np.ndarray, first_cut: np.ndarray
    ) -> None:
        idx, value, count = (
            block[name].to_numpy() for name in ("idx", "value", "count")
        )
        self.keys = np.frombuffer(block["keys"], np.uint64)
        self.labels = np.frombuffer(block["labels"], np.int8)
        self.rows = np.frombuffer(block["rows"], np.int32)
        self.values = np.repeat(value, count)
        self.bins = np.repeat(
            np.searchsorted(all_cuts, idx + 1j * value) - 1 - first_cut[idx], count
        )
        self._starts = lengths_to_offsets(count)[
            np.searchsorted(idx, np.arange(len(first_cut)))
        ]

    def nodes_reached(self, splits: Sequence[Node]) -> np.ndarray:
        """The leaf of each row. Only rows that hold a tested feature are visited; the others keep to the lower side."""
        inner = {split.node for split in splits}

        def lowest(node: int) -> int:
            return lowest(2 * node) if node in inner else node

        reached = np.full(len(self.keys), lowest(ROOT), np.int32)
        for split in splits:
            column = slice(*self._starts[split.idx : split.idx + 2])
            above = self.rows[column][self.values[column] > split.threshold]
            reached[above[reached[above] == lowest(split.node)]] = lowest(
                2 * split.node + 1
            )
        return reached

    def entries_in(
        self, idx: np.ndarray, nodes: np.ndarray, reached: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``idx`` and an entry of that feature whose row reached the node at that place."""
        lengths = self._starts[idx + 1] - self._starts[idx]
        starts = lengths_to_offsets(lengths)
        entry = np.arange(starts[-1]) + np.repeat(
            self._starts[idx] - starts[:-1], lengths
        )
        inside = np.flatnonzero(
            reached.take(self.rows.take(entry))
            == np.repeat(nodes.astype(np.int32), lengths)
        )
        return (
            np.repeat(np.arange(len(idx)), np.diff(np.searchsorted(inside, starts))),
            entry[inside],
        )


def _compute_bootstrap_counts(keys: np.ndarray, sample: int, seed: int) -> np.ndarray:
    """How often ``sample`` holds each row, given ``xxhash64(id)``. The draw is ``xxhash64(id, sample, seed)``."""
    return np.searchsorted(
        POISSON_HASH_THRESHOLDS,
        _xxhash64(seed, _xxhash64(sample, keys)).view(np.int64),
        "right",
    )


def _xxhash64(number: int, seeds: np.ndarray) -> np.ndarray:
    """The XXH64 of one integer under many seeds. As in SQL, it has four bytes if it fits them and else eight."""

    def rotated(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> 64 - bits

    word = np.array([number % 2**64], np.uint64)
    if -(2**31) <= number < 2**31:
        state = rotated(seeds + (_P5 + 4) ^ word % 2**32 * _P1, 23) * _P2 + _P3
    else:
        state = (
            rotated(seeds + (_P5 + 8) ^ rotated(word * _P2, 31) * _P1, 27) * _P1 + _P4
        )
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32
