"""Search within a single shard of a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots. Vectors with similar directions have
similar rankings, as measured by Spearman's footrule: the sum of absolute rank differences over all
pivots, where a pivot missing from a list is ranked just past the end of that list.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tonewright.llm.kernels import ragged

_FIRST_STEP_PER_NEIGHBOUR = 4


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix_length`` nearest unit pivots, by ascending angle."""
    distances = -(unit_vectors(vectors) @ pivots.T)
    nearest = np.argpartition(distances, prefix_length - 1, axis=1)[:, :prefix_length]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
    )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row and cast to float32."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, np.finfo(float).tiny)).astype(np.float32)


class InvertedIndex:
    """Maps each pivot to the vectors that list it and its height (rank counted from the end) in each list."""

    def __init__(self, permutations: np.ndarray, n_pivots: int) -> None:
        self._n_vectors, self._length = permutations.shape
        postings = np.argsort(permutations.ravel(), kind="stable")
        offsets = ragged.sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )
        rows, ranks = np.divmod(postings, self._length)
        self._sizes = np.diff(offsets)
        self._rows = np.split(
            rows.astype(np.min_scalar_type(self._n_vectors)), offsets[1:-1]
        )
        self._heights = np.split((self._length - ranks).astype(np.int16), offsets[1:-1])

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute each vector's footrule distance to ``permutation``, reading only its pivots' posting lists.

        Disjoint pivot lists have distance ``length * (length + 1)``. Each shared pivot subtracts
        twice the smaller of its two heights.
        """
        pivots = permutation.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        heights = np.concatenate([self._heights[pivot] for pivot in pivots])
        query_heights = np.repeat(
            np.arange(self._length, 0, -1, dtype=np.int16), self._sizes[permutation]
        )
        return self._length * (self._length + 1) - 2 * np.bincount(
            rows, np.minimum(query_heights, heights), self._n_vectors
        )


def rank_candidates(
    distances: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all row indices and their scaled deviations from the mean distance, best (most negative) first.

    The footrule only captures direction, but inner products also grow with magnitude, so deviations are
    weighted by the norm. Vectors with equal norms are ordered by footrule distance.
    """
    deviations = (distances - distances.mean()) * norms
    # Sorting integers with the row index in the low bits is equivalent to a stable argsort, but faster.
    scaled = (deviations / (np.abs(deviations).max() or 1) * 2**30).astype(np.int64)
    sorted_keys = np.sort(scaled << 32 | np.arange(len(deviations)))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


def first_occurrence_mask(vectors: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each distinct row."""
    return np.isin(
        np.arange(len(vectors)), np.unique(vectors, axis=0, return_index=True)[1]
    )


def iter_candidate_batches(
    candidates: np.ndarray,
    deviations: np.ndarray,
    is_first_occurrence: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield all ``candidates`` in batches that each double the distinct vectors seen and halve the deviation cutoff.

    A batch sized by row count could fill up with duplicates or near-duplicates of one vector and stop the search early.
    """
    n_distinct = np.cumsum(is_first_occurrence[candidates])
    start = 0
    stop = np.searchsorted(n_distinct, _FIRST_STEP_PER_NEIGHBOUR * k, "right")
    while start < len(candidates):
        yield candidates[start:stop]
        doubled_stop = np.searchsorted(n_distinct, 2 * n_distinct[stop - 1], "right")
        start = stop
        stop = max(
            doubled_stop,
            np.searchsorted(deviations, deviations[stop - 1] // 2, "right"),
        )


def rerank(
    query: np.ndarray, vectors: np.ndarray, batches: Iterable[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows found in ``batches`` and their exact inner products, breaking ties by lowest row index.

    Scoring stops early once a whole batch fails to improve the top ``k``. There is no fixed candidate
    limit, so a poor initial ranking can lead to a full scan.
    """
    top_rows = np.empty(0, np.int64)
    scores = np.empty(0)
    for batch in batches:
        rows = np.concatenate([top_rows, batch])
        products = np.concatenate([scores, inner_products(query, vectors[batch])])
        top_indices = top_k_indices(rows, products, k)
        if (top_indices < len(top_rows)).all():
            break
        top_rows = rows[top_indices]
        scores = products[top_indices]
    return top_rows, scores


def inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products row by row, since a matrix product may round identical rows differently and break ties."""
    return (vectors * query).sum(axis=1)


def top_k_indices(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by lowest row index."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort((rows[candidates], -scores[candidates]))[:k]]
