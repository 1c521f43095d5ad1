"""Simple, unoptimised reference implementations of the library's computations in Python and NumPy."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame


def split_words(text: str) -> list[str]:
    return re.findall("[a-z]+", text.lower())


def vocabulary(
    documents: Sequence[Sequence[str]], size: int, min_doc_freq: int
) -> list[str]:
    term_counts = Counter(term for terms in documents for term in terms)
    doc_freq = Counter(term for terms in documents for term in set(terms))
    frequent_terms = (term for term in term_counts if doc_freq[term] >= min_doc_freq)
    return sorted(frequent_terms, key=lambda term: (-term_counts[term], term))[:size]


def count_matrix(
    corpus: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense document-term matrix for ``terms`` and the labels, ordered by ID."""
    rows = corpus.orderBy("id").collect()
    counts = [Counter(row.terms) for row in rows]
    return np.array([[bag[term] for term in terms] for bag in counts], float), np.array(
        [row.label for row in rows]
    )


def murmur3(data: bytes, seed: int = 42) -> int:
    """Return the signed 32-bit MurmurHash3 of ``data``."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    state = seed
    for block in batched(data, 4):
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - (state >> 31 << 32)


def feature_matrices(
    train: DataFrame, test: DataFrame, hashed: bool = False
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return train and test ``(features, labels)`` using default settings, dropping zero-weight hash buckets."""
    documents = [row.terms for row in train.collect()]
    if not hashed:
        return [
            count_matrix(corpus, vocabulary(documents, 20_000, 5))
            for corpus in (train, test)
        ]
    terms = sorted({term for row in train.union(test).collect() for term in row.terms})
    buckets = np.array([murmur3(term.encode()) % 20_000 for term in terms])
    membership = buckets[:, None] == np.unique(buckets)
    counts = [
        (x @ membership, labels)
        for x, labels in (count_matrix(corpus, terms) for corpus in (train, test))
    ]
    doc_freq = np.count_nonzero(counts[0][0], axis=0)
    return [
        ((x * np.log((len(documents) + 1) / (doc_freq + 1)))[:, doc_freq >= 5], labels)
        for x, labels in counts
    ]


def exact_areas(
    solver: Callable,
    reg: float,
    train: DataFrame,
    test: DataFrame,
    hashed: bool = False,
) -> tuple:
    """Return a linear model's test PR AUC and ROC AUC. ``solver`` must return the standardised weights first."""
    (x, labels), (test_x, test_labels) = feature_matrices(train, test, hashed)
    weights = solver(x, labels, reg)[0] / x.std(axis=0, ddof=1)
    margins = (test_x @ weights).round(9)
    return areas(
        test_labels,
        1 / (1 + np.exp(-margins)) if solver is logistic_optimum else margins,
    )


def areas(labels: Sequence[float], scores: Sequence[float]) -> tuple[float, float]:
    """Compute PR AUC over all thresholds and ROC AUC over all positive-negative pairs."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    positive_scores = scores[labels == 1]
    negative_scores = scores[labels == 0]
    thresholds = np.unique(scores)[::-1]
    recall = [np.mean(positive_scores >= threshold) for threshold in thresholds]
    precision = [np.mean(labels[scores >= threshold]) for threshold in thresholds]
    pr_auc = np.trapezoid([precision[0], *precision], [0, *recall])
    return (
        pr_auc,
        np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5,
    )


def standardize(x: np.ndarray) -> np.ndarray:
    std = x.std(axis=0, ddof=1)
    return np.divide(x, std, out=np.zeros_like(x), where=std > 0)


def logistic_optimum(
    x: np.ndarray, labels: np.ndarray, reg: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with Newton's method and return the standardised weights and intercept."""
    design = np.column_stack([standardize(x), np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1], reg), 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (p - labels) / len(x) + penalty * coefficients
        hessian = (design.T * (p * (1 - p))) @ design / len(x) + np.diag(penalty)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients[:-1], coefficients[-1]


def svm_objective(
    x: np.ndarray, labels: np.ndarray, reg: float, weights: np.ndarray, intercept: float
) -> float:
    hinge_losses = np.maximum(0, 1 - (2 * labels - 1) * (x @ weights + intercept))
    return hinge_losses.mean() + reg / 2 * np.sum(
        (x.std(axis=0, ddof=1) * weights) ** 2
    )


def svm_optimum(
    x: np.ndarray, labels: np.ndarray, reg: float
) -> tuple[np.ndarray, float]:
    """Solve the SVM dual and return the standardised weights and dual objective, a lower bound on the primal."""
    signs, box_constraint = 2 * labels - 1, 1 / len(x)
    kernel = standardize(x) @ standardize(x).T / reg
    lower = np.minimum(signs, 0) * box_constraint
    upper = np.maximum(signs, 0) * box_constraint
    multipliers = np.zeros(len(x))
    gradient = signs.copy()
    for _ in range(20 * len(x)):
        i = np.argmax(np.where(multipliers < upper, gradient, -np.inf))
        j = np.argmin(np.where(multipliers > lower, gradient, np.inf))
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper[i] - multipliers[i], multipliers[j] - lower[j])
        step = np.clip((gradient[i] - gradient[j]) / curvature, 0, max_step)
        multipliers[i] += step
        multipliers[j] -= step
        gradient -= step * (kernel[i] - kernel[j])
    return (
        standardize(x).T @ multipliers / reg,
        signs @ multipliers - multipliers @ kernel @ multipliers / 2,
    )
