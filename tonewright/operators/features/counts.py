"""Per-class feature counts.

A single pass computes the statistics for vocabulary selection, IDF and naive Bayes. The counts are
additive, so the same aggregation supports batch jobs, streaming updates and label corrections.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    count,
    inline_outer,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from tonewright.functions.vectors import entries

WIDTH = 20_000
MIN_DOC_FREQ = 5

# A sentinel feature is counted once per row, so its counts equal the number of rows in each class.
CLASS_TOTALS_TERM = ""
CLASS_TOTALS_IDX = -1

COUNT_COLUMNS = ("bad_count", "good_count", "doc_freq")
TERM_COUNTS_SCHEMA = "term string, bad_count bigint, good_count bigint, doc_freq bigint"
BUCKET_COUNTS_SCHEMA = "idx int, bad_count bigint, good_count bigint, doc_freq bigint"


class UnusableCorpusError(ValueError):
    """The training data is insufficient to fit a vocabulary or classifier. ``counts`` holds its statistics."""

    def __init__(self, message: str, counts: "FeatureCounts") -> None:
        super().__init__(message)
        self.counts = counts


@dataclass(frozen=True, eq=False)
class FeatureCounts:
    """Per-class occurrence counts and document frequency for each feature."""

    bad: np.ndarray
    good: np.ndarray
    doc_freq: np.ndarray
    n_bad: int
    n_good: int

    @classmethod
    def from_table(
        cls, table: pa.Table, idx: np.ndarray, width: int
    ) -> "FeatureCounts":
        """Scatter the ``COUNT_COLUMNS`` of ``table`` into dense arrays at ``idx``; missing features are 0."""
        dense_counts = np.zeros((len(COUNT_COLUMNS), width + 1), dtype=np.int64)
        dense_counts[:, idx - CLASS_TOTALS_IDX] = [
            table[name].to_numpy() for name in COUNT_COLUMNS
        ]
        n_bad, n_good, _ = dense_counts[:, 0].tolist()
        return cls(*dense_counts[:, 1:], n_bad, n_good)

    @property
    def width(self) -> int:
        return len(self.doc_freq)

    @property
    def n_docs(self) -> int:
        return self.n_bad + self.n_good

    @property
    def n_values(self) -> int:
        """Number of labels and non-zero feature values read in one pass over the training data."""
        return self.n_docs + int(self.doc_freq.sum())

    def take(self, idx: Sequence[int]) -> "FeatureCounts":
        """Return the counts for the given feature indices."""
        return replace(
            self, bad=self.bad[idx], good=self.good[idx], doc_freq=self.doc_freq[idx]
        )

    def require_trainable(self) -> None:
        """Raise ``UnusableCorpusError`` unless both classes and at least one feature are present."""
        if not (self.n_bad and self.n_good and self.width):
            raise UnusableCorpusError(
                "Training needs both classes and at least one feature, but there are "
                f"{self.n_bad} bad rows, {self.n_good} good rows and {self.width} features",
                self,
            )


class FeatureSpace(Protocol):
    """A fitted mapping from ``terms`` to sparse vectors."""

    counts: FeatureCounts

    @property
    def unit(self) -> np.ndarray:
        """Per-feature weight of a single term occurrence."""

    @property
    def n_active(self) -> int:
        """Number of features that meet the minimum document frequency."""

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a feature vector column computed from ``terms``."""


def term_counts(
    corpus: DataFrame,
    by: Sequence[str] = (),
    bad: Column | None = None,
    good: Column | None = None,
) -> DataFrame:
    """Aggregate ``COUNT_COLUMNS`` by ``term``, including a ``CLASS_TOTALS_TERM`` row.

    ``bad`` and ``good`` are each row's weights for the two classes, by default 1 for its own label
    and 0 for the other. Weights of -1 and 1 move a previously counted row between classes.

    Document frequencies are computed by appending each row's distinct terms to its occurrences. Only
    per-task partial aggregates are shuffled, so frequent terms do not cause skew.
    """
    term_arrays = corpus.select(
        *by,
        (1 - col("label") if bad is None else bad).cast("int").alias("bad"),
        (col("label") if good is None else good).cast("int").alias("good"),
        array_append("terms", CLASS_TOTALS_TERM).alias("terms"),
    ).select(
        *by,
        "bad",
        "good",
        size("terms").alias("n_terms"),
        concat("terms", array_distinct("terms")).alias("listed"),
    )
    is_occurrence = col("place") < col("n_terms")
    return (
        term_arrays.select(
            *by,
            "bad",
            "good",
            "n_terms",
            posexplode_outer("listed").alias("place", "term"),
        )
        .groupBy(*by, "term")
        .agg(
            F.sum(when(is_occurrence, col("bad"))).alias("bad_count"),
            F.sum(when(is_occurrence, col("good"))).alias("good_count"),
            F.sum(when(~is_occurrence, col("bad") + col("good"))).alias("doc_freq"),
        )
    )


def bucket_counts(vectors: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate labeled count vectors into ``COUNT_COLUMNS`` by ``idx``, including a ``CLASS_TOTALS_IDX`` row."""
    class_totals_entry = struct(
        lit(CLASS_TOTALS_IDX).alias("idx"), lit(1.0).alias("value")
    )
    label, value = col("label"), col("value")
    return (
        vectors.select(
            *by,
            "label",
            inline_outer(array_append(entries(column), class_totals_entry)),
        )
        .groupBy(*by, "idx")
        .agg(
            F.sum((value * (1 - label)).cast("bigint")).alias("bad_count"),
            F.sum((value * label).cast("bigint")).alias("good_count"),
            count("*").alias("doc_freq"),
        )
    )


def explode_vectors(vectors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``features`` to one row per non-zero value; an all-zero vector yields one row with ``idx`` -1."""
    non_zero = F.filter(entries("features"), lambda entry: entry["value"] != 0)
    return (
        vectors.select(*keep_cols, non_zero.alias("entries"))
        .select(*keep_cols, inline_outer("entries"))
        .fillna({"idx": -1, "value": 0.0})
    )
