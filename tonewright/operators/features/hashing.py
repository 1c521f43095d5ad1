"""Hashed TF-IDF features, which need no vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline_outer, isnotnull

from tonewright.frames import frame_from_columns
from tonewright.functions.vectors import stored_indices, stored_values
from tonewright.operators.features.coded import EncodedCorpus
from tonewright.operators.features.counts import (
    MIN_DOC_FREQ,
    WIDTH,
    FeatureCounts,
    bucket_counts,
)

_HASH_SEED = 42


def hashing_tf(
    df: DataFrame, width: int = WIDTH, output_col: str = "counts"
) -> DataFrame:
    """Add a count vector of ``terms`` over ``width`` MurmurHash3 buckets; counts of colliding terms are summed."""
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=width
    ).transform(df)


def buckets_of(terms: pa.Array, width: int = WIDTH) -> np.ndarray:
    """Return the hash bucket of each term, matching :func:`hashing_tf`."""

    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> 32 - bits

    def mix_k1(words: np.ndarray) -> np.ndarray:
        return rotate_left(words * 0xCC9E2D51, 15) * 0x1B873593

    lengths = pc.binary_length(terms).to_numpy().astype(np.uint32)
    term_bytes = pc.binary_join(
        pa.ListArray.from_arrays([0, len(terms)], terms.cast(pa.binary())), b""
    )[0].as_py()
    word_by_offset = np.ndarray(
        len(term_bytes) + 1, "<u4", term_bytes + bytes(4), strides=1
    )
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    state = np.full(len(terms), _HASH_SEED, np.uint32)
    active_idx = np.arange(len(terms))
    for offset in range(0, int(lengths.max(initial=0)) - 3, 4):
        active_idx = active_idx[lengths[active_idx] >= offset + 4]
        state[active_idx] = (
            rotate_left(
                state[active_idx] ^ mix_k1(word_by_offset[starts[active_idx] + offset]),
                13,
            )
            * 5
            + 0xE6546B64
        )
    state ^= (
        mix_k1(word_by_offset[ends - lengths % 4] & (1 << lengths % 4 * 8) - 1)
        ^ lengths
    )
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return (state ^ state >> 16).view(np.int32) % width


def apply_weights(
    df: DataFrame, column: str, weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add the element-wise product of a vector column and ``weights``, preserving its stored indices."""
    product = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol=column, outputCol=output_col
    )
    return product.transform(df)


@dataclass(frozen=True, eq=False)
class HashedIdf:
    """Hash buckets weighted by their inverse document frequency in the training data."""

    counts: FeatureCounts
    min_doc_freq: int = MIN_DOC_FREQ

    @classmethod
    def from_counts(
        cls, table: pa.Table, width: int, min_doc_freq: int = MIN_DOC_FREQ
    ) -> "HashedIdf":
        """Build the weights from bucket counts, which have at most ``width + 1`` rows."""
        return cls(
            FeatureCounts.from_table(table, table["idx"].to_numpy(), width),
            min_doc_freq,
        )

    @property
    def unit(self) -> np.ndarray:
        """IDF of each bucket, or 0 if its document frequency is below ``min_doc_freq``."""
        idf = np.log((self.counts.n_docs + 1) / (self.counts.doc_freq + 1))
        return np.where(self.counts.doc_freq >= self.min_doc_freq, idf, 0.0)

    @property
    def n_active(self) -> int:
        return int(np.sum(self.counts.doc_freq >= self.min_doc_freq))

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a TF-IDF vector column computed from ``terms``, without a shuffle."""
        counts_col = f"{output_col}_counts"
        return apply_weights(
            hashing_tf(df, self.counts.width, counts_col),
            counts_col,
            self.unit,
            output_col,
        ).drop(counts_col)

    def idx_of(self, terms: pa.Array) -> np.ndarray:
        """Return the hash bucket of each term."""
        return buckets_of(terms, self.counts.width)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per bucket, including empty buckets."""
        counts = self.counts
        return frame_from_columns(
            spark,
            "idx int, doc_freq bigint, n_docs bigint, idf double",
            np.arange(counts.width),
            counts.doc_freq,
            np.full(counts.width, counts.n_docs),
            self.unit,
        )


def fit_idf(
    train: DataFrame | EncodedCorpus,
    width: int = WIDTH,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> HashedIdf:
    """Fit the IDF weight ``ln((n_docs + 1) / (doc_freq + 1))`` of each bucket."""
    if isinstance(train, EncodedCorpus):
        counts = train.bucket_counts(partial(buckets_of, width=width))
    else:
        counts = bucket_counts(hashing_tf(train, width), "counts")
    return HashedIdf.from_counts(counts.toArrow(), width, min_doc_freq)


def fit_idf_widths(train: DataFrame, widths: Sequence[int]) -> dict[int, HashedIdf]:
    """Fit IDF weights as in :func:`fit_idf` for each width, reading and tokenizing the corpus once."""
    for width in widths:
        train = hashing_tf(train, width, str(width))
    vectors = train.unpivot(
        "label", [str(width) for width in widths], "width", "counts"
    )
    table = bucket_counts(
        vectors.withColumn("width", col("width").cast("int")), "counts", ["width"]
    ).toArrow()
    return {
        width: HashedIdf.from_counts(table.filter(pc.field("width") == width), width)
        for width in widths
    }


def apply_idf(df: DataFrame, idf: HashedIdf, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per document and non-empty bucket, with its ``term_count`` and TF-IDF ``value``."""
    weighted = apply_weights(
        hashing_tf(df, idf.counts.width), "counts", idf.unit, "features"
    )
    buckets = arrays_zip(
        stored_indices("counts").alias("idx"),
        stored_values("counts").cast("array<bigint>").alias("term_count"),
        stored_values("features").alias("value"),
    )
    return weighted.select(*keep_cols, inline_outer(buckets)).filter(isnotnull("idx"))


def tfidf_features(
    train: DataFrame,
    test: DataFrame,
    width: int = WIDTH,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> tuple[HashedIdf, DataFrame, DataFrame]:
    """Fit IDF on ``train`` and return the model and both corpora with TF-IDF ``features``."""
    idf = fit_idf(train, width, min_doc_freq)
    return idf, idf.transform(train), idf.transform(test)
