"""Term-count features over a learned vocabulary."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from tonewright.frames import frame_from_columns
from tonewright.operators.features.coded import EncodedCorpus
from tonewright.operators.features.counts import (
    CLASS_TOTALS_IDX,
    CLASS_TOTALS_TERM,
    MIN_DOC_FREQ,
    WIDTH,
    FeatureCounts,
    UnusableCorpusError,
    term_counts,
)
from tonewright.runtime import fits_broadcast, select_top_rows

# The vocabulary is broadcast to every executor, so its size is capped. Hashed features have no such limit.
MAX_VOCABULARY_SIZE = 2_000_000

_SEPARATOR = "\0"
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms in descending frequency order. A term's position is its feature index (``idx``)."""

    terms: list[str]
    counts: FeatureCounts

    @classmethod
    def from_counts(
        cls, counts: DataFrame, size: int = WIDTH, min_doc_freq: int = MIN_DOC_FREQ
    ) -> "Vocabulary":
        """Build a vocabulary from term counts using :func:`select_top_terms`. The result may be empty."""
        table = select_top_terms(counts, size, min_doc_freq).toArrow()
        terms = table["term"].to_pylist()[1:]
        idx = np.arange(len(table)) + CLASS_TOTALS_IDX
        return cls(terms, FeatureCounts.from_table(table, idx, len(terms)))

    def __len__(self) -> int:
        return len(self.terms)

    @property
    def unit(self) -> np.ndarray:
        return np.ones(len(self))

    @property
    def n_active(self) -> int:
        return len(self)

    def narrowed(self, size: int, without: Collection[str] = ()) -> "Vocabulary":
        """Return a vocabulary of the first ``size`` terms not in ``without``; the corpus is not rescanned."""
        return self._take(
            [idx for idx, term in enumerate(self.terms) if term not in without][:size]
        )

    def alphabetical(self) -> "Vocabulary":
        """Return the vocabulary reindexed so that ``idx`` order matches alphabetical order."""
        return self._take(sorted(range(len(self)), key=self.terms.__getitem__))

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a sparse count vector of each row's in-vocabulary ``terms``, without a shuffle."""
        # CountVectorizerModel.from_vocabulary calls the JVM once per term, which takes seconds.
        jvm = df.sparkSession._jvm
        java_terms = jvm.java.util.regex.Pattern.compile(_SEPARATOR).split(
            _SEPARATOR.join(self.terms)
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return vectorizer.setInputCol("terms").setOutputCol(output_col).transform(df)

    def idx_of(self, terms: pa.Array) -> np.ndarray:
        """Return the feature index of each term, or -1 for out-of-vocabulary terms."""
        return (
            pc.index_in(terms, pa.array(self.terms, terms.type))
            .fill_null(-1)
            .to_numpy()
        )

    def with_term(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``term`` by joining on ``idx``, broadcasting the vocabulary to avoid a shuffle if it is small enough."""
        terms_df = frame_from_columns(
            df.sparkSession, "idx int, term string", np.arange(len(self)), self.terms
        )
        can_broadcast = fits_broadcast(
            sum(len(term.encode()) + _ROW_OVERHEAD_BYTES for term in self.terms)
        )
        return df.join(broadcast(terms_df) if can_broadcast else terms_df, "idx", how)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its total count and document frequency."""
        return frame_from_columns(
            spark,
            "idx int, term string, term_count bigint, doc_freq bigint",
            np.arange(len(self)),
            self.terms,
            self.counts.bad + self.counts.good,
            self.counts.doc_freq,
        )

    def _take(self, indices: list[int]) -> "Vocabulary":
        return Vocabulary(
            [self.terms[idx] for idx in indices], self.counts.take(indices)
        )


def select_top_terms(
    counts: DataFrame, size: int = WIDTH, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return the class totals row, then the ``size`` most frequent terms, breaking ties alphabetically.

    Only terms that occur in at least ``min_doc_freq`` documents are eligible.
    """
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"A vocabulary holds 1 to {MAX_VOCABULARY_SIZE} terms; hash wider features"
        )
    is_term = col("term") != CLASS_TOTALS_TERM
    eligible_terms = counts.filter(~is_term | (col("doc_freq") >= min_doc_freq))
    return select_top_rows(
        eligible_terms,
        size + 1,
        is_term,
        desc(col("bad_count") + col("good_count")),
        "term",
    )


def build_vocabulary(
    train: DataFrame | EncodedCorpus,
    size: int = WIDTH,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> Vocabulary:
    """Build a vocabulary of the ``size`` most frequent terms that occur in at least ``min_doc_freq`` documents.

    Ties are broken alphabetically, so the result does not depend on how the corpus is partitioned.
    """
    counts = (
        train.term_counts() if isinstance(train, EncodedCorpus) else term_counts(train)
    )
    vocabulary = Vocabulary.from_counts(counts, size, min_doc_freq)
    if not vocabulary.terms:
        raise UnusableCorpusError(
            f"The vocabulary is empty: no term occurs in {min_doc_freq} or more of the "
            f"{vocabulary.counts.n_docs} training rows",
            vocabulary.counts,
        )
    return vocabulary


def tf_features(
    train: DataFrame,
    test: DataFrame,
    size: int = WIDTH,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> tuple[Vocabulary, DataFrame, DataFrame]:
    """Build a vocabulary from ``train`` and return it and both corpora with term-count ``features``."""
    vocabulary = build_vocabulary(train, size, min_doc_freq)
    return vocabulary, vocabulary.transform(train), vocabulary.transform(test)
