"""Feature extraction configurations that can be fitted on a corpus."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonewright.operators.features.coded import EncodedCorpus, coded
from tonewright.operators.features.counts import MIN_DOC_FREQ, WIDTH, FeatureSpace
from tonewright.operators.features.hashing import HashedIdf, fit_idf
from tonewright.operators.features.vocabulary import Vocabulary, build_vocabulary
from tonewright.sources.scratch import stored


class FeatureKind(ABC):
    """Base class for fitting a feature space on a training corpus."""

    @abstractmethod
    def fit(self, train: DataFrame) -> FeatureSpace:
        """Fit the feature space."""

    @contextmanager
    def fit_vectors(self, train: DataFrame) -> Iterator[tuple[FeatureSpace, DataFrame]]:
        """Fit the feature space and materialize ``id``, ``label`` and ``features`` until the context exits."""
        space = self.fit(train)
        with stored(
            space.transform(train).select("id", "label", "features")
        ) as vectors:
            yield space, vectors


class BagOfTerms(FeatureKind):
    """Bag-of-words features, which index each term independently and so support encoded corpora."""

    @abstractmethod
    def fit(self, train: DataFrame | EncodedCorpus) -> Vocabulary | HashedIdf:
        """Fit the feature space."""

    @contextmanager
    def fit_vectors(
        self, train: DataFrame | EncodedCorpus
    ) -> Iterator[tuple[Vocabulary | HashedIdf, DataFrame]]:
        """Fit the feature space and vectorize the corpus with a single pass over the text."""
        with coded(train) as corpus:
            space = self.fit(corpus)
            yield space, corpus.vectors(space.idx_of, space.unit)


@dataclass(frozen=True)
class TermCountFeatures(BagOfTerms):
    """Counts of the ``width`` most frequent terms that occur in at least ``min_doc_freq`` documents."""

    width: int = WIDTH
    min_doc_freq: int = MIN_DOC_FREQ

    def fit(self, train: DataFrame | EncodedCorpus) -> Vocabulary:
        return build_vocabulary(train, self.width, self.min_doc_freq)


@dataclass(frozen=True)
class TfIdfFeatures(BagOfTerms):
    """TF-IDF over ``width`` hash buckets. Buckets in fewer than ``min_doc_freq`` documents have weight 0."""

    width: int = WIDTH
    min_doc_freq: int = MIN_DOC_FREQ

    def fit(self, train: DataFrame | EncodedCorpus) -> HashedIdf:
        return fit_idf(train, self.width, self.min_doc_freq)


@dataclass(frozen=True)
class FittedFeatures(FeatureKind):
    """Wrapper for a feature ``space`` already fitted on the same training data."""

    space: FeatureSpace

    def fit(self, train: DataFrame) -> FeatureSpace:
        return self.space


# Feature display names used in reports.
TERM_COUNTS = "Term Frequencies"
TFIDF = "TFIDF"

FEATURES: dict[str, FeatureKind] = {
    TERM_COUNTS: TermCountFeatures(),
    TFIDF: TfIdfFeatures(),
}
