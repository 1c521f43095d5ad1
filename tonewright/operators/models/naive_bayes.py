"""Multinomial naive Bayes, derived from the class counts collected during feature fitting."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewright.frames import frame_from_columns
from tonewright.functions.labels import BAD, GOOD
from tonewright.operators.features.counts import FeatureSpace
from tonewright.operators.features.vocabulary import Vocabulary
from tonewright.operators.models.linear import LinearModel

SMOOTHING = 1.0


@dataclass(frozen=True, eq=False)
class NaiveBayesModel(LinearModel):
    """A linear model of the good class's log-odds. The additional arrays have one row per class: bad, then good."""

    feature_sum: np.ndarray
    log_likelihood: np.ndarray
    log_prior: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters with one row per class and feature."""
        n_features = len(self.weights)
        return frame_from_columns(
            spark,
            "label double, idx int, feature_sum double, log_likelihood double, log_prior double",
            np.repeat([BAD, GOOD], n_features),
            np.tile(np.arange(n_features), 2),
            self.feature_sum.ravel(),
            self.log_likelihood.ravel(),
            np.repeat(self.log_prior, n_features),
        )


def fit_naive_bayes(
    feature_space: FeatureSpace, smoothing: float = SMOOTHING
) -> NaiveBayesModel:
    """Fit naive Bayes from the counts in ``feature_space``, without rescanning the training data.

    ``smoothing`` is added to each class's row count and to each of its feature sums.
    """
    counts = feature_space.counts
    counts.require_trainable()
    feature_sum = np.stack([counts.bad, counts.good]) * feature_space.unit
    log_likelihood = _log_normalize(feature_sum + smoothing)
    log_prior = _log_normalize(np.array([counts.n_bad, counts.n_good]) + smoothing)
    return NaiveBayesModel(
        weights=log_likelihood[1] - log_likelihood[0],
        intercept=float(log_prior[1] - log_prior[0]),
        margin_is_log_odds=True,
        feature_sum=feature_sum,
        log_likelihood=log_likelihood,
        log_prior=log_prior,
    )


def classify(feature_space: FeatureSpace, df: DataFrame) -> DataFrame:
    """Score the ``terms`` of a batch or streaming DataFrame with naive Bayes fitted from ``feature_space``."""
    return fit_naive_bayes(feature_space).transform(feature_space.transform(df))


def score_log_odds(
    feature_space: FeatureSpace, corpus: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``label`` and a log-odds ``score``, which unlike a probability does not saturate on long texts."""
    return classify(feature_space, corpus).select(
        *keep_cols, "label", F.round("margin", 6).alias("score")
    )


def explain_predictions(
    vocabulary: Vocabulary, corpus: DataFrame, n: int = 3
) -> DataFrame:
    """Return each row's top ``n`` terms by absolute log-odds contribution, ties alphabetical. Positive means good."""
    vocabulary = vocabulary.alphabetical()
    top_features = fit_naive_bayes(vocabulary).strongest_features(
        vocabulary.transform(corpus), ["id"], n
    )
    return vocabulary.with_term(top_features).select(
        "id", "place", "term", "contribution"
    )


def _log_normalize(counts: np.ndarray) -> np.ndarray:
    return np.log(counts) - np.log(counts.sum(axis=-1, keepdims=True))
