"""Registry of classifiers used in model comparisons, and the interfaces for adding new ones."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonewright.operators.features.counts import FeatureSpace
from tonewright.operators.models.forest import fit_forest
from tonewright.operators.models.linear import fit_logistic, fit_svm
from tonewright.operators.models.naive_bayes import fit_naive_bayes


class Classifier(Protocol):
    """A fitted model."""

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns from ``features``. Higher scores favor the good class."""


# Trains a classifier on ``id``, ``label`` and ``features``, given the feature space that produced the vectors.
Fit = Callable[[DataFrame, FeatureSpace], Classifier]


@dataclass(frozen=True)
class CountBasedFit:
    """A ``Fit`` that uses only the feature space's counts, so it needs no training vectors."""

    fit: Callable[[FeatureSpace], Classifier]

    def __call__(self, vectors: DataFrame, space: FeatureSpace) -> Classifier:
        return self.fit(space)


@dataclass(frozen=True)
class FromEstimator:
    """A ``Fit`` adapter for any binary MLlib classifier that uses the default column names."""

    estimator: Estimator

    def __call__(self, vectors: DataFrame, space: FeatureSpace) -> Classifier:
        space.counts.require_trainable()
        return _MllibClassifier(self.estimator.fit(vectors))


@dataclass(frozen=True)
class _MllibClassifier:
    model: Model

    def transform(self, vectors: DataFrame) -> DataFrame:
        score_col = (
            "probability" if self.model.hasParam("probabilityCol") else "rawPrediction"
        )
        score = vector_to_array(col(score_col))[1]
        return self.model.transform(vectors).select(
            *vectors.columns, score.alias("score"), "prediction"
        )


# Classifier display names used in reports.
LOGISTIC = "Logistic Regression"
FOREST = "RandomForest"
SVM = "LinearSVM"
NAIVE_BAYES = "Naive Bayes"

CLASSIFIERS: dict[str, Fit] = {
    LOGISTIC: fit_logistic,
    FOREST: fit_forest,
    SVM: fit_svm,
    NAIVE_BAYES: CountBasedFit(fit_naive_bayes),
}
