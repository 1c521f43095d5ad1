"""Linear classifiers: logistic regression and the support vector machine, fitted by MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    isnotnull,
    posexplode_outer,
    rint,
    sort_array,
    struct,
)

from tonewright.functions.vectors import entries, vector_sum
from tonewright.operators.features.counts import FeatureSpace
from tonewright.operators.features.hashing import apply_weights
from tonewright.runtime import VALUES_PER_TASK

MAX_ITERATIONS = 100
LOGISTIC_REG = 0.2
SVM_REG = 0.1

# Maximum fan-in when summing partial gradients. More partitions increase the tree aggregation depth.
_GRADIENTS_PER_SUM = 100


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Binary classifier that predicts the good class when ``weights . features + intercept`` is above 0."""

    weights: np.ndarray
    intercept: float
    margin_is_log_odds: bool

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add ``margin``, ``prediction`` and ``score``: P(good) if the margin is log-odds, otherwise the margin."""
        # Round so that margins differing only by floating-point summation error tie in a ranking.
        rounded_margin = (
            rint((vector_sum("contributions") + self.intercept) * 1e12) / 1e12
        )
        margin = col("margin")
        score = 1 / (1 + exp(-margin)) if self.margin_is_log_odds else margin
        return (
            apply_weights(vectors, "features", self.weights, "contributions")
            .withColumn("margin", rounded_margin)
            .withColumns({"score": score, "prediction": (margin > 0).cast("double")})
            .drop("contributions")
        )

    def strongest_features(
        self, vectors: DataFrame, keep: Sequence[str], n: int
    ) -> DataFrame:
        """Return each row's top ``n`` features by absolute contribution: ``place``, ``idx``, ``contribution``.

        Magnitudes are compared to nine decimals, with ties broken by ascending ``idx``. Features are
        ranked within each row to avoid a shuffle.
        """

        def with_sort_key(entry: Column) -> Column:
            return struct(-rint(F.abs(entry["value"]) * 1e9), entry.alias("entry"))

        top_features = F.slice(
            sort_array(F.transform(entries("contributions"), with_sort_key)), 1, n
        )
        return (
            apply_weights(vectors, "features", self.weights, "contributions")
            .select(*keep, posexplode_outer(top_features).alias("offset", "ranked"))
            .filter(isnotnull("offset"))
            .select(
                *keep,
                (col("offset") + 1).alias("place"),
                "ranked.entry.idx",
                col("ranked.entry.value").alias("contribution"),
            )
        )


@dataclass(frozen=True, eq=False)
class SolvedModel(LinearModel):
    """A linear model with its solver's objective history: the initial value, then one per iteration."""

    objectives: list[float]


def fit_logistic(
    vectors: DataFrame,
    feature_space: FeatureSpace,
    reg: float = LOGISTIC_REG,
    max_iter: int = MAX_ITERATIONS,
) -> SolvedModel:
    """Minimise the mean logistic loss plus an L2 penalty on the standardised weights."""
    model = _fit_estimator(
        LogisticRegression(regParam=reg, maxIter=max_iter), vectors, feature_space
    )
    objectives = model.summary.objectiveHistory
    return SolvedModel(
        model.coefficients.toArray(),
        model.intercept,
        margin_is_log_odds=True,
        objectives=objectives,
    )


def fit_svm(
    vectors: DataFrame,
    feature_space: FeatureSpace,
    reg: float = SVM_REG,
    max_iter: int = MAX_ITERATIONS,
) -> SolvedModel:
    """Minimise the mean hinge loss plus an L2 penalty on the standardised weights."""
    model = _fit_estimator(
        LinearSVC(regParam=reg, maxIter=max_iter), vectors, feature_space
    )
    objectives = model.summary().objectiveHistory
    return SolvedModel(
        model.coefficients.toArray(),
        model.intercept,
        margin_is_log_odds=False,
        objectives=objectives,
    )


def feature_std(vectors: DataFrame) -> np.ndarray:
    """Return each feature's sample standard deviation, which scales its weight in the L2 penalty."""
    return (
        StandardScaler(inputCol="features", outputCol="scaled")
        .fit(vectors)
        .std.toArray()
    )


def _fit_estimator(
    estimator: LogisticRegression | LinearSVC,
    vectors: DataFrame,
    feature_space: FeatureSpace,
) -> Model:
    """Fit ``estimator`` after coalescing small partitions, since the solver runs hundreds of jobs over them."""
    feature_space.counts.require_trainable()
    n_partitions = math.ceil(feature_space.counts.n_values / VALUES_PER_TASK)
    depth = max(math.ceil(math.log(n_partitions, _GRADIENTS_PER_SUM)), 2)
    return estimator.setAggregationDepth(depth).fit(
        vectors.select("label", "features").coalesce(n_partitions)
    )
