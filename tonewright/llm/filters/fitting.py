"""Holdout splitting and score calibration shared by the model-based filters."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, pmod, xxhash64

_SCORE_LIMIT = 100.0
_SCORE_DECIMALS = 2
_NEWTON_STEPS = 100
_MAX_HALVINGS = 60

# Relative loss increases below this tolerance are treated as rounding error.
_LOSS_TOLERANCE = 1e-12


def is_held_out(value: Column | str) -> Column:
    """Flag a hash-based 20% holdout set. Equal values share a split, so duplicates cannot leak between splits."""
    return pmod(xxhash64(lit("held out"), value), lit(5)) == 0


@dataclass(frozen=True)
class PlattCalibration:
    """Platt scaling: a logistic curve that maps a score to the probability of the positive class."""

    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))

    def probability_column(self, score_column: str) -> Column:
        return 1 / (1 + exp(-(col(score_column) * self.slope + self.intercept)))

    @classmethod
    def fit(cls, scored_df: DataFrame, score_column: str, is_positive: Column) -> Self:
        """Fit on all rows using a histogram of at most 40,002 bins. With empty input, every probability is 0.5.

        Label smoothing keeps the coefficients finite when the scores are perfectly separable.
        """
        score_bin = F.round(
            greatest(least(score_column, lit(_SCORE_LIMIT)), lit(-_SCORE_LIMIT)),
            _SCORE_DECIMALS,
        )
        histogram = sorted(scored_df.groupBy(score_bin, is_positive).count().collect())
        scores, labels, counts = np.array(histogram, float).reshape(-1, 3).T
        n_positive = counts @ labels
        n_negative = counts @ (1 - labels)
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return cls(*_fit_logistic_curve(scores, targets, counts).tolist())


def _fit_logistic_curve(
    scores: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the slope and intercept that minimise log loss.

    Uses Newton's method with backtracking line search (Lin, Lin and Weng, 2007). With imbalanced classes,
    a full Newton step can overshoot into the region where the sigmoid saturates and never converge.
    """
    design_matrix = np.column_stack([scores, np.ones_like(scores)])

    def log_loss(coefs: np.ndarray) -> float:
        margins = design_matrix @ coefs
        return counts @ (
            targets * np.logaddexp(0, -margins)
            + (1 - targets) * np.logaddexp(0, margins)
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = PlattCalibration(*coefs).probability(scores)
        hessian = (
            design_matrix.T
            * (counts * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (counts * (targets - probabilities)), rcond=1e-12
        )[0]
        max_loss = log_loss(coefs) * (1 + _LOSS_TOLERANCE)
        candidates = (coefs + step / 2**halvings for halvings in range(_MAX_HALVINGS))
        coefs = next(
            (candidate for candidate in candidates if log_loss(candidate) <= max_loss),
            coefs,
        )
    return coefs
