"""Probability calibration metrics. These complement AUC, which only measures ranking quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, least, lit

BINS = 10


def calibration_bins(
    scores: DataFrame, by: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Compare predicted and observed positive rates per group and non-empty, equal-width ``bin``.

    ``gap`` is ``mean_score`` minus ``good_share``, so it is positive where the classifier
    overestimates, and ``brier`` is the mean squared error. A score of 1 falls in the last bin;
    scores outside [0, 1] are not probabilities and are excluded.
    """
    score, label = col("score"), col("label")
    return (
        scores.filter(score.between(0.0, 1.0))
        .groupBy(
            *by, least(floor(score * bins), lit(bins - 1)).cast("int").alias("bin")
        )
        .agg(
            count("*").alias("n_rows"),
            avg(score).alias("mean_score"),
            avg(label).alias("good_share"),
            (avg(score) - avg(label)).alias("gap"),
            avg((score - label) * (score - label)).alias("brier"),
        )
    )
