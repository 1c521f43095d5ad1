"""Exact precision-recall and ROC curves, computed overall or per group.

Inputs need a ``label`` of 0 or 1 and a finite ``score``, where higher means more likely positive (good).
Inputs are scanned several times, so materialize scores that are expensive to compute.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tonewright.functions.labels import BAD, GOOD

MAX_UNBANDED_ROWS = 50_000
ROWS_PER_BAND = 100_000
MAX_BANDS = 100_000
_SAMPLES_PER_BAND = 20

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid label and finite score. Spark sorts NaN above infinity, so it is dropped too."""
    score = col("score")
    return scores.filter(
        col("label").isin(BAD, GOOD) & (score > -math.inf) & (score < math.inf)
    )


def compute_cumulative_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return cumulative class counts, with one row per group and distinct ``score``.

    ``good`` and ``bad`` count the rows with that score, ``tp`` and ``fp`` count the rows at or above
    it, and ``n_good`` and ``n_bad`` are the group totals.

    Tied scores are aggregated before the shuffle. A single window per group would still send a large
    group through one task, so it is only used for inputs of at most ``MAX_UNBANDED_ROWS`` rows.
    """
    # Adding 0 normalises -0.0 to 0.0. They are the same threshold and must fall in the same band.
    scores = scores.withColumn("score", col("score") + 0.0)
    points = scores.groupBy(*by, "score").agg(*build_class_count_aggs())
    n_rows = scores.count()
    if n_rows > MAX_UNBANDED_ROWS:
        return _cumulative_counts_by_band(
            scores, points, by, _estimate_band_edges(scores, n_rows)
        )
    window = Window.partitionBy(*by)
    running = window.orderBy(desc("score"))
    good, bad = F.sum("good"), F.sum("bad")
    return points.withColumns(
        {
            "tp": good.over(running),
            "fp": bad.over(running),
            "n_good": good.over(window),
            "n_bad": bad.over(window),
        }
    )


def build_class_count_aggs() -> tuple[Column, Column]:
    """Return the ``good`` and ``bad`` aggregate expressions, which count the rows in each class."""
    label = col("label")
    return count_if(label == GOOD).alias("good"), count_if(label == BAD).alias("bad")


def compute_trapezoid_areas(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate curve points into ``n_rows``, ``n_good`` and the trapezoidal areas ``pr`` and ``auc``.

    Each point's ``good``, ``bad``, ``tp`` and ``fp`` determine the previous point, so row order does not matter.
    """
    precision = "tp / (tp + fp)"
    previous_precision = (
        f"coalesce(try_divide(tp - good, tp + fp - good - bad), {precision})"
    )
    sums = points.groupBy(*by).agg(
        expr("sum(good) AS n_good"),
        expr("sum(bad) AS n_bad"),
        expr(f"sum(good * ({precision} + {previous_precision}) / 2) AS precision_sum"),
        expr("sum(bad * (tp - good / 2)) AS pairs_won"),
    )
    return sums.select(
        *by,
        expr("n_good + n_bad AS n_rows"),
        "n_good",
        expr("if(n_good = 0, 0, precision_sum / n_good) AS pr"),
        expr(
            "if(n_good = 0, 0, if(n_bad = 0, 1, pairs_won / (double(n_good) * n_bad))) AS auc"
        ),
    )


def curve_areas(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact PR and ROC AUC per group in one pass: ``n_rows``, ``n_good``, ``pr`` and ``auc``.

    Both areas are 0 for a group with no positives and 1 for a group with only positives.
    """
    return compute_trapezoid_areas(compute_cumulative_counts(scores, by), by)


def area_under_pr(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``pr``, the trapezoidal PR AUC, starting at recall 0 with the first threshold's precision."""
    return curve_areas(scores, by).drop("auc")


def area_under_roc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``auc``, the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return curve_areas(scores, by).drop("pr")


def compute_auc_by_slice(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`area_under_roc` for small groups, returning null instead of 0 or 1 if a class is missing."""
    has_both_classes = col("n_good").between(1, col("n_rows") - 1)
    return area_under_roc(scores, by).withColumn(
        "auc", when(has_both_classes, col("auc"))
    )


def compute_threshold_curves(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the PR and ROC curve points at every threshold. A rate is 0 if its class is missing."""
    tp, fp = col("tp"), col("fp")
    return compute_cumulative_counts(scores, by).select(
        *by,
        col("score").alias("threshold"),
        tp,
        fp,
        (tp / (tp + fp)).alias("precision"),
        coalesce(try_divide(tp, "n_good"), lit(0.0)).alias("recall"),
        coalesce(try_divide(fp, "n_bad"), lit(0.0)).alias("fpr"),
    )


def find_best_threshold(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``threshold`` with the highest F1 per group, breaking ties by the highest threshold."""
    tp, fp, n_good = map(col, ("tp", "fp", "n_good"))
    candidate = struct(
        (2 * tp / (tp + fp + n_good)).alias("f1"),
        col("score").alias("threshold"),
        tp,
        fp,
        (n_good - tp).alias("fn"),
    )
    best = (
        compute_cumulative_counts(scores, by)
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
    )
    return best.select(
        *by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
    )


def compute_auc_confidence_interval(
    scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC, its standard error and 95% confidence interval for groups with 2+ rows per class.

    The standard error is that of a stratified bootstrap. It has a closed form in three variances:
    those of the positive placement values, the negative placement values and a single pair's outcome.
    """
    good, bad, tp, fp, n_good, n_bad = map(
        col, ("good", "bad", "tp", "fp", "n_good", "n_bad")
    )
    positive_placement = (n_bad - fp + bad / 2) / n_bad
    negative_placement = (tp - good / 2) / n_good
    moments = (
        compute_cumulative_counts(scores, by)
        .filter((n_good >= 2) & (n_bad >= 2))
        .groupBy(*by, "n_good", "n_bad")
        .agg(
            (F.sum(bad * (tp - good / 2)) / (n_good.cast("double") * n_bad)).alias(
                "auc"
            ),
            (F.sum(good * positive_placement * positive_placement) / n_good).alias(
                "wins_squared"
            ),
            (F.sum(bad * negative_placement * negative_placement) / n_bad).alias(
                "losses_squared"
            ),
            F.sum((good / n_good) * (bad / n_bad)).alias("tied"),
        )
    )
    auc = col("auc")
    variance = (
        (
            (n_bad - 1) * (col("wins_squared") - auc * auc)
            + (n_good - 1) * (col("losses_squared") - auc * auc)
            + (auc - col("tied") / 4 - auc * auc)
        )
        / n_good
        / n_bad
    )
    half_width = _Z_95 * col("std_error")
    return moments.select(
        *by, n_good, n_bad, auc, sqrt(greatest(variance, lit(0.0))).alias("std_error")
    ).withColumns(
        {
            "low": greatest(auc - half_width, lit(0.0)),
            "high": least(auc + half_width, lit(1.0)),
        }
    )


def _cumulative_counts_by_band(
    scores: DataFrame, points: DataFrame, by: Sequence[str], edges: list[float]
) -> DataFrame:
    """Compute cumulative counts for ``points``, splitting each group into score bands at ``edges``.

    Each band's running sum starts from an offset row with a null score that holds the totals of all
    higher bands. This limits each window partition to one band, regardless of group size.
    """
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="score", outputCol="band"
    )
    good, bad = F.sum("good"), F.sum("bad")
    group_window = Window.partitionBy(*by)
    higher_bands_window = group_window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_offsets = (
        bucketizer.transform(scores)
        .groupBy(*by, "band")
        .agg(*build_class_count_aggs())
        .withColumns(
            {"n_good": good.over(group_window), "n_bad": bad.over(group_window)}
        )
        .withColumns(
            {
                "good": good.over(higher_bands_window),
                "bad": bad.over(higher_bands_window),
            }
        )
    )
    running_window = (
        Window.partitionBy("band", *by)
        .orderBy(desc_nulls_first("score"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {"tp": good, "fp": bad, "n_good": F.sum("n_good"), "n_bad": F.sum("n_bad")}
    return (
        bucketizer.transform(points)
        .unionByName(band_offsets, allowMissingColumns=True)
        .withColumns({name: total.over(running_window) for name, total in sums.items()})
        .filter(isnotnull("score"))
        .drop("band")
    )


def _estimate_band_edges(scores: DataFrame, n_rows: int) -> list[float]:
    """Estimate score boundaries that split the rows into bands of roughly equal size.

    Like Spark's range partitioner, this picks boundaries from a few samples per band. The edges
    only affect how work is distributed: any choice gives the same counts.
    """
    parallelism = scores.sparkSession.sparkContext.defaultParallelism
    n_bands = min(max(4 * parallelism, math.ceil(n_rows / ROWS_PER_BAND)), MAX_BANDS)
    sample = scores.select("score").sample(
        min(n_bands * _SAMPLES_PER_BAND / n_rows, 1.0), seed=0
    )
    sorted_scores = np.sort(sample.toArrow()["score"].to_numpy())
    return np.unique(sorted_scores[::_SAMPLES_PER_BAND]).tolist() or [0.0]
