"""Approximate PR and ROC AUC for test sets with too many distinct scores to shuffle."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from tonewright.functions.labels import GOOD
from tonewright.functions.vectors import constant_array
from tonewright.operators.evaluation.curves import (
    build_class_count_aggs,
    compute_trapezoid_areas,
)
from tonewright.runtime import fits_broadcast
from tonewright.sources.scratch import checkpoint_table

BINS = 1_000

_EDGE_BYTES = 8


def binned_areas(scores: DataFrame, by: Sequence[str], bins: int = BINS) -> DataFrame:
    """Approximate PR and ROC AUC per group from about ``bins`` thresholds, shuffling only bin counts.

    Bin edges are quantiles of the positive rows' scores. Each edge gets its own bin, so heavily tied
    scores are not merged with others, and each interval between edges holds about ``2 / bins`` of the
    positives. This bounds the ROC AUC error at about ``1 / bins`` regardless of class imbalance.
    Groups with up to about ``2 * bins`` distinct scores are not binned and get exact results.
    """
    edges = checkpoint_table(_compute_bin_edges(scores, by, bins), "edges")
    if fits_broadcast(edges.count() * (bins // 2) * _EDGE_BYTES):
        edges = broadcast(edges)
    binned = scores.join(edges, struct(*by) == col("group"), "left").withColumn(
        "passed", lit(0)
    )

    # Binary search for the number of edges at or below the score.
    score, position = col("score"), col("passed")
    for bit in reversed(range((bins // 2).bit_length())):
        probe = position + (1 << bit)
        binned = binned.withColumn(
            "passed", when(get("edges", probe - 1) <= score, probe).otherwise(position)
        )
    on_edge = get("edges", position - 1).eqNullSafe(score)
    threshold = when(isnull("edges"), score).otherwise(
        2 * position - on_edge.cast("int")
    )

    running_window = Window.partitionBy(*by).orderBy(desc("threshold"))
    points = (
        binned.groupBy(*by, threshold.alias("threshold"))
        .agg(*build_class_count_aggs())
        .withColumns(
            {
                "tp": F.sum("good").over(running_window),
                "fp": F.sum("bad").over(running_window),
            }
        )
    )
    return compute_trapezoid_areas(points, by)


def _compute_bin_edges(scores: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Compute ascending bin ``edges`` for each ``group`` with enough distinct scores to need binning."""
    percentiles = constant_array(np.linspace(0, 1, bins // 2).tolist(), "double")
    positive_score = when(col("label") == GOOD, col("score"))
    return (
        scores.groupBy(*by)
        .agg(
            percentile_approx(positive_score, percentiles, accuracy=5 * bins).alias(
                "edges"
            ),
            approx_count_distinct("score").alias("n_scores"),
        )
        .filter(col("n_scores") > 2 * bins)
        .select(struct(*by).alias("group"), coalesce("edges", array()).alias("edges"))
    )
