"""Evaluate the binary predictions of logged runs.

``runs`` has one row per ``run_id``; ``scores`` holds the runs' valid scores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tonewright.functions.labels import GOOD
from tonewright.operators.evaluation.curves import build_class_count_aggs
from tonewright.operators.models.catalog import SVM
from tonewright.runtime import fits_broadcast

MARGIN_CUTOFF = 0.0
PROBABILITY_CUTOFF = 0.5

_WORD_BITS = 64
_BIT_POSITION_ROW_BYTES = 64


def get_cutoff(model: Column) -> Column:
    """Return the score above which a model predicts positive. The SVM outputs margins, the others probabilities."""
    return when(model == SVM, MARGIN_CUTOFF).otherwise(PROBABILITY_CUTOFF)


def compute_confusion_metrics(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each run's confusion matrix, accuracy, precision, recall and F1; null where undefined.

    Scores are pre-aggregated at both cutoffs, so the join only processes one row per run.
    """
    is_positive = col("label") == GOOD

    def count_predicted_positives(cutoff: float) -> Column:
        predicted = col("score") > cutoff
        return struct(
            count_if(predicted & is_positive).alias("tp"),
            count_if(predicted & ~is_positive).alias("fp"),
        )

    run_counts = scores.groupBy("run_id").agg(
        *build_class_count_aggs(),
        count_predicted_positives(MARGIN_CUTOFF).alias("by_margin"),
        count_predicted_positives(PROBABILITY_CUTOFF).alias("by_probability"),
    )
    counts = when(
        get_cutoff(col("model")) == MARGIN_CUTOFF, col("by_margin")
    ).otherwise(col("by_probability"))
    tp, fp = counts["tp"], counts["fp"]
    fn, tn = col("good") - tp, col("bad") - fp
    return run_counts.join(runs, "run_id").select(
        "run_id",
        "model",
        "feature",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, tp + fn).alias("recall"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def compute_run_disagreement(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute McNemar's table and statistic for each pair of runs in a comparison that share examples.

    To avoid a self-join on scores, each example is reduced to two bitsets: the runs that scored it
    and the runs that classified it correctly. This also deduplicates rows. Examples are then counted
    by bitset pattern, and each pair's contingency table is derived from those counts.
    """
    bit_positions = _assign_bit_positions(runs)
    n_runs, max_word_index = bit_positions.agg(count("*"), F.max("word")).first()
    if fits_broadcast(n_runs * _BIT_POSITION_ROW_BYTES):
        bit_positions = broadcast(bit_positions)
    patterns = _count_bitset_patterns(
        scores.join(bit_positions, "run_id"), n_words=(max_word_index or 0) + 1
    )

    def is_bit_set(bitset_column: str) -> Column:
        return col(bitset_column)[col("word")].bitwiseAND(col("bit")) != 0

    for side in "ab":
        patterns = (
            patterns.join(bit_positions, "comparison_id")
            .filter(is_bit_set("seen"))
            .select(
                *patterns.columns,
                col("run_id").alias(f"run_{side}"),
                is_bit_set("right").alias(side),
            )
        )

    a, b = col("a"), col("b")
    cells = {
        "both_right": a & b,
        "only_a": a & ~b,
        "only_b": ~a & b,
        "both_wrong": ~a & ~b,
    }
    only_a, only_b = col("only_a"), col("only_b")
    return (
        patterns.filter(col("run_a") < col("run_b"))
        .groupBy("comparison_id", "run_a", "run_b")
        .agg(
            *(
                F.sum(col("n_examples") * cell.cast("int")).alias(name)
                for name, cell in cells.items()
            )
        )
        .withColumn(
            "chi_square", try_divide(F.pow(only_a - only_b, 2), only_a + only_b)
        )
    )


def _assign_bit_positions(runs: DataFrame) -> DataFrame:
    """Return each run's ``cutoff``, plus its ``word`` index and ``bit`` mask in its comparison's bitsets."""
    position = (
        row_number().over(Window.partitionBy("comparison_id").orderBy("run_id")) - 1
    )
    return runs.withColumn("place", position).select(
        "comparison_id",
        "run_id",
        get_cutoff(col("model")).alias("cutoff"),
        (col("place") / _WORD_BITS).cast("int").alias("word"),
        expr(f"shiftleft(1L, place % {_WORD_BITS})").alias("bit"),
    )


def _count_bitset_patterns(scores_with_bits: DataFrame, n_words: int) -> DataFrame:
    """Count examples per comparison by which runs scored them (``seen``) and which were correct (``right``)."""

    def build_bitset(condition: Column) -> Column:
        word_conditions = (condition & (col("word") == word) for word in range(n_words))
        return array(
            *(
                bit_or(when(matches, col("bit")).otherwise(0))
                for matches in word_conditions
            )
        )

    is_correct = (col("score") > col("cutoff")) == (col("label") == GOOD)
    return (
        scores_with_bits.groupBy("comparison_id", "example_id")
        .agg(
            build_bitset(lit(True)).alias("seen"),
            build_bitset(is_correct).alias("right"),
        )
        .groupBy("comparison_id", "seen", "right")
        .agg(count("*").alias("n_examples"))
    )
