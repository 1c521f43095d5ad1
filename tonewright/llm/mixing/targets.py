"""Source weights and target word counts for a mixture."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    get,
    least,
    lit,
    row_number,
    try_divide,
    when,
)


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def repeating_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    return get(
        lit([float(weight) for weight in weights]), col("source_rank") % len(weights)
    )


def with_source_targets(
    sources: DataFrame, weight: Column, volume: float, max_repeats: float
) -> DataFrame:
    """Add ``source_rank`` and ``target`` to a small table of ``source`` and ``source_size``.

    A budget of ``volume`` times the total size is allocated by weight. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed. Sources without a positive weight get a target of 0.
    """
    ranked = sources.withColumn(
        "source_rank", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    weighted = ranked.withColumn("weight", when(weight > 0, weight.cast("double")))
    cap = when(
        col("weight").isNotNull(), col("source_size") * float(max_repeats)
    ).otherwise(0.0)

    # Water-filling: each row estimates the words per unit of weight, assuming exactly the preceding sources
    # are capped. A wrong assumption can only underestimate this rate, so the maximum is the true value.
    all_rows = Window.partitionBy()
    preceding_rows = Window.orderBy(cap / col("weight"), "source_rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    capped_words, capped_weight = (
        coalesce(F.sum(x).over(preceding_rows), lit(0.0)) for x in (cap, "weight")
    )
    remaining_words = F.sum("source_size").over(all_rows) * float(volume) - capped_words
    rates = weighted.withColumn(
        "guess",
        try_divide(remaining_words, F.sum("weight").over(all_rows) - capped_weight),
    )
    target = least(cap, col("weight") * F.max("guess").over(all_rows))
    return rates.withColumn("target", target).drop("weight", "guess")
