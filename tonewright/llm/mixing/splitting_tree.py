"""Distribute exact block quotas across shards using a tree of multivariate hypergeometric samples.

Each node covers a range of shards and holds a slot range for each source. The number of slots each source
contributes to the left child is determined by sampling without replacement. Per-shard counts have the
same distribution as in a global shuffle of all blocks, but only the counts are processed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    ln,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tonewright.llm.columns import let
from tonewright.runtime import get_target_parallelism

# Build a separate tree for each group of this many sources to bound the node size.
SOURCES_PER_TREE = 1024

_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign the ``quota`` slots of each ``source_rank`` to shards, returning ``shard, source_rank, first, quota``.

    A source's ranges are disjoint and cover all of its slots. Shard sizes differ by at most one block per tree.
    """
    slots = struct(
        "source_rank",
        lit(0).cast("long").alias("first"),
        col("quota").cast("long").alias("quota"),
    )
    nodes = (
        quotas.filter("quota > 0")
        .groupBy(floor(col("source_rank") / SOURCES_PER_TREE).alias("tree"))
        .agg(sort_array(collect_list(slots)).alias("ranges"))
        .withColumns({"low": lit(0), "high": lit(n_shards)})
    )
    children = inline_outer(_split_node(seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select("tree", children).filter(size("ranges") > 0)
        if level % _LEVELS_PER_STAGE == 0:
            # Without an explicit partition count, Spark would coalesce these few rows back into one partition.
            nodes = nodes.repartition(
                get_target_parallelism(quotas.sparkSession), "tree", "low"
            )
    # Rounding favours the same leaves in every tree, so offset each tree's shards to avoid skew.
    shard = ((col("low") + col("tree")) % n_shards).cast("int")
    return nodes.select(shard.alias("shard"), inline("ranges"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn from ``population`` without replacement.

    Uses the Gumbel-max trick: pick the outcome with the largest log probability plus Gumbel noise.
    Tail outcomes whose probability is negligible at double precision are skipped.
    """
    mean = draws * (successes / greatest(population, lit(1)))
    max_deviation = 10 * sqrt(mean) + 20
    k_min = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    k_max = least(draws, successes, ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            score.alias("score"),
            outcome.alias("outcome"),
        )

    def step(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2**52
        score = acc["log_weight"] - ln(-ln(uniform))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        outcome = when(score > acc["score"], k).otherwise(acc["outcome"])
        return make_state(
            acc["log_weight"] + ln(pmf_ratio), greatest(score, acc["score"]), outcome
        )

    return aggregate(
        sequence(k_min, k_max), make_state(lit(0.0), lit(float("-inf")), k_min), step
    )["outcome"]


def _split_node(seed: int) -> Column:
    """Split a node into two children. A single-shard node yields an empty left child and itself as the right."""
    low = col("low")
    high = col("high")
    ranges = col("ranges")
    mid = shiftright(low + high, 1)
    node_seed = xxhash64(lit(seed), "tree", low, high)

    def make_state(blocks: Column, to_draw: Column, drawn: Column) -> Column:
        return struct(
            blocks.alias("blocks"), to_draw.alias("to_draw"), drawn.alias("drawn")
        )

    def sample(acc: Column, slots: Column) -> Column:
        count = sample_hypergeometric(
            acc["blocks"], slots["quota"], acc["to_draw"], xxhash64(node_seed, slots)
        )
        return let(
            count,
            lambda n: make_state(
                acc["blocks"] - slots["quota"],
                acc["to_draw"] - n,
                array_append(acc["drawn"], n),
            ),
        )

    def make_range(slots: Column, offset: Column | int, quota: Column) -> Column:
        first = slots["first"] + offset
        return struct(
            slots["source_rank"].alias("source_rank"),
            first.alias("first"),
            quota.alias("quota"),
        )

    def make_node(start: Column, stop: Column, slot_ranges: Column) -> Column:
        non_empty = F.filter(slot_ranges, lambda slots: slots["quota"] > 0)
        return struct(non_empty.alias("ranges"), start.alias("low"), stop.alias("high"))

    def split(drawn: Column) -> Column:
        return array(
            make_node(
                low,
                mid,
                zip_with(ranges, drawn, lambda slots, n: make_range(slots, 0, n)),
            ),
            make_node(
                mid,
                high,
                zip_with(
                    ranges,
                    drawn,
                    lambda slots, n: make_range(slots, n, slots["quota"] - n),
                ),
            ),
        )

    n_blocks = aggregate(
        ranges, lit(0).cast("long"), lambda acc, slots: acc + slots["quota"]
    )
    n_left = call_function("div", n_blocks * (mid - low), high - low)
    return let(
        aggregate(
            ranges, make_state(n_blocks, n_left, array().cast("array<long>")), sample
        )["drawn"],
        split,
    )
