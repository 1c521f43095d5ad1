"""Corpus term statistics for choosing the vocabulary size and the number of hash buckets."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from tonewright.frames import frame_from_columns, union_with_source, sum_by_keys
from tonewright.functions.vectors import entries, stored_indices
from tonewright.operators.features.counts import WIDTH
from tonewright.operators.features.hashing import hashing_tf
from tonewright.operators.features.vocabulary import Vocabulary
from tonewright.runtime import get_target_parallelism, select_top_rows
from tonewright.shipping import ship_library

SKETCH_CAPACITY = 200_000

# Cap the tasks per core on large inputs so that shuffle size does not grow with the corpus.
_SUMMARIES_PER_CORE = 8

# 2^14 registers give distinct counts with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def profile_hash_collisions(corpus: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return each non-empty bucket's distinct term count, occurrences, and top term with its share.

    Terms are counted first, so each distinct term is hashed once.
    """
    term_totals = _explode_terms(corpus).groupBy("term").count()
    hashed = hashing_tf(term_totals.withColumn("terms", array("term")), width, "bucket")
    top_entry = F.min(struct((-col("count")).alias("negated_count"), "term"))
    return hashed.groupBy(stored_indices("bucket")[0].alias("idx")).agg(
        count("*").alias("n_terms"),
        F.sum("count").alias("occurrences"),
        top_entry["term"].alias("top_term"),
        (-top_entry["negated_count"] / F.sum("count")).alias("top_share"),
    )


def compute_vocabulary_coverage(
    vocabulary: Vocabulary, corpus: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute coverage of ``corpus`` with ``vocabulary`` truncated to each of ``sizes``, in one pass."""
    exploded = vocabulary.transform(corpus).select(
        F.size("terms").alias("n_terms"),
        posexplode_outer(entries("features")).alias("place", "entry"),
    )
    # A document's first entry has its lowest idx; a document without entries yields one row with nulls.
    is_first = coalesce("place", lit(0)) == 0

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column).cast("bigint"))), lit(0))

    def aggregate_coverage(size: int) -> Column:
        is_known = coalesce(col("entry.idx") < size, lit(False))
        return struct(
            lit(size).alias("max_size"),
            lit(min(size, len(vocabulary))).alias("vocab_size"),
            sum_if("n_terms", is_first).alias("occurrences"),
            sum_if("entry.value", is_known).alias("known"),
            count_if(is_first & ~is_known).alias("empty_docs"),
        )

    return (
        exploded.agg(array(*map(aggregate_coverage, sizes)).alias("sizes"))
        .select(inline("sizes"))
        .withColumn("coverage", try_divide("known", "occurrences"))
    )


def estimate_vocabulary(
    corpus: DataFrame, size: int = WIDTH, sketch_capacity: int = SKETCH_CAPACITY
) -> DataFrame:
    """Estimate the ``size`` most frequent terms.

    Each count is underestimated by less than ``1 / sketch_capacity`` of the total occurrences.

    The corpus is read once. Each task reduces its terms to a fixed-size summary, so the long tail
    is never shuffled. Summaries are merged by summing per term, so their errors are additive.
    """
    spark = corpus.sparkSession
    ship_library(spark)
    terms = corpus.select("terms").coalesce(
        _SUMMARIES_PER_CORE * get_target_parallelism(spark)
    )
    summaries = terms.mapInArrow(
        partial(_build_misra_gries_summary, capacity=max(size, sketch_capacity)),
        "term string, count bigint",
    )
    top_terms = select_top_rows(
        sum_by_keys(summaries, "term"), size, desc("count"), "term"
    ).toArrow()
    return frame_from_columns(
        spark,
        "idx int, term string, term_count bigint",
        np.arange(len(top_terms)),
        *top_terms.columns,
    )


def estimate_distinct_terms(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return exact row and occurrence counts and approximate distinct term counts, per corpus and combined.

    Each corpus is read once into a HyperLogLog sketch; ``both`` is the union of the two.
    """

    def profile_corpus(corpus: DataFrame) -> DataFrame:
        return corpus.select(posexplode_outer("terms").alias("place", "term")).agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_docs"),
            count("term").alias("occurrences"),
            hll_sketch_agg("term", _HLL_PRECISION_BITS).alias("sketch"),
        )

    return (
        union_with_source(
            "corpus", train=profile_corpus(train), test=profile_corpus(test)
        )
        .withColumn("side", explode(array("corpus", lit("both"))))
        .groupBy("side")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def _explode_terms(corpus: DataFrame) -> DataFrame:
    return corpus.select(explode_outer("terms").alias("term")).filter(isnotnull("term"))


def _build_misra_gries_summary(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of up to ``capacity`` terms, each with its count since insertion.

    Each occurrence also increments the term's Misra-Gries counter (``credit``). On overflow, the top
    ``capacity`` terms are retained and decremented by the largest evicted counter, so the summary stays
    full. Each decrement applies to more than ``capacity`` terms, which bounds the error for any one term.
    """
    summary = []
    for batch in batches:
        terms, counts = batch["terms"].flatten().value_counts().flatten()
        combined = pa.concat_tables(
            [*summary, pa.table({"term": terms, "count": counts, "credit": counts})]
        )
        merged = combined.group_by("term", use_threads=False).aggregate(
            [("count", "sum"), ("credit", "sum")]
        )
        counters = merged["credit_sum"].to_numpy()
        if len(merged) > capacity:
            ranked = np.argpartition(-counters, capacity)
            merged = merged.take(ranked[:capacity])
            counters = counters[ranked[:capacity]] - counters[ranked[capacity]]
        summary = [
            pa.table(
                {
                    "term": merged["term"],
                    "count": merged["count_sum"],
                    "credit": counters,
                }
            )
        ]
    for table in summary:
        yield from table.drop_columns("credit").to_batches()
