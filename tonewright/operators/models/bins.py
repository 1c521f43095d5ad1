"""Feature binning: candidate tree split thresholds computed from training data histograms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    floor,
    inline,
    lag,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tonewright.blocks import pack_blocks
from tonewright.frames import sum_by_keys
from tonewright.functions.vectors import stored_indices, stored_values

_BLOCK_SCHEMA = "keys binary, labels binary, idx array<int>, value array<double>, count array<bigint>, rows binary"


def build_column_blocks(vectors: DataFrame) -> DataFrame:
    """Pack labeled vectors into column-major blocks, so that each feature's rows are contiguous.

    A block stores its distinct ``(idx, value)`` pairs with positive values, sorted by ``idx``, the ``count``
    of each pair, and row indices grouped by pair (``rows``). ``keys`` holds each row's ``xxhash64(id)``.
    """
    rows = vectors.select(
        xxhash64("id").alias("key"),
        col("label").cast("tinyint"),
        stored_indices("features").alias("idx"),
        stored_values("features").alias("value"),
    )
    return pack_blocks(rows, "idx", _to_column_block, _BLOCK_SCHEMA)


def compute_bin_edges(vectors: DataFrame, width: int, bins: int) -> pa.ListArray:
    """Compute bin edges for labeled vectors; see :func:`compute_bin_edges_from_blocks`."""
    return compute_bin_edges_from_blocks(build_column_blocks(vectors), width, bins)


def compute_bin_edges_from_blocks(
    blocks: DataFrame, width: int, bins: int
) -> pa.ListArray:
    """Return each feature's ascending edges for at most ``bins`` bins, or null if the feature is always 0.

    Edges come from a global histogram, so they do not depend on partitioning. Zero has its own bin, as
    does every other value if there are enough bins. Otherwise edges follow the quantiles of the feature's
    non-zero values, and duplicate edges are shifted to the next distinct values.
    """
    value_counts = blocks.select(inline(arrays_zip("idx", "value", "count")))
    histogram = sum_by_keys(value_counts, "idx", "value")
    feature_window = Window.partitionBy("idx")
    ordered_window = feature_window.orderBy("value")
    fraction_below = (F.sum("count").over(ordered_window) - col("count")) / F.sum(
        "count"
    ).over(feature_window)
    target_edge_count = when(count("*").over(feature_window) < bins, bins).otherwise(
        1 + floor(fraction_below * (bins - 1))
    )
    midpoint = (lag("value", default=0.0).over(ordered_window) + col("value")) / 2
    candidates = histogram.select(
        "idx",
        struct(midpoint.alias("cut"), target_edge_count.alias("n_due")).alias("option"),
    )

    def append_edge_if_needed(edges: Column, candidate: Column) -> Column:
        return when(
            size(edges) < candidate["n_due"], array_append(edges, candidate["cut"])
        ).otherwise(edges)

    bin_edges = aggregate(
        sort_array(collect_list("option")),
        array().cast("array<double>"),
        append_edge_if_needed,
    )
    table = candidates.groupBy("idx").agg(bin_edges.alias("cuts")).toArrow()
    row_by_feature = np.full(width, -1)
    row_by_feature[table["idx"].to_numpy()] = np.arange(len(table))
    return (
        table["cuts"]
        .combine_chunks()
        .take(pa.array(row_by_feature, mask=row_by_feature < 0))
    )


def _to_column_block(rows: pa.RecordBatch) -> dict:
    idx, value = (rows[name].flatten().to_numpy() for name in ("idx", "value"))
    row_idx = np.repeat(np.arange(len(rows)), rows["idx"].value_lengths().to_numpy())
    is_positive = value > 0
    encoded_values = pa.array(value[is_positive]).dictionary_encode()
    encoded_pairs = pa.array(
        idx[is_positive].astype(np.int64) << 32 | encoded_values.indices.to_numpy()
    ).dictionary_encode()
    distinct_pairs, rank_by_code = np.unique(
        encoded_pairs.dictionary.to_numpy(), return_inverse=True
    )
    pair_ranks = rank_by_code[encoded_pairs.indices.to_numpy()]
    return {
        "keys": rows["key"].to_numpy().tobytes(),
        "labels": rows["label"].to_numpy().tobytes(),
        "idx": pa.array(distinct_pairs >> 32, pa.int32()),
        "value": encoded_values.dictionary.take(distinct_pairs.astype(np.int32)),
        "count": pa.array(np.bincount(pair_ranks)),
        "rows": np.sort(pair_ranks << 32 | row_idx[is_positive])
        .astype(np.int32)
        .tobytes(),
    }
