"""Approximate nearest neighbour search by inner product, using a permutation index.

The index is hash-partitioned by id into shards of bounded size, and the queries into blocks.
Each task searches one (shard, block) tile, so hot pivots and duplicate vectors do not cause
skew. Only each shard's top ``k`` results per query are shuffled and merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tonewright.llm.batches import Arrays, map_batches
from tonewright.llm.kernels import ragged
from tonewright.llm.search import permutations
from tonewright.runtime import get_target_parallelism, select_top_rows
from tonewright.sources.scratch import checkpoint_table, stored

MAX_PIVOTS = 2**15 - 1

_VECTORS_PER_CHUNK = 1024


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """Vector index whose ``entries`` hold the ``id``, ``vector`` and ordered nearest ``pivots`` of each valid row.

    Rows and pivots are centred on ``centre``, the mean of the pivot vectors. Centring shifts all inner products
    of a query equally, which preserves their ranking, and spreads out vectors with similar directions.

    A row is excluded from both indexing and querying if its integer id is null or its vector is null,
    empty, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the maximum
    vector. Shorter vectors are zero-padded. Other columns are ignored.
    """

    entries: DataFrame
    pivots: np.ndarray
    centre: np.ndarray
    prefix_length: int
    n_shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_pivots: int = 2048,
        prefix_length: int = 128,
        shard_size: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Self:
        """Build the index, using the distinct directions of ``n_pivots`` hash-sampled rows as pivots."""
        if not 1 <= prefix_length <= n_pivots <= MAX_PIVOTS:
            raise ValueError(f"Expected 1 <= prefix_length <= n_pivots <= {MAX_PIVOTS}")
        with stored(_get_valid_vectors(df, id_column, vector_column)) as valid_df:
            n_rows, dimension = valid_df.agg(count("*"), F.max(size("vector"))).first()
            sample = select_top_rows(
                valid_df, n_pivots, xxhash64("id"), "id"
            ).toArrow()["vector"]
            distinct_vectors = np.unique(
                _vectors_to_matrix(sample.combine_chunks(), dimension or 0), axis=0
            )
            centre = distinct_vectors.sum(axis=0) / max(len(distinct_vectors), 1)
            pivots = np.unique(
                permutations.unit_vectors(distinct_vectors - centre), axis=0
            )
            prefix_length = min(prefix_length, len(pivots))
            entries = checkpoint_table(
                _with_pivots(valid_df, pivots, prefix_length, centre),
                "permutation-index",
            )
        return cls(
            entries, pivots, centre, prefix_length, max(ceil(n_rows / shard_size), 1)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        exact: bool = False,
        block_size: int = 8192,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``neighbour_id`` and ``score``.

        The score is the double-precision inner product of the original vectors, with ties broken by ascending
        id. The row with the query's own id is excluded; if fewer than ``k`` rows remain, all are returned.
        The result is empty if the index is empty or there are no valid queries.

        ``exact`` runs a brute-force search instead of using the pivots, as ground truth for :func:`recall`.
        """
        if k < 1:
            raise ValueError(f"At least one neighbour must be asked for, not {k}")
        valid_df = _get_valid_vectors(queries, id_column, vector_column).filter(
            lit(len(self.pivots) > 0)
        )
        query_entries = checkpoint_table(
            _with_pivots(valid_df, self.pivots, self.prefix_length), "queries"
        )
        n_blocks = max(ceil(query_entries.count() / block_size), 1)
        shards = _group_by_tile(self.entries, "shard", self.n_shards, "block", n_blocks)
        # Repartition first: even a few queries produce many rows once replicated to every shard.
        query_entries = query_entries.repartition(
            get_target_parallelism(queries.sparkSession), "id"
        )
        blocks = _group_by_tile(
            query_entries, "block", n_blocks, "shard", self.n_shards
        )
        n_pivots, centre = len(self.pivots), self.centre

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard.sort_by("id"), block, k, n_pivots, centre, exact)

        hits_df = shards.cogroup(blocks).applyInArrow(
            search_tile, "query_id long, neighbour_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
        )
        return hits_df.select(
            "query_id", rank.alias("rank"), "neighbour_id", "score"
        ).filter(col("rank") <= k)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found by the approximate search, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "neighbour_id"]
    joined_df = exact.select(join_keys).join(approximate, join_keys, "left")
    n_found, n_exact = joined_df.agg(count("rank"), count("*")).first()
    return n_found / n_exact if n_exact else 1.0


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors_df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _with_pivots(
    df: DataFrame,
    pivots: np.ndarray,
    prefix_length: int,
    origin: np.ndarray | float = 0.0,
) -> DataFrame:
    """Add the ``prefix_length`` nearest pivots of each vector, by angle, after centring it on ``origin``."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_CHUNK):
                ids, vectors = batch.slice(start, _VECTORS_PER_CHUNK).columns
                centred = (
                    _vectors_to_matrix(vectors, broadcast_pivots.value.shape[1])
                    - origin
                )
                nearest = permutations.nearest_pivots(
                    centred, broadcast_pivots.value, prefix_length
                )
                yield ids, vectors, ragged.to_lists(
                    nearest.ravel(), np.arange(len(ids) + 1) * prefix_length
                )

    vector_type = df.schema["vector"].dataType.simpleString()
    return map_batches(
        df, f"id long, vector {vector_type}, pivots array<short>", assign_pivots
    )


def _group_by_tile(
    df: DataFrame, bucket_key: str, n_buckets: int, replica_key: str, n_replicas: int
) -> GroupedData:
    """Hash rows into ``bucket_key`` buckets, replicate them for each ``replica_key`` value, and group by tile."""
    bucketed = df.withColumn(
        bucket_key, pmod(xxhash64(lit(bucket_key), "id"), lit(n_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_key, explode(sequence(lit(0), lit(n_replicas - 1)))
    ).groupBy("shard", "block")


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    n_pivots: int,
    centre: np.ndarray,
    exact: bool,
) -> pa.Table:
    query_ids = [np.empty(0, np.int64)]
    neighbour_ids = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(shard) and len(block):
        ids, vectors, pivot_lists = _entries_to_arrays(shard, len(centre))
        index = permutations.InvertedIndex(pivot_lists, n_pivots)
        norms = np.linalg.norm(vectors - centre, axis=1)
        is_first_occurrence = permutations.first_occurrence_mask(vectors)
        for query_id, query, pivot_list in zip(*_entries_to_arrays(block, len(centre))):
            if exact:
                rows = np.flatnonzero(ids != query_id)
                products = permutations.inner_products(query, vectors)[rows]
                top_indices = permutations.top_k_indices(rows, products, k)
                rows = rows[top_indices]
                products = products[top_indices]
            else:
                candidates, deviations = permutations.rank_candidates(
                    index.footrule(pivot_list), norms
                )
                batches = permutations.iter_candidate_batches(
                    candidates, deviations, is_first_occurrence, k
                )
                rows, products = permutations.rerank(
                    query,
                    vectors,
                    (batch[ids[batch] != query_id] for batch in batches),
                    k,
                )
            query_ids.append(np.full(len(rows), query_id))
            neighbour_ids.append(ids[rows])
            scores.append(products)
    columns = map(np.concatenate, (query_ids, neighbour_ids, scores))
    return pa.table(list(columns), names=["query_id", "neighbour_id", "score"])


def _entries_to_arrays(
    entries: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, vectors, pivots = (
        entries[name].combine_chunks() for name in ("id", "vector", "pivots")
    )
    return (
        ids.to_numpy(),
        _vectors_to_matrix(vectors, dimension),
        pivots.flatten().to_numpy().reshape(len(entries), -1),
    )


def _vectors_to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padded or truncated to ``dimension``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, offsets = ragged.from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]
