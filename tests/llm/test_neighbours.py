from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import with_conflicting_columns
from tonewright.frames import frame_from_rows
from tonewright.llm import PermutationIndex, jobs, recall
from tonewright.llm.search.permutations import InvertedIndex

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(
    vectors: dict[int, np.ndarray], query_ids, k: int
) -> dict[int, list[int]]:
    def find_top_k(query: int) -> list[int]:
        return sorted(
            vectors.keys() - {query},
            key=lambda i: (-(vectors[i] * vectors[query]).sum(), i),
        )[:k]

    return {query: find_top_k(query) for query in query_ids}


def validate_neighbour_lists(
    rows: list, vectors: dict[int, np.ndarray]
) -> dict[int, list[int]]:
    """Validate ranks, scores and ordering, then return the neighbour ids for each query."""
    hits_by_query = defaultdict(list)
    for query, rank, neighbour, score in sorted(rows):
        assert rank == len(hits_by_query[query]) + 1 and score == pytest.approx(
            vectors[query] @ vectors[neighbour], abs=1e-12
        )
        hits_by_query[query].append((-score, neighbour))
    assert all(hits == sorted(set(hits)) for hits in hits_by_query.values())
    return {
        query: [neighbour for _, neighbour in hits]
        for query, hits in hits_by_query.items()
    }


def share_found(actual: dict, expected: dict) -> float:
    assert {query: len(ids) for query, ids in actual.items()} == {
        query: len(ids) for query, ids in expected.items()
    }
    return np.mean(
        [
            neighbour in actual[query]
            for query in expected
            for neighbour in expected[query]
        ]
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    pivot_lists = np.array([rng.permutation(30)[:6] for _ in range(50)])
    ranks = np.full((50, 30), 6)
    np.put_along_axis(ranks, pivot_lists, np.arange(6), axis=1)
    assert (
        InvertedIndex(pivot_lists, 30).footrule(pivot_lists[7]).tolist()
        == np.abs(ranks - ranks[7]).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.7])
def test_recall_is_high_across_shards_and_blocks_regardless_of_vector_norms(
    spark, spread_of_lengths
):
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(
            rng.normal(size=(6000, 48)) * rng.lognormal(0, spread_of_lengths, (6000, 1))
        )
    )
    df = frame_from_rows(spark, SCHEMA, vectors.items())
    index = PermutationIndex.build(df, shard_size=3500)
    queries = df.filter("vec_id < 30")
    approx_df, exact_df = (
        index.search(queries, 20, exact, block_size=12) for exact in (False, True)
    )
    expected = exact_neighbours(vectors, range(30), 20)
    assert validate_neighbour_lists(exact_df.collect(), vectors) == expected
    assert (
        recall(approx_df, exact_df)
        == share_found(validate_neighbour_lists(approx_df.collect(), vectors), expected)
        > 0.95
    )


@pytest.mark.parametrize(("group_size", "noise"), [(200, 0.0), (50, 0.0), (50, 0.02)])
def test_recall_is_high_with_clusters_of_duplicate_vectors(spark, group_size, noise):
    rng = np.random.default_rng(4)
    n_rows = 8000
    n_queries = 100
    duplicates = np.repeat(
        rng.normal(size=(n_rows // group_size, 48)), group_size, axis=0
    )
    matrix = np.vstack(
        [
            duplicates + rng.normal(0, noise, duplicates.shape),
            rng.normal(size=(n_queries, 48)),
        ]
    )
    df = frame_from_rows(
        spark, SCHEMA, enumerate(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    index = PermutationIndex.build(df.filter(df.vec_id < n_rows))
    queries = df.filter(df.vec_id >= n_rows)
    assert (
        recall(index.search(queries, 20), index.search(queries, 20, exact=True)) > 0.93
    )


def test_recall_is_high_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(5)
    matrix = rng.exponential(size=(8000, 48)) * rng.lognormal(0, 0.5, (8000, 1))
    df = frame_from_rows(spark, SCHEMA, enumerate(matrix))
    vectors = dict(enumerate(matrix))
    result_df = PermutationIndex.build(df).search(df.filter("vec_id < 40"), 20)
    assert (
        share_found(
            validate_neighbour_lists(result_df.collect(), vectors),
            exact_neighbours(vectors, range(40), 20),
        )
        > 0.99
    )


def test_identical_vectors_return_smallest_ids_excluding_query(spark):
    df = frame_from_rows(spark, SCHEMA, ((i, [1.0, 2.0]) for i in range(200)))
    result_df = PermutationIndex.build(df).search(df.filter("vec_id = 1"), 3)
    assert sorted(result_df.collect()) == [(1, 1, 0, 5), (1, 2, 2, 5), (1, 3, 3, 5)]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    distinct = np.random.default_rng(3).normal(size=(900, 8))
    vectors = {i: 3 * distinct[0] if i % 3 == 0 else distinct[i] for i in range(900)}
    df = frame_from_rows(spark, SCHEMA, vectors.items())
    result_df = PermutationIndex.build(df, shard_size=500).search(
        df.filter("vec_id in (3, 600)"), 5
    )
    assert validate_neighbour_lists(result_df.collect(), vectors) == {
        3: [0, 6, 9, 12, 15],
        600: [0, 3, 6, 9, 12],
    }


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [4.0]),
        (3, [-9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    base_df = frame_from_rows(
        spark,
        SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])],
    )
    df = with_conflicting_columns(base_df, "vector", "pivots", "block", "rank")
    result_df = (
        PermutationIndex.build(df)
        .search(df, 20)
        .orderBy("query_id", "rank")
        .drop("rank")
    )
    assert result_df.collect() == [
        (1, 3, 4),
        (1, 2, -2),
        (2, 1, -2),
        (2, 3, -8),
        (3, 1, 4),
        (3, 2, -8),
    ]


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df, single_row_df = (
        frame_from_rows(spark, SCHEMA, rows) for rows in ([], [(1, [1.0])])
    )
    assert PermutationIndex.build(empty_df).search(single_row_df, 3).collect() == []
    index = PermutationIndex.build(single_row_df)
    assert (
        index.search(empty_df, 3).collect()
        == index.search(single_row_df, 3).collect()
        == []
    )


def test_nearest_neighbours_job_has_high_recall(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    actual = validate_neighbour_lists(
        jobs.nearest_neighbours(spark, sample_dir).collect(), vectors
    )
    assert (
        share_found(
            actual, exact_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20)
        )
        > 0.95
    )
