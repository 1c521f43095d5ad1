import hashlib
import math

import pytest

from tests.support.results import collect_sorted_rows
from tonewright.operators.sampling import (
    split_by_key,
    preview,
    random_split,
    train_test_split,
)


def test_hash_bucket_depends_only_on_key(spark):
    for key, bucket, split in split_by_key(
        spark.range(-50, 50).repartition(5), "id"
    ).collect():
        assert (
            bucket
            == int(hashlib.md5(f"2018:{key}".encode()).hexdigest()[:8], 16) % 10_000
        )
        assert split == ("train" if bucket < 7_000 else "validation")


@pytest.mark.parametrize("key", [None, "id", "text"])
def test_splits_are_disjoint_and_complete_even_with_null_keys(spark, key):
    df = spark.range(2_000).selectExpr("id", "nullif(string(id % 400), '0') AS text")
    train, validation = (
        [row.id for row in split_df.collect()]
        for split_df in train_test_split(df, key=key)
    )
    assert sorted(train + validation) == list(range(2_000))
    assert len(train) == pytest.approx(1_400, abs=150)


def test_text_key_keeps_duplicates_in_same_split(spark):
    train, validation = train_test_split(
        spark.range(500).selectExpr("string(id % 50) AS text"), key="text"
    )
    assert train.intersect(validation).isEmpty()


def test_random_split_is_uniform_across_id_ranges(spark):
    split_df = random_split(spark.range(0, 40_000, 1, 3))
    for _, n_train in (
        split_df.filter("side = 'train'")
        .groupBy((split_df.id / 4_000).cast("int"))
        .count()
        .collect()
    ):
        assert abs(n_train - 2_800) <= 5 * math.sqrt(0.21 * 4_000)


def test_random_split_depends_on_seed_but_not_on_order_within_partitions(spark):
    ascending_df = spark.range(0, 300, 1, 1)
    descending_df = spark.range(299, -1, -1, 1)
    assert collect_sorted_rows(random_split(ascending_df)) == collect_sorted_rows(
        random_split(descending_df)
    )
    assert collect_sorted_rows(random_split(ascending_df)) != collect_sorted_rows(
        random_split(ascending_df, seed=1)
    )


def test_train_test_split_matches_random_split(spark):
    df = spark.range(0, 300, 1, 3)
    assert collect_sorted_rows(train_test_split(df)[0]) == collect_sorted_rows(
        random_split(df).filter("side = 'train'").drop("side")
    )


def test_preview_returns_first_rows_up_to_limit(spark):
    assert collect_sorted_rows(
        preview(spark.range(100).repartition(7), 2, order_by="id")
    ) == [(0,), (1,)]
    assert preview(spark.range(3)).count() == 3
