import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tonewright.frames import frame_from_columns, frame_from_rows
from tonewright.llm import SimHash, drop_near_duplicates, jobs, near_duplicate_groups
from tonewright.llm.dedup.components import connected_components
from tonewright.llm.dedup.simhash import bucket_masks, fingerprint_components

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " and one more"]),
    *((100 + i, f"{generate_text(1, 900)} ending {i}") for i in range(30)),
    (200, generate_text(2, 50)),
    (200, generate_text(2, 50)),
    (200, generate_text(3, 50)),
    (-5, generate_text(3, 50).upper()),
    (None, generate_text(2, 50)),
    (None, generate_text(4, 50)),
]


def test_fingerprints_and_groups_match_brute_force_for_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "fingerprint", "component_id", "root"
    )
    actual = Counter(
        (row[0], row[1] % 2**64, row[2])
        for row in near_duplicate_groups(docs).collect()
    )
    assert actual == brute_force.near_duplicate_groups(ROWS)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    component_ids = {
        component for _, _, component in brute_force.near_duplicate_groups(ROWS)
    }
    assert Counter(row.doc_id for row in rows) == Counter(component_ids)
    assert [(row.text, row.fingerprint) for row in rows if row.doc_id == 200] == [
        (generate_text(2, 50), "theirs")
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_match_brute_force_with_skewed_buckets_and_long_chains(spark):
    rng = random.Random(5)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], 4))
    fingerprints = {
        value - 2**63
        for value in [
            *chain,
            *(flip_random_bits(0, rng.randint(2, 6)) for _ in range(600)),
        ]
    }
    fingerprints_df = frame_from_columns(spark, "fingerprint long", list(fingerprints))
    roots = brute_force.find_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    )
    actual = sorted(
        map(
            tuple,
            fingerprint_components(fingerprints_df, SimHash(part_size=40)).collect(),
        )
    )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("n_fingerprints", [10**3, 10**8, 10**11, 10**13])
def test_bucket_masks_tolerate_any_four_bit_difference_at_every_scale(n_fingerprints):
    masks = bucket_masks(4, n_fingerprints)
    rng = random.Random(1)
    for _ in range(3000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)
    assert (
        n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 4096
    )


def test_connected_components_merge_across_small_arrow_batches(spark):
    nodes = random.Random(2).sample(range(1000), 40)
    paths = [nodes[:25], nodes[25:]]
    edges = [
        (max(pair), min(pair))
        for path in paths
        for pair in brute_force.sliding_windows(path, 2)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        actual = connected_components(
            frame_from_rows(spark, "node long, root long", edges)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, actual)) == sorted(
        (n, min(path)) for path in paths for n in path if n != min(path)
    )


def test_near_duplicates_job_matches_pairwise_comparison(
    spark, sample_dir, sample_texts
):
    expected = {
        (i, f"{value:016x}", group)
        for i, value, group in brute_force.near_duplicate_groups(sample_texts)
    }
    assert Counter(
        map(tuple, jobs.near_duplicates(spark, sample_dir).collect())
    ) == Counter(expected)
