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
from tonewright.llm import jobs, remove_repeated_passages

COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def test_merges_overlapping_windows_and_keeps_them_in_first_document(spark):
    rows = [(3, "x a b c d y b c d"), (1, "a b c d a b c"), (2, "q r s"), (4, "d y b")]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), window=3).collect()
    }
    assert [results_by_id[i].kept_text for i in (1, 2, 3, 4)] == [
        "a b c d a b c",
        "q r s",
        "x y",
        "",
    ]
    assert [tuple(interval) for interval in results_by_id[3].removed] == [
        (1, 5),
        (6, 9),
    ]


@pytest.mark.parametrize(("window", "buffer_size"), [(1, 10), (6, 10), (6, 2**20)])
def test_random_texts_with_duplicate_and_null_ids_match_brute_force(
    spark, window, buffer_size
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(150)
    ] + 2 * EDGE_CASE_TEXTS
    rows = [
        (rng.choice([None, -(2**63), 2**63 - 1, *range(60)]), text) for text in texts
    ]
    rows += rows[:10]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows).repartition(5), window, buffer_size=buffer_size
    )
    assert Counter(
        map(tuple, deduplicated_df.select(COLUMNS).collect())
    ) == brute_force.remove_repeated_windows(rows, window)


def test_removes_duplicate_at_end_of_long_text_and_preserves_other_columns(spark):
    passage = generate_text(7, 60)
    rows = [(1, passage), (2, f"{LONG_TEXT} {passage} end"), (3, generate_text(7, 49))]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "n_words", "pack")
    )
    actual = (
        deduplicated_df.orderBy("doc_id")
        .select("n_words", "n_removed", "hashes", "id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (n_words, n_removed, "theirs", "theirs")
        for n_words, n_removed in ((60, 0), (120_061, 60), (49, 0))
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (*row[:3], brute_force.sha256_hex(row[3]))
        for row in brute_force.remove_repeated_windows(sample_texts, 50)
    ]
    assert (
        sorted(map(tuple, jobs.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
