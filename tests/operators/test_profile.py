from collections import Counter

import pytest

from tests.support import made_up
from tests.support.results import collect_sorted_rows
from tonewright.frames import frame_from_columns
from tonewright.operators.features.profile import (
    estimate_distinct_terms,
    estimate_vocabulary,
)
from tonewright.plans.inputs import read_corpora


def occurrences(corpus):
    return Counter(term for row in corpus.collect() for term in row.terms)


def assert_frequent_terms(actual, true_counts, size, error):
    terms = [row.term for row in actual]
    assert [row.idx for row in actual] == list(range(min(size, len(true_counts))))
    assert actual == sorted(actual, key=lambda row: (-row.term_count, row.term))
    assert len(true_counts.keys() & terms) == len(terms)
    assert max(abs(row.term_count - true_counts[row.term]) for row in actual) <= error
    max_omitted_count = max(
        (true_counts[term] for term in true_counts.keys() - terms), default=0
    )
    assert max_omitted_count <= min(true_counts[term] for term in terms) + 2 * error


def test_frequent_term_estimates_stay_within_error_bound(spark, sample_dir):
    corpus, _ = read_corpora(spark, sample_dir)
    true_counts = occurrences(corpus)
    assert_frequent_terms(
        estimate_vocabulary(corpus).collect(),
        true_counts,
        20_000,
        true_counts.total() / 200_000,
    )


@pytest.mark.parametrize("size", [20, 15_000])
def test_sketch_overflow_still_fills_vocabulary(spark, sample_dir, size):
    corpus, _ = read_corpora(spark, sample_dir)
    true_counts = occurrences(corpus)
    sketch_capacity = 500
    actual = estimate_vocabulary(corpus, size, sketch_capacity).collect()
    assert_frequent_terms(
        actual, true_counts, size, true_counts.total() / sketch_capacity
    )


def test_long_tail_sketch_overflow_fills_vocabulary_in_single_pass(spark):
    n_rows, sketch_capacity = 60_000, 300
    # One term is frequent throughout, one only at the very end, and all others occur once.
    documents = [
        ["early", f"rare{i}", *["late"] * (i >= n_rows - 900)] for i in range(n_rows)
    ]
    corpus = frame_from_columns(spark, "terms array<string>", documents).coalesce(2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    actual = estimate_vocabulary(
        corpus.mapInArrow(count_rows, corpus.schema), 250, sketch_capacity
    ).collect()
    true_counts = Counter(term for terms in documents for term in terms)
    assert_frequent_terms(
        actual, true_counts, 250, true_counts.total() / sketch_capacity
    )
    assert [row[1:] for row in actual[:2]] == [("early", n_rows), ("late", 900)]
    assert rows_read.value == n_rows


def test_vocabulary_estimate_is_exact_for_low_cardinality_corpus(spark, train):
    assert_frequent_terms(
        estimate_vocabulary(train).collect(), occurrences(train), 20_000, error=0
    )
    assert estimate_vocabulary(made_up.create_corpus(spark, [("1", "the")])).isEmpty()


def test_distinct_term_count_is_approximate_and_other_counts_are_exact(
    spark, sample_dir
):
    train, test = read_corpora(spark, sample_dir)
    splits = {"train": train, "test": test, "both": train.union(test)}
    actual = estimate_distinct_terms(train, test).collect()
    assert {row.side for row in actual} == splits.keys()
    for row in actual:
        true_counts = occurrences(splits[row.side])
        assert (row.n_docs, row.occurrences) == (
            splits[row.side].count(),
            true_counts.total(),
        )
        assert row.distinct_terms == pytest.approx(len(true_counts), rel=0.03)


def test_split_without_terms_or_rows_reports_zero_counts(spark):
    actual_df = estimate_distinct_terms(
        made_up.create_corpus(spark, [("1", "the"), ("2", "")]),
        made_up.create_corpus(spark, []),
    )
    assert collect_sorted_rows(actual_df) == [
        ("both", 2, 0, 0),
        ("test", 0, 0, 0),
        ("train", 2, 0, 0),
    ]
