import pytest
from pyspark.ml.feature import CountVectorizer

from tests.support import brute_force, made_up
from tonewright.operators.features.counts import UnusableCorpusError
from tonewright.operators.features.vocabulary import (
    MAX_VOCABULARY_SIZE,
    build_vocabulary,
    tf_features,
)


def collect_dense_features(vectors):
    return [row.features.toArray().tolist() for row in vectors.orderBy("id").collect()]


def test_counts_match_hand_computed_values(spark):
    train, test = (
        made_up.create_corpus(spark, rows)
        for rows in (made_up.TINY_TRAIN, made_up.TINY_TEST)
    )
    vocabulary, train_vectors, test_vectors = tf_features(train, test, min_doc_freq=2)
    assert vocabulary.to_frame(spark).collect() == [
        (0, "bad", 3, 2),
        (1, "great", 3, 2),
        (2, "price", 3, 3),
        (3, "sound", 3, 3),
        (4, "good", 2, 2),
    ]
    assert collect_dense_features(train_vectors)[4:] == [
        [2, 0, 1, 0, 1],
        [0, 0, 0, 0, 0],
    ]
    assert collect_dense_features(test_vectors) == [
        [0, 1, 1, 0, 0],
        [1, 0, 0, 1, 0],
        [0, 0, 0, 0, 0],
        [0, 0, 0, 1, 0],
    ]


@pytest.mark.parametrize(
    ("size", "min_doc_freq", "partitions"), [(30, 5, 1), (120, 2, 13), (10_000, 1, 4)]
)
def test_cutoff_and_tie_breaking_are_independent_of_partitioning(
    train, size, min_doc_freq, partitions
):
    expected = brute_force.vocabulary(
        [row.terms for row in train.collect()], size, min_doc_freq
    )
    assert (
        build_vocabulary(train.repartition(partitions), size, min_doc_freq).terms
        == expected
    )


def test_terms_match_mllib_count_vectorizer(train):
    mllib_model = CountVectorizer(inputCol="terms", vocabSize=20_000, minDF=5).fit(
        train
    )
    assert set(build_vocabulary(train).terms) == set(mllib_model.vocabulary)


def test_truncated_vocabulary_matches_vocabulary_built_at_that_size(spark, train):
    truncated = build_vocabulary(train).narrowed(10)
    expected = build_vocabulary(train, 10)
    assert truncated.to_frame(spark).collect() == expected.to_frame(spark).collect()


@pytest.mark.parametrize("rows", [made_up.TINY_TRAIN, [("1", "often " * 50)], []])
def test_empty_vocabulary_raises_clear_error(spark, rows):
    with pytest.raises(
        UnusableCorpusError,
        match=f"no term occurs in 5 or more of the {len(rows)} training rows",
    ):
        build_vocabulary(made_up.create_corpus(spark, rows))


def test_rejects_vocabulary_too_large_to_broadcast(train):
    with pytest.raises(ValueError, match="hash wider features"):
        build_vocabulary(train, MAX_VOCABULARY_SIZE + 1)
