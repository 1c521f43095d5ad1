"""Jobs that fit feature extractors on the training reviews, apply them and profile the features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer, isnotnull

from tonewright.frames import union_with_source
from tonewright.functions.vectors import entries
from tonewright.operators.corpus import with_terms
from tonewright.operators.features import hashing, profile, vocabulary
from tonewright.operators.features.counts import explode_vectors, term_counts
from tonewright.plans.inputs import read_corpora, read_feed_terms, read_train_corpus
from tonewright.sources.tables import read_texts

COVERAGE_SIZES = (100, 1_000, 5_000, 20_000)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent training terms that occur in at least five reviews."""
    return vocabulary.build_vocabulary(read_train_corpus(spark, data_dir)).to_frame(
        spark
    )


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts for each feed review using the training vocabulary."""
    train_vocabulary = vocabulary.build_vocabulary(read_train_corpus(spark, data_dir))
    vectors = train_vocabulary.transform(read_feed_terms(spark, data_dir))
    counts = vectors.select("review_id", inline_outer(entries("features")))
    return train_vocabulary.with_term(counts).select(
        "review_id", "idx", "term", "value"
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies over 20,000 hash buckets for each training text, regardless of its label."""
    vectors = hashing.hashing_tf(
        with_terms(read_texts(spark, data_dir, "train_reviews"))
    )
    return vectors.select("review_id", inline_outer(entries("counts"))).filter(
        isnotnull("idx")
    )


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hash bucket's document frequency and IDF weight from the training reviews."""
    return hashing.fit_idf(read_train_corpus(spark, data_dir)).to_frame(spark)


def apply_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed review's hashed term counts and TF-IDF values, using the training IDF weights."""
    idf = hashing.fit_idf(read_train_corpus(spark, data_dir))
    return hashing.apply_idf(read_feed_terms(spark, data_dir), idf, ["review_id"])


def tf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled term counts for both splits using the training vocabulary, one row per vector entry."""
    _, train, test = vocabulary.tf_features(*read_corpora(spark, data_dir))
    return _compute_labelled_features(train, test)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, hashed TF-IDF for both splits using the training IDF, one row per vector entry."""
    _, train, test = hashing.tfidf_features(*read_corpora(spark, data_dir))
    return _compute_labelled_features(train, test)


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile collisions between training terms in each hash bucket."""
    return profile.profile_hash_collisions(read_train_corpus(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token coverage and count texts with no in-vocabulary terms, per split and vocabulary size."""
    train, test = read_corpora(spark, data_dir)
    train_vocabulary = vocabulary.Vocabulary.from_counts(
        term_counts(train), max(COVERAGE_SIZES)
    )
    return union_with_source(
        "side",
        train=profile.compute_vocabulary_coverage(
            train_vocabulary, train, COVERAGE_SIZES
        ),
        test=profile.compute_vocabulary_coverage(
            train_vocabulary, test, COVERAGE_SIZES
        ),
    ).select(
        "max_size",
        "side",
        "vocab_size",
        "occurrences",
        "known",
        "coverage",
        "empty_docs",
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20,000 most frequent training terms, using sketches to avoid counting the long tail."""
    return profile.estimate_vocabulary(read_train_corpus(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in the training reviews, the test reviews and their union."""
    return profile.estimate_distinct_terms(*read_corpora(spark, data_dir))


def _compute_labelled_features(train: DataFrame, test: DataFrame) -> DataFrame:
    columns = ["id", "label"]
    features = union_with_source(
        "side",
        train=explode_vectors(train, columns),
        test=explode_vectors(test, columns),
    )
    return features.withColumnRenamed("id", "review_id")
