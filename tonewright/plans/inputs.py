"""Readers that load tables from a data directory and prepare them for the operators."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewright.functions.text import STOP_WORDS
from tonewright.operators.corpus import get_deduplicated_review_terms, labelled_corpus
from tonewright.operators.evaluation.curves import filter_valid_scores
from tonewright.sources.tables import read_table, read_texts


def read_train_corpus(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Read the valid training reviews as a corpus, including ``product_id``."""
    reviews = read_texts(spark, data_dir, "train_reviews")
    return labelled_corpus(
        reviews, "review_id", stop_words=stop_words, keep=["product_id"]
    )


def read_test_corpus(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Read the valid test reviews as a corpus, including ``product_id``."""
    reviews = read_texts(spark, data_dir, "test_reviews")
    return labelled_corpus(
        reviews, "review_id", stop_words=stop_words, keep=["product_id"]
    )


def read_corpora(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Read the training and test corpora."""
    return read_train_corpus(spark, data_dir, stop_words), read_test_corpus(
        spark, data_dir, stop_words
    )


def read_feed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the review feed, and extract each review's ``terms``."""
    return get_deduplicated_review_terms(read_table(spark, data_dir, "review_feed"))


def read_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of previous model runs."""
    return read_table(spark, data_dir, "model_runs")


def read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores of previous runs, keeping only rows that are valid for evaluation."""
    return filter_valid_scores(read_table(spark, data_dir, "run_scores"))


def split_into_batches(
    df: DataFrame, batch_key: Column, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-width ranges of ``batch_key``, which must be a non-null integer."""
    lower, upper = df.agg(F.min(batch_key), F.max(batch_key)).first()
    if lower is None:
        return []
    step = (upper - lower) // n_batches + 1
    return [
        df.filter(batch_key.between(start, min(start + step - 1, upper)))
        for start in range(lower, upper + 1, step)
    ]
