"""Jobs that train classifiers on term counts, inspect them and score reviews."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tonewright.frames import frame_from_columns
from tonewright.operators.features.kinds import TermCountFeatures
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models import forest, linear, naive_bayes
from tonewright.operators.models.catalog import Fit
from tonewright.operators.models.store import ModelSet
from tonewright.operators.models.updates import StoredNaiveBayes
from tonewright.plans.inputs import read_corpora, split_into_batches, read_train_corpus
from tonewright.sources.scratch import checkpoint_table, new_scratch_path
from tonewright.sources.tables import read_table

INTERCEPT_IDX = -1


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return each term's coefficient and feature standard deviation.

    The row with ``idx`` -1 is the intercept.
    """
    return _fit_coefficients(read_train_corpus(spark, data_dir), linear.fit_logistic)


def fit_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM and return each term's coefficient and feature standard deviation.

    The row with ``idx`` -1 is the intercept.
    """
    return _fit_coefficients(read_train_corpus(spark, data_dir), linear.fit_svm)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 shallow trees and return its nodes. Leaves have no ``term`` or ``threshold``."""
    with TermCountFeatures().fit_vectors(read_train_corpus(spark, data_dir)) as (
        vocabulary,
        vectors,
    ):
        nodes = forest.fit_forest(vectors, vocabulary).to_frame(spark)
    return vocabulary.with_term(nodes, "left").select(
        "tree",
        "node",
        "term",
        "threshold",
        col("n_rows").cast("double"),
        (col("n_good") / col("n_rows")).alias("good_share"),
    )


def forest_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms the random forest splits on by their share of the total impurity decrease."""
    with TermCountFeatures().fit_vectors(read_train_corpus(spark, data_dir)) as (
        vocabulary,
        vectors,
    ):
        importances = forest.fit_forest(vectors, vocabulary).importance(spark)
    return vocabulary.with_term(importances).select(
        "rank", "term", "importance", "n_splits", "n_trees"
    )


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes and return the count and log likelihood per term and class, with the class log prior."""
    vocabulary = build_vocabulary(read_train_corpus(spark, data_dir))
    return vocabulary.with_term(
        naive_bayes.fit_naive_bayes(vocabulary).to_frame(spark)
    ).select(
        "term",
        "label",
        col("feature_sum").cast("bigint").alias("term_count"),
        "log_likelihood",
        "log_prior",
    )


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes log-odds, positive-class probability and predicted class for each test review."""
    train, test = read_corpora(spark, data_dir)
    return naive_bayes.classify(build_vocabulary(train), test).select(
        col("id").alias("review_id"),
        "label",
        col("margin").alias("log_odds"),
        "score",
        "prediction",
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test review's top three terms by absolute contribution to its naive Bayes log-odds."""
    train, test = read_corpora(spark, data_dir)
    return naive_bayes.explain_predictions(
        build_vocabulary(train), test
    ).withColumnRenamed("id", "review_id")


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the four classifiers, then score the review feed and checkpoint the results."""
    model_dir = new_scratch_path(spark, "models")
    ModelSet.fit(read_train_corpus(spark, data_dir)).save(spark, model_dir)
    scores = ModelSet.load(spark, model_dir).score_feed(
        read_table(spark, data_dir, "review_feed")
    )
    return checkpoint_table(scores, "scored-reviews")


def naive_bayes_update(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Store the training counts, incrementally merge the label feed in arrival order, and return the model."""
    stored_model = StoredNaiveBayes(spark, new_scratch_path(spark, "naive-bayes"))
    stored_model.add_corpus(read_train_corpus(spark, data_dir))
    reviews = read_table(spark, data_dir, "review_feed")
    for label_batch in split_into_batches(
        read_table(spark, data_dir, "label_feed"), unix_micros("received_at"), batches
    ):
        stored_model.add_verdicts(label_batch, reviews)
    vocabulary = stored_model.vocabulary()
    return frame_from_columns(
        spark,
        "term string, bad_count bigint, good_count bigint, log_ratio double",
        vocabulary.terms,
        vocabulary.counts.bad,
        vocabulary.counts.good,
        naive_bayes.fit_naive_bayes(vocabulary).weights,
    )


def _fit_coefficients(train: DataFrame, fit: Fit) -> DataFrame:
    with TermCountFeatures().fit_vectors(train) as (vocabulary, vectors):
        std = linear.feature_std(vectors)
        model = fit(vectors, vocabulary)
    return frame_from_columns(
        train.sparkSession,
        "idx int, term string, feature_std double, weight double",
        np.arange(INTERCEPT_IDX, len(vocabulary)),
        [None, *vocabulary.terms],
        [None, *std],
        [model.intercept, *model.weights],
    )
