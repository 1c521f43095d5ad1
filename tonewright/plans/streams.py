"""Streaming job entry points. Each processes all available input, then stops."""

from pyspark.sql import DataFrame, SparkSession

from tonewright.operators.corpus import labelled_corpus
from tonewright.operators.features.kinds import TermCountFeatures
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.linear import fit_logistic
from tonewright.operators.models.naive_bayes import fit_naive_bayes
from tonewright.plans.inputs import read_train_corpus
from tonewright.sources.scratch import new_scratch_path
from tonewright.sources.tables import stream_table
from tonewright.streaming.monitoring import DailyAccuracyStream, UnknownTermsStream
from tonewright.streaming.scoring import ProductSentimentStream, ScoreStream
from tonewright.streaming.training import (
    CorpusStream,
    HashedIdfStream,
    VocabularyStream,
)


def stream_prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of training lines and return both prepared and quarantined rows."""
    job = CorpusStream(spark, new_scratch_path(spark, "corpus-stream"))
    job.catch_up(stream_table(spark, data_dir, "train_lines"))
    return job.stored().rows.select("line_id", "status", "label", "text")


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count terms in the training reviews and return the current vocabulary."""
    job = VocabularyStream(spark, new_scratch_path(spark, "vocabulary-stream"))
    job.catch_up(
        labelled_corpus(stream_table(spark, data_dir, "train_reviews"), "review_id")
    )
    return job.vocabulary().to_frame(spark)


def stream_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hash bucket counts from the training stream and return the current TF-IDF naive Bayes model."""
    job = HashedIdfStream(spark, new_scratch_path(spark, "naive-bayes-stream"))
    job.catch_up(
        labelled_corpus(stream_table(spark, data_dir, "train_reviews"), "review_id")
    )
    idf = job.idf()
    model = fit_naive_bayes(idf).to_frame(spark).join(idf.to_frame(spark), "idx")
    return model.select(
        "label", "idx", "idf", "feature_sum", "log_likelihood", "log_prior"
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the review feed with logistic regression and return each review's stored score."""
    with TermCountFeatures().fit_vectors(read_train_corpus(spark, data_dir)) as (
        vocabulary,
        vectors,
    ):
        model = fit_logistic(vectors, vocabulary)
    job = ScoreStream(spark, new_scratch_path(spark, "score-stream"), vocabulary, model)
    job.catch_up(stream_table(spark, data_dir, "review_feed"))
    return job.scores()


def stream_product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's reviews and positive naive Bayes predictions per product and day."""
    vocabulary = build_vocabulary(read_train_corpus(spark, data_dir))
    job_dir = new_scratch_path(spark, "sentiment-stream")
    job = ProductSentimentStream(
        spark, job_dir, vocabulary, fit_naive_bayes(vocabulary)
    )
    job.catch_up(stream_table(spark, data_dir, "review_feed"))
    return job.counts()


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match naive Bayes predictions for the feed with delayed ground-truth labels and return daily accuracy."""
    vocabulary = build_vocabulary(read_train_corpus(spark, data_dir))
    job_dir = new_scratch_path(spark, "accuracy-stream")
    job = DailyAccuracyStream(spark, job_dir, vocabulary, fit_naive_bayes(vocabulary))
    job.catch_up(
        stream_table(spark, data_dir, "review_feed"),
        stream_table(spark, data_dir, "label_feed"),
    )
    return job.accuracy()


def stream_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review feed's daily out-of-vocabulary rate against the training vocabulary."""
    vocabulary = build_vocabulary(read_train_corpus(spark, data_dir))
    job = UnknownTermsStream(
        spark, new_scratch_path(spark, "unknown-terms-stream"), vocabulary
    )
    job.catch_up(stream_table(spark, data_dir, "review_feed"))
    return job.unknown_shares()
