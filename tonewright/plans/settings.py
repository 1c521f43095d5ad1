"""Model selection, hyperparameter tuning and preprocessing ablations."""

from pyspark.sql import DataFrame, SparkSession

from tonewright.operators.experiments import ablations, tuning
from tonewright.operators.models.linear import fit_logistic, fit_svm
from tonewright.operators.sampling import train_test_split
from tonewright.plans.inputs import read_corpora, read_train_corpus
from tonewright.sources.tables import read_texts


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select among the eight experiments on a 70/30 split, without using the test set."""
    return tuning.run_holdout_validation(read_train_corpus(spark, data_dir))


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation of logistic regression and naive Bayes on the training set."""
    return tuning.cross_validate(read_train_corpus(spark, data_dir))


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic regression regularization strength on a 70/30 split of the training set."""
    return tuning.sweep_regularization(
        read_train_corpus(spark, data_dir), (0.02, 0.2, 2.0), fit_logistic
    )


def svm_regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the linear SVM regularization strength on a 70/30 split of the training set."""
    return tuning.sweep_regularization(
        read_train_corpus(spark, data_dir), (0.1, 1.0, 10.0), fit_svm
    )


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes with additive smoothing of 0.1 to 100 on a 70/30 split of the training set."""
    return ablations.sweep_smoothing(
        *train_test_split(read_train_corpus(spark, data_dir), key="id")
    )


def min_doc_freq_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes with a minimum document frequency of 1 to 125 on a 70/30 split of the training set."""
    return ablations.sweep_min_doc_freq(
        *train_test_split(read_train_corpus(spark, data_dir), key="id")
    )


def feature_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes with 200 to 200,000 vocabulary terms or hash buckets."""
    return ablations.sweep_feature_width(*read_corpora(spark, data_dir))


def stopword_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes with all stop words removed, with negations kept, and with none removed."""
    return ablations.run_stopword_ablation(
        *read_corpora(spark, data_dir, stop_words=())
    )


def parse_mode_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes with plain comma splitting and with quote-aware CSV parsing."""
    train, test = (
        read_texts(spark, data_dir, table) for table in ("train_lines", "test_lines")
    )
    return ablations.run_parse_mode_ablation(train, test)


def title_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on review text, on titles, and on both. No other job reads the titles."""
    train, test = (
        read_texts(spark, data_dir, table)
        for table in ("train_reviews", "test_reviews")
    )
    return ablations.run_title_ablation(train, test)
