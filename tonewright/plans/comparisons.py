"""Jobs that compare classifiers by quality and run time on the training and test reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewright.frames import frame_from_rows
from tonewright.operators.corpus import labelled_corpus
from tonewright.operators.evaluation.curves import curve_areas
from tonewright.operators.experiments import comparison, costs
from tonewright.operators.experiments.resumable import resume_comparison
from tonewright.operators.features.kinds import TERM_COUNTS, TFIDF
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import FOREST, LOGISTIC, NAIVE_BAYES, SVM
from tonewright.operators.models.naive_bayes import score_log_odds
from tonewright.operators.sampling import train_test_split
from tonewright.plans.inputs import read_corpora, read_train_corpus
from tonewright.sources.reports import METRICS
from tonewright.sources.scratch import new_scratch_path, stored
from tonewright.sources.tables import read_table, read_texts


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four classifiers on two feature types, returning 16 rows of test metrics and run times."""
    return comparison.compare_models(*read_corpora(spark, data_dir))


def logistic_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for logistic regression on term counts."""
    return _run_single_experiment(spark, data_dir, LOGISTIC, TERM_COUNTS)


def logistic_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for logistic regression on hashed TF-IDF."""
    return _run_single_experiment(spark, data_dir, LOGISTIC, TFIDF)


def forest_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for the random forest on term counts."""
    return _run_single_experiment(spark, data_dir, FOREST, TERM_COUNTS)


def forest_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for the random forest on hashed TF-IDF."""
    return _run_single_experiment(spark, data_dir, FOREST, TFIDF)


def svm_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for the linear SVM on term counts."""
    return _run_single_experiment(spark, data_dir, SVM, TERM_COUNTS)


def svm_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for the linear SVM on hashed TF-IDF."""
    return _run_single_experiment(spark, data_dir, SVM, TFIDF)


def naive_bayes_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for naive Bayes on term counts."""
    return _run_single_experiment(spark, data_dir, NAIVE_BAYES, TERM_COUNTS)


def naive_bayes_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test PR AUC, ROC AUC and run time for naive Bayes on hashed TF-IDF."""
    return _run_single_experiment(spark, data_dir, NAIVE_BAYES, TFIDF)


def compare_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the comparison after three experiments, then resume it from the checkpoint."""
    checkpoint_path = new_scratch_path(spark, "comparison")
    resume_comparison(
        *read_corpora(spark, data_dir), checkpoint_path, max_experiments=3
    )
    return resume_comparison(*read_corpora(spark, data_dir), checkpoint_path)


def phase_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each experiment's timings: one row per phase, with its fraction of the total run time."""
    return comparison.measure_phase_timings(*read_corpora(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's metrics and run time using 10%, 30% and 100% of the training reviews."""
    return costs.compute_learning_curve(*read_corpora(spark, data_dir))


def forest_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the random forest's metrics and run time with 50 or 100 trees of depth 4 or 6."""
    return costs.sweep_forest_size(*read_corpora(spark, data_dir))


def solver_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the objective of both linear models after each iteration, to help choose an iteration limit."""
    return costs.measure_solver_convergence(read_train_corpus(spark, data_dir))


def naive_bayes_joined_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on toxicity detection, joining the documents to a separate labels table."""
    labelled_df = read_texts(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    train_df, test_df = train_test_split(
        labelled_corpus(labelled_df, "doc_id", col("toxic")), key="id"
    )
    with stored(score_log_odds(build_vocabulary(train_df), test_df)) as scores:
        auc_metrics = curve_areas(scores).first()
    rows = (
        (NAIVE_BAYES, TERM_COUNTS, metric, auc_metrics[metric]) for metric in METRICS
    )
    return frame_from_rows(
        spark, "model string, feature string, metric string, values double", rows
    )


def _run_single_experiment(
    spark: SparkSession, data_dir: str, model: str, feature: str
) -> DataFrame:
    results = comparison.run_experiments(
        *read_corpora(spark, data_dir), [comparison.Experiment(model, feature)]
    )
    return comparison.report(spark, results)
