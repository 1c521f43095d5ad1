"""Evaluation and reporting jobs for logged runs, plus per-slice naive Bayes metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, least, length, size

from tonewright.frames import union_with_source
from tonewright.operators.evaluation import (
    binned,
    calibration,
    curves,
    decisions,
    run_log,
)
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import SVM
from tonewright.operators.models.naive_bayes import score_log_odds
from tonewright.plans.inputs import (
    read_corpora,
    split_into_batches,
    read_logged_runs,
    read_logged_scores,
)
from tonewright.sources import reports
from tonewright.sources.scratch import checkpoint_table, new_scratch_path

RUN_KEY_COLUMNS = ("run_id",)


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's precision-recall curve."""
    return curves.area_under_pr(read_logged_scores(spark, data_dir), RUN_KEY_COLUMNS)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    return curves.area_under_roc(read_logged_scores(spark, data_dir), RUN_KEY_COLUMNS)


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each run's precision-recall and ROC curves."""
    return curves.compute_threshold_curves(
        read_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each run."""
    return curves.find_best_threshold(
        read_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    )


def auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC with its standard error and 95% confidence interval."""
    return curves.compute_auc_confidence_interval(
        read_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    )


def binned_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's PR AUC and ROC AUC from about 1,000 score bins."""
    return binned.binned_areas(
        read_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    ).drop("n_good")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration metrics over ten equal-width bins for each run that outputs probabilities."""
    runs = (
        read_logged_runs(spark, data_dir)
        .filter(col("model") != SVM)
        .select("run_id", "model", "feature")
    )
    return runs.join(
        calibration.calibration_bins(
            read_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
        ),
        "run_id",
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and derived metrics at its model's default threshold."""
    return decisions.compute_confusion_metrics(
        read_logged_runs(spark, data_dir), read_logged_scores(spark, data_dir)
    )


def run_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute McNemar's test for each pair of runs within a comparison."""
    return decisions.compute_run_disagreement(
        read_logged_runs(spark, data_dir), read_logged_scores(spark, data_dir)
    )


def quality_cost_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each comparison's runs by ROC AUC and flag those on the AUC/runtime Pareto frontier."""
    return run_log.compute_pareto_frontier(
        read_logged_runs(spark, data_dir), read_logged_scores(spark, data_dir)
    )


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a long-format report of all finished runs and write it as one CSV file per comparison."""
    runs = read_logged_runs(spark, data_dir)
    scores = read_logged_scores(spark, data_dir)
    report = checkpoint_table(run_log.build_results_table(runs, scores), "results")
    reports.write_results_by_comparison(report, new_scratch_path(spark, "reports"))
    return report


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest result per model, feature and metric to a single CSV file and read it back."""
    report = run_log.get_latest_results(
        read_logged_runs(spark, data_dir), read_logged_scores(spark, data_dir)
    )
    path = new_scratch_path(spark, "report")
    reports.write_results(report.orderBy("model", "feature", desc("metric")), path)
    return reports.read_results(spark, path)


def results_upsert(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Upsert the comparisons in batches into a table of the latest results and return its contents."""
    latest_results = run_log.LatestResultsTable(
        spark, new_scratch_path(spark, "standing-results")
    )
    for runs in split_into_batches(
        read_logged_runs(spark, data_dir), col("comparison_id"), batches
    ):
        latest_results.upsert(runs, read_logged_scores(spark, data_dir))
    return latest_results.read()


def auc_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes ROC AUC per split and product. The AUC is null if a class is missing."""
    train, test = read_corpora(spark, data_dir)
    reviews = union_with_source("side", train=train, test=test).filter(
        isnotnull("product_id")
    )
    return _compute_auc_by(["side", "product_id"], train, reviews)


def auc_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes ROC AUC of test reviews binned by term count (0, 1, 2-3, 4-7, ...)."""
    train, test = read_corpora(spark, data_dir)
    n_terms = size("terms")
    reviews = test.withColumn(
        "min_terms", least(n_terms, F.pow(2, length(F.bin(n_terms)) - 1).cast("int"))
    )
    return _compute_auc_by(["min_terms"], train, reviews)


def _compute_auc_by(
    group_columns: list[str], train: DataFrame, reviews: DataFrame
) -> DataFrame:
    scores = score_log_odds(build_vocabulary(train), reviews, group_columns)
    return curves.compute_auc_by_slice(
        checkpoint_table(scores, "scores"), group_columns
    )
