"""End-to-end tests on synthetic data for jobs that have no SQL equivalent."""

import math

import pytest

from tests.support import brute_force, made_up
from tests.support.results import assert_same_table, run_sql
from tonewright.operators.experiments.comparison import EXPERIMENTS
from tonewright.operators.models.catalog import CLASSIFIERS
from tonewright.operators.sampling import train_test_split
from tonewright.plans import (
    comparisons,
    evaluation,
    evaluation_sql,
    preparation,
    settings,
)
from tonewright.sources.tables import read_table

# Maximum AUC shortfall of a classifier trained on about 300 rows, relative to the lexicon baseline.
AUC_TOLERANCE = 0.15


def lexicon_baseline_auc(corpus):
    """Return the ROC AUC of scoring each text by its positive minus negative word count."""
    polarity = dict.fromkeys(made_up.GOOD_WORDS, 1) | dict.fromkeys(
        made_up.BAD_WORDS, -1
    )
    rows = [
        (row.label, sum(polarity.get(term, 0) for term in row.terms))
        for row in corpus.collect()
    ]
    return brute_force.areas(*zip(*rows))[1]


@pytest.fixture(scope="module")
def least_test_auc(held_out):
    return lexicon_baseline_auc(held_out) - AUC_TOLERANCE


@pytest.fixture(scope="module")
def full_report(spark, made_up_dir):
    return comparisons.compare_models(spark, made_up_dir).drop("runtimes")


def test_experiments_exceed_min_auc(full_report, least_test_auc):
    aucs = {
        row[:2]: row["values"] for row in full_report.filter("metric = 'auc'").collect()
    }
    assert list(aucs) == list(EXPERIMENTS)
    # The small vocabulary fills under 1% of the hash buckets, so most tree nodes sample only empty
    # features. The random forest tests validate this experiment against MLlib instead.
    del aucs["RandomForest", "TFIDF"]
    assert min(aucs.values()) > least_test_auc


@pytest.mark.parametrize("feature", ["Term Frequencies", "TFIDF"])
def test_linear_model_metrics_match_exact_solutions(
    full_report, train, held_out, feature
):
    metrics = {row[:3]: row["values"] for row in full_report.collect()}
    for model, solver, reg, tolerance in (
        ("Logistic Regression", brute_force.logistic_optimum, 0.2, 0.005),
        ("LinearSVM", brute_force.svm_optimum, 0.1, 0.03),
    ):
        expected = brute_force.exact_areas(
            solver, reg, train, held_out, hashed=feature == "TFIDF"
        )
        assert (
            metrics[model, feature, "pr"],
            metrics[model, feature, "auc"],
        ) == pytest.approx(expected, rel=tolerance)


@pytest.mark.parametrize(
    ("job", "model", "feature"),
    [
        (comparisons.logistic_tf, "Logistic Regression", "Term Frequencies"),
        (comparisons.logistic_tfidf, "Logistic Regression", "TFIDF"),
        (comparisons.forest_tf, "RandomForest", "Term Frequencies"),
        (comparisons.forest_tfidf, "RandomForest", "TFIDF"),
        (comparisons.svm_tf, "LinearSVM", "Term Frequencies"),
        (comparisons.svm_tfidf, "LinearSVM", "TFIDF"),
    ],
)
def test_single_experiment_matches_full_comparison(
    spark, made_up_dir, full_report, job, model, feature
):
    expected_df = full_report.filter(
        (full_report.model == model) & (full_report.feature == feature)
    )
    assert_same_table(job(spark, made_up_dir).drop("runtimes"), expected_df)


def test_resumed_comparison_matches_uninterrupted_run(spark, made_up_dir, full_report):
    resumed_df = comparisons.compare_resume(spark, made_up_dir)
    assert_same_table(resumed_df.drop("runtimes", "attempt"), full_report)
    assert {row[:2]: row.attempt for row in resumed_df.collect()} == dict(
        zip(EXPERIMENTS, [1] * 3 + [2] * 5)
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (settings.holdout_validation, 8),
        (settings.regularization_sweep, 3),
        (settings.svm_regularization_sweep, 3),
    ],
)
def test_tuning_selects_best_setting_and_exceeds_min_auc(
    spark, made_up_dir, train, job, n_rows
):
    rows = job(spark, made_up_dir).collect()
    (chosen,) = (row for row in rows if row.chosen)
    assert len(rows) == n_rows
    assert (
        chosen.auc
        == max(row.auc for row in rows)
        > lexicon_baseline_auc(train_test_split(train, key="id")[1]) - AUC_TOLERANCE
    )


def test_learning_curve_rises_to_full_comparison_auc(spark, made_up_dir, full_report):
    curve = {
        (row.model, row.percent): row.auc
        for row in comparisons.learning_curve(spark, made_up_dir).collect()
    }
    full_metrics = {row[:3]: row["values"] for row in full_report.collect()}
    assert len(curve) == 12
    for model in CLASSIFIERS:
        assert (
            curve[model, 10]
            < curve[model, 100]
            == pytest.approx(full_metrics[model, "Term Frequencies", "auc"])
        )


def test_all_forest_sizes_exceed_min_auc(spark, made_up_dir, least_test_auc):
    rows = comparisons.forest_size_sweep(spark, made_up_dir).collect()
    assert [row[:2] for row in rows] == [(50, 4), (50, 6), (100, 4), (100, 6)]
    assert min(row.auc for row in rows) > least_test_auc


def test_add_row_id_preserves_text_and_assigns_unique_ids(spark, made_up_dir):
    indexed_df = preparation.add_row_id(spark, made_up_dir)
    assert_same_table(
        indexed_df.drop("index"),
        read_table(spark, made_up_dir, "review_feed").select("review_id", "text"),
    )
    assert indexed_df.select("index").distinct().count() == len(
        made_up.TABLES["review_feed"]
    )


def test_each_review_is_randomly_assigned_to_one_split(spark, made_up_dir):
    ids, splits = zip(
        *sorted(preparation.train_test_split(spark, made_up_dir).collect())
    )
    assert list(ids) == [row[0] for row in made_up.TABLES["train_reviews"]]
    assert abs(splits.count("train") - 0.7 * len(ids)) <= 5 * math.sqrt(0.21 * len(ids))


def test_binned_and_confidence_interval_jobs_return_exact_auc_for_small_runs(
    spark, made_up_dir
):
    exact_sql = (
        f"({evaluation_sql.PR_AREAS_SQL}) NATURAL JOIN ({evaluation_sql.ROC_AREAS_SQL})"
    )
    expected_areas = run_sql(
        f"SELECT run_id, n_rows, pr, auc FROM {exact_sql}", made_up_dir
    )
    assert_same_table(evaluation.binned_areas(spark, made_up_dir), expected_areas)

    two_class_sql = f"SELECT run_id, n_good, n_rows - n_good AS n_bad, auc FROM {exact_sql} WHERE least(n_good, n_bad) >= 2"
    intervals_df = evaluation.auc_confidence(spark, made_up_dir)
    assert_same_table(
        intervals_df.drop("std_error", "low", "high"),
        run_sql(two_class_sql, made_up_dir),
    )
