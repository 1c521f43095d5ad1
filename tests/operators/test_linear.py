import numpy as np
import pytest

from tests.support import brute_force, made_up
from tonewright.operators.features.counts import UnusableCorpusError
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models import linear
from tonewright.operators.models.catalog import CLASSIFIERS
from tonewright.operators.models.linear import LinearModel, fit_logistic, fit_svm
from tonewright.plans import models
from tonewright.plans.inputs import read_train_corpus


def run_training_job(spark, job, data_dir):
    """Run ``job`` and return the training matrix, labels, fitted weights and intercept."""
    intercept, *features = job(spark, data_dir).orderBy("idx").collect()
    assert intercept[:3] == (-1, None, None)
    x, labels = brute_force.count_matrix(
        read_train_corpus(spark, data_dir), [row.term for row in features]
    )
    np.testing.assert_allclose(
        [row.feature_std for row in features], x.std(axis=0, ddof=1)
    )
    return x, labels, np.array([row.weight for row in features]), intercept.weight


def test_logistic_regression_converges_to_optimum(spark, data_dir):
    x, labels, weights, intercept = run_training_job(
        spark, models.fit_logistic, data_dir
    )
    optimal_weights, optimal_intercept = brute_force.logistic_optimum(
        x, labels, reg=0.2
    )
    np.testing.assert_allclose(
        weights * x.std(axis=0, ddof=1), optimal_weights, atol=1e-3
    )
    assert intercept == pytest.approx(optimal_intercept, abs=1e-3)


def test_svm_objective_is_near_optimum(spark, data_dir):
    x, labels, weights, intercept = run_training_job(spark, models.fit_svm, data_dir)
    _, lower_bound = brute_force.svm_optimum(x, labels, reg=0.1)
    assert (
        lower_bound
        <= brute_force.svm_objective(x, labels, 0.1, weights, intercept)
        <= 1.1 * lower_bound
    )


def test_both_solvers_converge_on_multiple_partitions(train, monkeypatch):
    vocabulary = build_vocabulary(train)
    monkeypatch.setattr(linear, "VALUES_PER_TASK", vocabulary.counts.n_values // 3)
    vectors = vocabulary.transform(train.repartition(5))
    x, labels = brute_force.count_matrix(train, vocabulary.terms)
    logistic = fit_logistic(vectors, vocabulary)
    svm = fit_svm(vectors, vocabulary)
    optimal_weights, _ = brute_force.logistic_optimum(x, labels, reg=0.2)
    np.testing.assert_allclose(
        logistic.weights * x.std(axis=0, ddof=1), optimal_weights, atol=1e-3
    )
    _, lower_bound = brute_force.svm_optimum(x, labels, reg=0.1)
    assert (
        brute_force.svm_objective(x, labels, 0.1, svm.weights, svm.intercept)
        <= 1.1 * lower_bound
    )


@pytest.mark.parametrize("fit", [fit_logistic, fit_svm])
def test_constant_feature_has_zero_weight(spark, fit):
    corpus = made_up.create_corpus(
        spark, [("2", "always great"), ("1", "always junk")] * 5
    )
    vocabulary = build_vocabulary(corpus)
    weights = dict(
        zip(
            vocabulary.terms,
            fit(vocabulary.transform(corpus), vocabulary, max_iter=5).weights,
        )
    )
    assert weights["junk"] < weights["always"] == 0 < weights["great"]


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_single_class_training_raises_clear_error(spark, model):
    corpus = made_up.create_corpus(spark, [("2", "great")] * 5)
    vocabulary = build_vocabulary(corpus)
    with pytest.raises(UnusableCorpusError, match="0 bad rows, 5 good rows"):
        CLASSIFIERS[model](vocabulary.transform(corpus), vocabulary)


def test_scores_saturate_without_overflow_and_predictions_ignore_rounding_error(spark):
    corpus = made_up.create_corpus(
        spark,
        [("1", "aa " * 50_000), ("1", "cc " * 50_000), ("1", "aa bb cc"), ("1", "")],
    )
    vectors = build_vocabulary(corpus, min_doc_freq=1).alphabetical().transform(corpus)
    scored_df = LinearModel(
        np.array([0.1, 0.2, -0.3]), 0.0, margin_is_log_odds=True
    ).transform(vectors)
    assert scored_df.orderBy("id").select("score", "prediction").collect() == [
        (1, 1),
        (0, 0),
        (0.5, 0),
        (0.5, 0),
    ]
