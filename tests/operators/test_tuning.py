import numpy as np
import pytest

from tests.support import brute_force
from tonewright.operators.experiments.comparison import EXPERIMENTS
from tonewright.operators.experiments.tuning import (
    cross_validate,
    run_holdout_validation,
    sweep_regularization,
)
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import LOGISTIC, NAIVE_BAYES
from tonewright.operators.models.naive_bayes import classify, fit_naive_bayes
from tonewright.operators.sampling import slot


def test_holdout_selects_first_experiment_with_highest_auc(train, trained):
    rows = run_holdout_validation(train).collect()
    n_train = train.filter(slot("id") < 7_000).count()
    assert [row[:4] for row in rows] == [
        (*exp, n_train, train.count() - n_train) for exp in EXPERIMENTS
    ]
    (chosen,) = (row for row in rows if row.chosen)
    assert (chosen.model, chosen.auc) == (LOGISTIC, max(row.auc for row in rows))


def test_each_fold_is_evaluated_with_model_trained_on_other_folds(train):
    rows = {(row.model, row.fold): row for row in cross_validate(train).collect()}
    assert len(rows) == 6
    for fold in range(3):
        train_df = train.filter(slot("id") % 3 != fold)
        validation_df = train.filter(slot("id") % 3 == fold)
        vocabulary = build_vocabulary(train_df)
        labels, scores = zip(
            *classify(vocabulary, validation_df).select("label", "score").collect()
        )
        sizes = (train_df.count(), len(labels), len(vocabulary))
        assert rows[NAIVE_BAYES, fold][2:] == pytest.approx(
            (*sizes, *brute_force.areas(labels, scores))
        )
        assert rows[LOGISTIC, fold][2:5] == sizes
        expected_metrics = brute_force.exact_areas(
            brute_force.logistic_optimum, 0.2, train_df, validation_df
        )
        assert rows[LOGISTIC, fold][5:] == pytest.approx(expected_metrics, rel=0.005)


def test_regularization_sweep_matches_reference_models_and_selects_highest_auc(train):
    train_df = train.filter(slot("id") < 7_000)
    validation_df = train.filter(slot("id") >= 7_000)
    x, labels = brute_force.count_matrix(train_df, build_vocabulary(train_df).terms)
    rows = sweep_regularization(train, (0.02, 0.2, 2.0)).collect()
    for row in rows:
        optimal_weights, _ = brute_force.logistic_optimum(x, labels, row.reg)
        assert row.weight_norm == pytest.approx(
            np.linalg.norm(optimal_weights), rel=0.005
        )
        expected_metrics = brute_force.exact_areas(
            brute_force.logistic_optimum, row.reg, train_df, validation_df
        )
        assert (row.pr, row.auc) == pytest.approx(expected_metrics, rel=0.005)
    assert [row.auc for row in rows if row.chosen] == [max(row.auc for row in rows)]


def test_auc_tie_selects_strongest_regularization(train):
    sweep_df = sweep_regularization(
        train, (1.0, 3.0, 2.0), lambda _vectors, space, _reg: fit_naive_bayes(space)
    )
    assert [row.reg for row in sweep_df.collect() if row.chosen] == [3.0]
