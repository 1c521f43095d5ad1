import numpy as np
import pytest

from tests.support import brute_force
from tonewright.operators.experiments.comparison import (
    EXPERIMENTS,
    measure_phase_timings,
)
from tonewright.operators.experiments.costs import (
    sweep_forest_size,
    compute_learning_curve,
    measure_solver_convergence,
)
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import CLASSIFIERS, LOGISTIC, SVM
from tonewright.operators.sampling import slot


def test_learning_curve_auc_increases_and_is_null_for_empty_vocabulary(
    train, held_out, trained
):
    rows = {
        (row.model, row.percent): row
        for row in compute_learning_curve(train, held_out, (1, 10, 100)).collect()
    }
    sizes = {
        percent: train.where(slot("id") < 100 * percent).count()
        for percent in (1, 10, 100)
    }
    for model in CLASSIFIERS:
        assert {percent: rows[model, percent].n_train for percent in sizes} == sizes
        assert (rows[model, 1].vocab_size, rows[model, 1].auc) == (0, None)
        assert rows[model, 10].auc < rows[model, 100].auc


def test_single_class_sample_has_vocabulary_but_null_auc(train, held_out):
    positive_df = train.where("label = 1")
    actual = (
        compute_learning_curve(positive_df, held_out, [100])
        .select("vocab_size", "auc")
        .collect()
    )
    assert actual == [(len(build_vocabulary(positive_df)), None)] * len(CLASSIFIERS)


def test_forest_outperforms_single_tree(train, held_out):
    rows = {
        (row.trees, row.depth): row
        for row in sweep_forest_size(train, held_out, (1, 40), (1, 2)).collect()
    }
    assert len(rows) == 4
    for depth in (1, 2):
        assert rows[1, depth].auc < rows[40, depth].auc
        assert rows[1, depth].seconds > 0


def test_solver_objectives_converge_to_minimum(train):
    history = measure_solver_convergence(train).toPandas()
    x, labels = brute_force.count_matrix(train, build_vocabulary(train).terms)
    weights, intercept = brute_force.logistic_optimum(x, labels, reg=0.2)
    margins = (2 * labels - 1) * (brute_force.standardize(x) @ weights + intercept)
    minima = {
        LOGISTIC: np.logaddexp(0, -margins).mean() + 0.1 * weights @ weights,
        SVM: brute_force.svm_optimum(x, labels, reg=0.1)[1],
    }
    for model, minimum in minima.items():
        steps = history[history["model"] == model]
        assert steps["iteration"].tolist() == list(range(len(steps)))
        assert steps["excess"].is_monotonic_decreasing and steps["excess"].iloc[-1] == 0
        assert steps["objective"].iloc[-1] == pytest.approx(minimum, rel=0.01)


def test_timings_report_four_phases_per_experiment(train, held_out, trained):
    timings = measure_phase_timings(train, held_out)
    phases = ("feature_fit", "training", "scoring", "evaluation")
    assert [row[:3] for row in timings.collect()] == [
        (*exp, phase) for exp in EXPERIMENTS for phase in phases
    ]
    assert [
        row[-1] for row in timings.groupBy("model", "feature").sum("share").collect()
    ] == pytest.approx([1] * 8)
