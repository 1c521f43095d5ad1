import time
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from tests.support import brute_force, made_up
from tests.support.results import assert_same_table
from tonewright.operators.experiments.comparison import (
    Experiment,
    compare_models,
    report,
    run_experiments,
)
from tonewright.operators.experiments.trials import (
    RunResult,
    Timings,
    Trial,
    run_trials,
)
from tonewright.operators.features.hashing import HashedIdf
from tonewright.operators.features.kinds import TERM_COUNTS, TFIDF, TermCountFeatures
from tonewright.operators.features.vocabulary import Vocabulary
from tonewright.operators.models.catalog import CLASSIFIERS, LOGISTIC, NAIVE_BAYES
from tonewright.operators.models.forest import fit_forest
from tonewright.operators.models.linear import fit_logistic
from tonewright.operators.models.naive_bayes import fit_naive_bayes
from tonewright.sources.scratch import get_checkpoint_dir

NAIVE_BAYES_ONLY = {NAIVE_BAYES: CLASSIFIERS[NAIVE_BAYES]}


def test_report_matches_hand_computed_metrics(spark):
    train, test = (
        made_up.create_corpus(spark, rows)
        for rows in (made_up.TINY_TRAIN, made_up.TINY_TEST)
    )
    report_df = compare_models(
        train, test, NAIVE_BAYES_ONLY, {"counts": TermCountFeatures(min_doc_freq=2)}
    )
    assert report_df.drop("runtimes").collect() == [
        ("Naive Bayes", "counts", "pr", pytest.approx(0.791667, abs=1e-6)),
        ("Naive Bayes", "counts", "auc", 0.75),
    ]


def test_logistic_pr_and_roc_auc_match_reference_model(train, held_out):
    (run,) = run_experiments(
        train, held_out, [Experiment(LOGISTIC, TERM_COUNTS)]
    ).values()
    x, labels = brute_force.count_matrix(train, run.space.terms)
    test_x, test_labels = brute_force.count_matrix(held_out, run.space.terms)
    weights = brute_force.logistic_optimum(x, labels, reg=0.2)[0] / x.std(
        axis=0, ddof=1
    )
    probabilities = 1 / (1 + np.exp(-(test_x @ weights).round(9)))
    assert (run.pr, run.auc) == pytest.approx(
        brute_force.areas(test_labels, probabilities), rel=0.005
    )
    assert (run.n_train, run.n_test) == (len(labels), len(test_labels))


def test_held_out_data_does_not_leak_into_training(spark, train, held_out):
    experiments = [Experiment(NAIVE_BAYES, TERM_COUNTS), Experiment(NAIVE_BAYES, TFIDF)]
    baseline, empty = (
        run_experiments(train, test, experiments)
        for test in (held_out, made_up.create_corpus(spark, []))
    )
    for experiment in experiments:
        np.testing.assert_array_equal(
            baseline[experiment].classifier.weights,
            empty[experiment].classifier.weights,
        )
        assert (empty[experiment].pr, empty[experiment].auc) == (None, None)


@pytest.mark.parametrize(("training", "minutes"), [(29.9, 0), (30.0, 1), (149.9, 2)])
def test_both_metric_rows_report_total_runtime_in_whole_minutes(
    spark, training, minutes
):
    result = RunResult(None, None, 0, 0.5, 0.5, Timings(10.0, training, 10.0, 10.0))
    assert [
        row.runtimes for row in report(spark, {Experiment("a", "b"): result}).collect()
    ] == [minutes] * 2


def test_experiments_run_sequentially_in_report_order(train, held_out, monkeypatch):
    events, spaces = [], set()

    def slow_fit(model, _vectors, space):
        spaces.add(space)
        events.append(("start", model, type(space)))
        time.sleep(0.2)
        events.append(("end", model, type(space)))
        return fit_naive_bayes(space)

    for model in list(CLASSIFIERS):
        monkeypatch.setitem(CLASSIFIERS, model, partial(slow_fit, model))
    compare_models(train, held_out)
    space_types = Vocabulary, HashedIdf
    assert events == [
        (event, model, cls)
        for model in CLASSIFIERS
        for cls in space_types
        for event in ("start", "end")
    ]
    assert len(spaces) == 2


def test_run_timings_include_own_training_and_shared_feature_fit(train, held_out):
    def slow_fit(_vectors, space):
        time.sleep(0.3)
        return fit_naive_bayes(space)

    first, second = run_trials(
        [Trial(train, held_out, {1: slow_fit, 2: slow_fit})]
    ).values()
    assert first.timings.feature_fit == second.timings.feature_fit > 0
    assert min(first.timings.training, second.timings.training) >= 0.3


def test_failed_run_cleans_up_checkpointed_vectors(spark, train, held_out):
    def failing_fit(_vectors, _space):
        raise ArithmeticError

    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with pytest.raises(ArithmeticError):
        compare_models(train, held_out, {"failing": failing_fit, **NAIVE_BAYES_ONLY})
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before


def test_task_retries_do_not_change_results(train, held_out):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    classifiers = {
        "logistic": partial(fit_logistic, max_iter=3),
        "forest": partial(fit_forest, trees=10, depth=2),
        **NAIVE_BAYES_ONLY,
    }
    flaky = (
        corpus.mapInArrow(fail_first_attempt, corpus.schema)
        for corpus in (train, held_out)
    )
    assert_same_table(
        *(
            compare_models(*pair, classifiers).drop("runtimes")
            for pair in (flaky, (train, held_out))
        )
    )


def test_rejects_unknown_experiment(train, held_out):
    with pytest.raises(ValueError, match="choose from"):
        run_experiments(train, held_out, [Experiment("Boosting", TFIDF)])
