from unittest.mock import Mock

import pytest

from tests.support.results import collect_sorted_rows
from tonewright.operators.experiments.comparison import EXPERIMENTS
from tonewright.operators.experiments.resumable import resume_comparison
from tonewright.operators.models.catalog import CLASSIFIERS, FOREST, LOGISTIC
from tonewright.sources import journal


def test_each_experiment_is_trained_once_across_restarts(
    train, held_out, tmp_path, trained
):
    first = collect_sorted_rows(
        resume_comparison(train, held_out, str(tmp_path), max_experiments=3)
    )
    assert trained == [LOGISTIC, LOGISTIC, FOREST]

    second = collect_sorted_rows(resume_comparison(train, held_out, str(tmp_path)))
    assert [row[:3] for row in second] == sorted(
        (*exp, metric) for exp in EXPERIMENTS for metric in ("pr", "auc")
    )
    assert [row for row in second if row[-1] != 2] == first

    assert (
        collect_sorted_rows(resume_comparison(train, held_out, str(tmp_path))) == second
    )
    assert len(trained) == len(EXPERIMENTS)


def test_failed_experiment_preserves_completed_results(
    train, held_out, tmp_path, trained, monkeypatch
):
    def fail_fourth_fit(vectors, space, fit=CLASSIFIERS[FOREST]):
        if len(trained) == 3:
            raise ArithmeticError
        return fit(vectors, space)

    monkeypatch.setitem(CLASSIFIERS, FOREST, fail_fourth_fit)
    with pytest.raises(ArithmeticError):
        resume_comparison(train, held_out, str(tmp_path))
    stored = {
        row[:2]
        for row in resume_comparison(
            train, held_out, str(tmp_path), max_experiments=0
        ).collect()
    }
    assert stored == {
        (LOGISTIC, "Term Frequencies"),
        (LOGISTIC, "TFIDF"),
        (FOREST, "Term Frequencies"),
    }


def test_partially_written_result_is_recomputed(
    train, held_out, tmp_path, trained, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(journal, "create_marker", Mock(side_effect=OSError))
        resume_comparison(train, held_out, str(tmp_path), max_experiments=1)
    assert list(tmp_path.rglob("*.parquet"))

    assert (
        resume_comparison(train, held_out, str(tmp_path), max_experiments=1).count()
        == 2
    )
    assert trained == [LOGISTIC, LOGISTIC]
