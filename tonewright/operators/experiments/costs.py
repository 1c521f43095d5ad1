"""Cost and quality trade-offs of training set size, forest size and solver iterations."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tonewright.frames import frame_from_rows
from tonewright.operators.experiments.trials import Trial, run_trials
from tonewright.operators.features.counts import UnusableCorpusError
from tonewright.operators.models.catalog import CLASSIFIERS, LOGISTIC, SVM, Fit
from tonewright.operators.models.forest import fit_forest
from tonewright.operators.models.linear import fit_logistic, fit_svm
from tonewright.operators.models.store import ModelSet
from tonewright.operators.sampling import SLOTS, slot
from tonewright.runtime import Stopwatch


def compute_learning_curve(
    train: DataFrame,
    test: DataFrame,
    percents: Sequence[int] = (10, 30, 100),
    classifiers: Mapping[str, Fit] = CLASSIFIERS,
) -> DataFrame:
    """Measure ROC AUC and runtime of ``classifiers`` on term counts from nested samples of ``train``.

    The AUC is null if a sample is too small to yield a vocabulary or contain both classes.
    """
    rows = []
    for percent in percents:
        sample = train.filter(slot("id") < percent * SLOTS // 100)
        stopwatch = Stopwatch()
        try:
            results = run_trials([Trial(sample, test, classifiers)])
        except UnusableCorpusError as exc:
            fallback_stats = (
                exc.counts.n_docs,
                exc.counts.width,
                None,
                stopwatch.lap(),
            )
            rows += [(model, percent, *fallback_stats) for model in classifiers]
        else:
            rows += [
                (model, percent, run.n_train, run.width, run.auc, run.seconds)
                for model, run in results.items()
            ]
    schema = "model string, percent int, n_train bigint, vocab_size int, auc double, seconds double"
    return frame_from_rows(train.sparkSession, schema, rows)


def sweep_forest_size(
    train: DataFrame,
    test: DataFrame,
    trees: Sequence[int] = (50, 100),
    depths: Sequence[int] = (4, 6),
) -> DataFrame:
    """Measure PR AUC, ROC AUC and runtime for each forest size, training from scratch on term counts."""
    fit_funcs = {
        (n, depth): partial(fit_forest, trees=n, depth=depth)
        for n in trees
        for depth in depths
    }
    results = run_trials([Trial(train, test, fit_funcs)])
    return frame_from_rows(
        train.sparkSession,
        "trees int, depth int, pr double, auc double, seconds double",
        ((*params, run.pr, run.auc, run.seconds) for params, run in results.items()),
    )


def measure_solver_convergence(train: DataFrame) -> DataFrame:
    """Return the training ``objective`` per ``iteration`` for logistic regression and SVM on term counts.

    ``excess`` is the relative gap to the final objective. Each iteration scans all vectors at least
    once, so the point where the gap plateaus is a cost-effective value for ``max_iter``.
    """
    models = ModelSet.fit(train, {LOGISTIC: fit_logistic, SVM: fit_svm})
    rows = (
        (name, iteration, objective, objective / model.objectives[-1] - 1)
        for name, model in models.classifiers.items()
        for iteration, objective in enumerate(model.objectives)
    )
    return frame_from_rows(
        train.sparkSession,
        "model string, iteration int, objective double, excess double",
        rows,
    )
