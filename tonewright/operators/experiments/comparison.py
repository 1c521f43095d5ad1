"""Compare every combination of classifier and feature type by test metrics and runtime."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tonewright.frames import frame_from_rows
from tonewright.operators.experiments.trials import RunResult, Trial, run_trials
from tonewright.operators.features.kinds import FEATURES, FeatureKind
from tonewright.operators.models.catalog import CLASSIFIERS, Fit
from tonewright.sources.reports import METRICS, REPORT_SCHEMA

logger = logging.getLogger(__name__)


class Experiment(NamedTuple):
    """A classifier and a feature type, identified by name."""

    model: str
    feature: str


EXPERIMENTS = tuple(
    Experiment(model, feature) for model in CLASSIFIERS for feature in FEATURES
)


def compare_models(
    train: DataFrame,
    test: DataFrame,
    classifiers: Mapping[str, Fit] = CLASSIFIERS,
    features: Mapping[str, FeatureKind] = FEATURES,
) -> DataFrame:
    """Evaluate every combination of ``classifiers`` and ``features`` and return the :func:`report`."""
    experiments = [
        Experiment(model, feature) for model in classifiers for feature in features
    ]
    results = run_experiments(
        train, test, experiments, classifiers=classifiers, features=features
    )
    return report(train.sparkSession, results)


def run_experiments(
    train: DataFrame,
    test: DataFrame,
    experiments: Sequence[Experiment] = EXPERIMENTS,
    *,
    classifiers: Mapping[str, Fit] = CLASSIFIERS,
    features: Mapping[str, FeatureKind] = FEATURES,
    on_outcome: Callable[[Experiment, RunResult], None] | None = None,
) -> dict[Experiment, RunResult]:
    """Run ``experiments`` sequentially in the given order, fitting each feature type only once."""
    fit_funcs: dict[str, dict[Experiment, Fit]] = {}
    for experiment in experiments:
        if experiment.model not in classifiers or experiment.feature not in features:
            raise ValueError(
                f"Unknown {experiment}; choose from {list(classifiers)} and {list(features)}"
            )
        fit_funcs.setdefault(experiment.feature, {})[experiment] = classifiers[
            experiment.model
        ]

    def handle_result(experiment: Experiment, result: RunResult) -> None:
        logger.info(
            "%s on %s: pr %s, auc %s, %.1f s",
            *experiment,
            result.pr,
            result.auc,
            result.seconds,
        )
        if on_outcome is not None:
            on_outcome(experiment, result)

    trials = [
        Trial(train, test, fit_funcs[feature], features[feature])
        for feature in fit_funcs
    ]
    return run_trials(trials, experiments, handle_result)


def report(spark: SparkSession, results: Mapping[Experiment, RunResult]) -> DataFrame:
    """Build two rows per experiment, ``pr`` then ``auc``, each with the runtime in whole minutes."""
    rows = (
        (*experiment, metric, value, int(result.seconds // 60))
        for experiment, result in results.items()
        for metric, value in zip(METRICS, (result.pr, result.auc))
    )
    return frame_from_rows(spark, REPORT_SCHEMA, rows)


def measure_phase_timings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per experiment and phase, with its duration in seconds and share of the runtime.

    Features are shared by four experiments, each of which reports the full feature fitting time.
    """
    rows = (
        (*experiment, phase, seconds, seconds / result.seconds)
        for experiment, result in run_experiments(train, test).items()
        for phase, seconds in result.timings._asdict().items()
    )
    schema = "model string, feature string, phase string, seconds double, share double"
    return frame_from_rows(train.sparkSession, schema, rows)
