"""Train classifiers on shared features, evaluate them on held-out data and time each phase."""

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tonewright.operators.evaluation.curves import curve_areas
from tonewright.operators.features.coded import EncodedCorpus, coded
from tonewright.operators.features.counts import FeatureSpace
from tonewright.operators.features.kinds import (
    BagOfTerms,
    FeatureKind,
    TermCountFeatures,
)
from tonewright.operators.models.catalog import Classifier, Fit, CountBasedFit
from tonewright.runtime import Stopwatch
from tonewright.sources.scratch import stored


class Trial(NamedTuple):
    """A group of uniquely keyed runs that share train/test corpora and features."""

    train: DataFrame
    test: DataFrame
    fits: Mapping[Hashable, Fit]
    features: FeatureKind = TermCountFeatures()

    @property
    def trains_on_vectors(self) -> bool:
        return not all(isinstance(fit, CountBasedFit) for fit in self.fits.values())


class Timings(NamedTuple):
    """Wall-clock duration of each phase of a run, in seconds."""

    feature_fit: float
    training: float
    scoring: float
    evaluation: float


@dataclass(frozen=True)
class RunResult:
    """A run's fitted features and model, PR and ROC AUC (None if the test set is empty) and timings."""

    space: FeatureSpace
    classifier: Classifier
    n_test: int
    pr: float | None
    auc: float | None
    timings: Timings

    @property
    def n_train(self) -> int:
        return self.space.counts.n_docs

    @property
    def width(self) -> int:
        return self.space.counts.width

    @property
    def seconds(self) -> float:
        return sum(self.timings)


class _TokenizedCorpora(NamedTuple):
    """A trial's tokenized train and test corpora, with the elapsed time in seconds."""

    train: EncodedCorpus
    test: EncodedCorpus
    seconds: float


class _VectorizedCorpora(NamedTuple):
    """A trial's fitted feature space and vectorized corpora, with the elapsed time in seconds."""

    space: FeatureSpace
    train: DataFrame
    test: DataFrame
    seconds: float


def run_trials(
    trials: Sequence[Trial],
    order: Sequence[Hashable] | None = None,
    on_result: Callable[[Hashable, RunResult], None] | None = None,
) -> dict[Hashable, RunResult]:
    """Train and evaluate runs sequentially so that their timings do not overlap.

    Runs execute trial by trial, or in the given key ``order``. A trial's features are fitted lazily
    on its training data only, and its vectors are retained until its last run finishes.
    Corpora shared between trials are tokenized once. ``on_result`` is called as soon as a run ends.
    """
    trial_idx_by_key = {
        key: trial_idx for trial_idx, trial in enumerate(trials) for key in trial.fits
    }
    keys = dict.fromkeys(trial_idx_by_key if order is None else order)
    last_key_by_trial = {trial_idx_by_key[key]: key for key in keys}
    sources = [(id(trial.train), id(trial.test)) for trial in trials]
    last_key_by_source = {sources[trial_idx_by_key[key]]: key for key in keys}
    corpora, vectors, results = {}, {}, {}
    with ExitStack() as stack:
        source_stacks = {
            source: stack.enter_context(ExitStack()) for source in last_key_by_source
        }
        trial_stacks = [stack.enter_context(ExitStack()) for _ in trials]
        for key in keys:
            trial_idx = trial_idx_by_key[key]
            trial, source = trials[trial_idx], sources[trial_idx]
            if trial_idx not in vectors:
                if (
                    trial.trains_on_vectors
                    and isinstance(trial.features, BagOfTerms)
                    and source not in corpora
                ):
                    corpora[source] = source_stacks[source].enter_context(
                        _tokenize_corpora(trial)
                    )
                vectors[trial_idx] = trial_stacks[trial_idx].enter_context(
                    _vectorize_corpora(trial, corpora.get(source))
                )
            results[key] = _train_and_evaluate(trial.fits[key], vectors[trial_idx])
            if on_result is not None:
                on_result(key, results[key])
            if key == last_key_by_trial[trial_idx]:
                trial_stacks[trial_idx].close()
            if key == last_key_by_source[source]:
                source_stacks[source].close()
    return results


@contextmanager
def _tokenize_corpora(trial: Trial) -> Iterator[_TokenizedCorpora]:
    stopwatch = Stopwatch()
    with coded(trial.train) as train, coded(trial.test, keep=["label"]) as test:
        yield _TokenizedCorpora(train, test, stopwatch.lap())


@contextmanager
def _vectorize_corpora(
    trial: Trial, corpora: _TokenizedCorpora | None
) -> Iterator[_VectorizedCorpora]:
    """Fit and apply a trial's features, using tokenized ``corpora`` if possible. Otherwise materialize reused vectors."""
    with ExitStack() as stack:
        stopwatch = Stopwatch()
        if corpora is not None and isinstance(trial.features, BagOfTerms):
            space, train = stack.enter_context(
                trial.features.fit_vectors(corpora.train)
            )
            yield _VectorizedCorpora(
                space,
                train,
                corpora.test.vectors(space.idx_of, space.unit),
                corpora.seconds + stopwatch.lap(),
            )
            return
        if trial.trains_on_vectors:
            space, train = stack.enter_context(trial.features.fit_vectors(trial.train))
        else:
            space, train = trial.features.fit(trial.train), trial.train
        test = space.transform(trial.test).select("label", "features")
        if len(trial.fits) > 1:
            test = stack.enter_context(stored(test))
        yield _VectorizedCorpora(space, train, test, stopwatch.lap())


def _train_and_evaluate(fit: Fit, vectors: _VectorizedCorpora) -> RunResult:
    """Execute one run, computing and timing each phase separately. Shared feature time is counted in full."""
    stopwatch = Stopwatch()
    classifier = fit(vectors.train, vectors.space)
    training_seconds = stopwatch.lap()
    with stored(classifier.transform(vectors.test).select("label", "score")) as scores:
        scoring_seconds = stopwatch.lap()
        (metrics,) = curve_areas(scores).collect()
    timings = Timings(
        vectors.seconds, training_seconds, scoring_seconds, stopwatch.lap()
    )
    return RunResult(
        vectors.space, classifier, metrics.n_rows or 0, metrics.pr, metrics.auc, timings
    )
