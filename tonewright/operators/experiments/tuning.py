"""Model selection and hyperparameter tuning on the training corpus, without using the test corpus.

Splits are determined by the ``slot`` of each row's ``id``. Features are fitted on the training split only.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonewright.frames import frame_from_rows, sum_by_keys
from tonewright.operators.experiments.comparison import run_experiments
from tonewright.operators.experiments.trials import Trial, run_trials
from tonewright.operators.features.counts import FeatureSpace, term_counts
from tonewright.operators.features.kinds import FittedFeatures
from tonewright.operators.features.vocabulary import Vocabulary
from tonewright.operators.models.catalog import CLASSIFIERS, LOGISTIC, NAIVE_BAYES
from tonewright.operators.models.linear import LinearModel, feature_std, fit_logistic
from tonewright.operators.sampling import slot, train_test_split
from tonewright.sources.scratch import stored


def run_holdout_validation(corpus: DataFrame) -> DataFrame:
    """Run all experiments on a 70/30 split and mark the first with the highest ROC AUC as ``chosen``."""
    results = run_experiments(*train_test_split(corpus, key="id"))
    best_experiment = max(
        results, key=lambda experiment: results[experiment].auc or 0.0
    )
    return frame_from_rows(
        corpus.sparkSession,
        "model string, feature string, n_train bigint, n_validation bigint, pr double, auc double, chosen boolean",
        (
            (
                *experiment,
                run.n_train,
                run.n_test,
                run.pr,
                run.auc,
                experiment == best_experiment,
            )
            for experiment, run in results.items()
        ),
    )


def cross_validate(
    corpus: DataFrame, models: Sequence[str] = (LOGISTIC, NAIVE_BAYES), n_folds: int = 3
) -> DataFrame:
    """Run k-fold cross-validation of ``models`` on term-count features.

    Terms are counted once, grouped by fold. Each vocabulary is built from the summed counts of the training folds.
    """
    fold_col = col("fold")
    corpus = corpus.withColumn("fold", slot("id") % n_folds)
    trials = []
    with stored(term_counts(corpus, by=["fold"])) as counts:
        for fold in range(n_folds):
            vocabulary = Vocabulary.from_counts(
                sum_by_keys(counts.filter(fold_col != fold).drop("fold"), "term")
            )
            train, validation = corpus.filter(fold_col != fold), corpus.filter(
                fold_col == fold
            )
            fits = {(model, fold): CLASSIFIERS[model] for model in models}
            trials.append(Trial(train, validation, fits, FittedFeatures(vocabulary)))
    return frame_from_rows(
        corpus.sparkSession,
        "model string, fold int, n_train bigint, n_validation bigint, vocab_size int, pr double, auc double",
        (
            (*key, run.n_train, run.n_test, run.width, run.pr, run.auc)
            for key, run in run_trials(trials).items()
        ),
    )


def sweep_regularization(
    corpus: DataFrame,
    reg_params: Sequence[float],
    fit: Callable[[DataFrame, FeatureSpace, float], LinearModel] = fit_logistic,
) -> DataFrame:
    """Evaluate a linear term-count model at each regularization strength on a 70/30 split.

    Ties in ROC AUC are broken in favor of stronger regularization.
    ``weight_norm`` is the L2 norm of the standardized weights, to which the penalty applies.
    """
    weight_norms = {}

    def fit_and_record_norm(
        vectors: DataFrame, space: FeatureSpace, reg: float
    ) -> LinearModel:
        model = fit(vectors, space, reg)
        weight_norms[reg] = np.linalg.norm(feature_std(vectors) * model.weights)
        return model

    fits = {reg: partial(fit_and_record_norm, reg=reg) for reg in reg_params}
    results = run_trials([Trial(*train_test_split(corpus, key="id"), fits)])
    best_reg = max(results, key=lambda reg: (results[reg].auc, reg))
    return frame_from_rows(
        corpus.sparkSession,
        "reg double, weight_norm double, pr double, auc double, chosen boolean",
        (
            (reg, weight_norms[reg], run.pr, run.auc, reg == best_reg)
            for reg, run in results.items()
        ),
    )
