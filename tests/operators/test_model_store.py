from functools import partial

import pytest
from pyspark.ml.classification import LinearSVC

from tests.support.results import collect_sorted_rows
from tonewright.operators.features.kinds import TermCountFeatures, TfIdfFeatures
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import CountBasedFit, FromEstimator
from tonewright.operators.models.forest import fit_forest
from tonewright.operators.models.linear import fit_logistic, fit_svm
from tonewright.operators.models.naive_bayes import fit_naive_bayes
from tonewright.operators.models.store import ModelSet

QUICK_FITS = {
    "logistic": partial(fit_logistic, max_iter=3),
    "forest": partial(fit_forest, trees=5, depth=2),
    "svm": partial(fit_svm, max_iter=3),
    "bayes": CountBasedFit(fit_naive_bayes),
}


@pytest.mark.parametrize(
    "features", [TermCountFeatures(), TfIdfFeatures(width=300, min_doc_freq=9)]
)
def test_save_load_round_trip_preserves_scores(
    spark, train, held_out, tmp_path, features
):
    models = ModelSet.fit(train, QUICK_FITS, features)
    models.save(spark, str(tmp_path))
    expected = collect_sorted_rows(models.score(held_out, ["id"]))
    assert len(expected) == len(QUICK_FITS) * held_out.count()
    assert (
        collect_sorted_rows(ModelSet.load(spark, str(tmp_path)).score(held_out, ["id"]))
        == expected
    )


def test_load_returns_latest_model_set_and_preserves_term_order(spark, train, tmp_path):
    vocab_by_count = build_vocabulary(train)
    for name, vocabulary in {
        "old": vocab_by_count,
        "new": vocab_by_count.alphabetical(),
    }.items():
        ModelSet(vocabulary, {name: fit_naive_bayes(vocabulary)}).save(
            spark, str(tmp_path)
        )
    loaded = ModelSet.load(spark, str(tmp_path))
    assert (list(loaded.classifiers), loaded.space.terms) == (
        ["new"],
        sorted(vocab_by_count.terms),
    )


def test_load_from_empty_directory_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No models"):
        ModelSet.load(spark, str(tmp_path))


def test_mllib_model_supports_scoring_but_not_saving_in_model_set(
    spark, train, held_out, tmp_path
):
    models = ModelSet.fit(train, {"stock": FromEstimator(LinearSVC(maxIter=2))})
    assert (
        models.score(held_out, ["id"])
        .filter("prediction != double(score > 0)")
        .isEmpty()
    )
    with pytest.raises(TypeError, match="'stock' is neither"):
        models.save(spark, str(tmp_path))
