import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from tests.support import made_up
from tests.support.results import assert_same_table, collect_sorted_rows
from tonewright.operators.features.kinds import FEATURES
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import FromEstimator
from tonewright.operators.models.naive_bayes import (
    classify,
    explain_predictions,
    fit_naive_bayes,
)


def test_log_odds_match_hand_computed_values(spark):
    vocabulary = build_vocabulary(
        made_up.create_corpus(spark, made_up.TINY_TRAIN), min_doc_freq=2
    )
    scored = (
        classify(vocabulary, made_up.create_corpus(spark, made_up.TINY_TEST))
        .orderBy("id")
        .collect()
    )
    assert [row.margin for row in scored] == pytest.approx(
        [1.457651, -1.314937, 0.0, 0.238411], abs=1e-6
    )
    assert [row.prediction for row in scored] == [1, 0, 0, 1]


@pytest.mark.parametrize("smoothing", [1.0, 7.5])
@pytest.mark.parametrize("feature", FEATURES)
def test_scores_match_mllib(train, held_out, feature, smoothing):
    space = FEATURES[feature].fit(train)
    model = fit_naive_bayes(space, smoothing)
    mllib_model = FromEstimator(NaiveBayes(smoothing=smoothing))(
        space.transform(train), space
    )
    vectors = space.transform(held_out)
    assert_same_table(
        *(
            clf.transform(vectors).select("id", "score", "prediction")
            for clf in (model, mllib_model)
        )
    )
    np.testing.assert_allclose(np.exp(model.log_likelihood).sum(axis=1), 1)


def test_explain_predictions_breaks_ties_alphabetically(spark):
    vocabulary = build_vocabulary(
        made_up.create_corpus(spark, [("2", "zesty yummy"), ("1", "awful bland")] * 5)
    )
    corpus = made_up.create_corpus(
        spark,
        [("2", "zesty bland yummy awful zesty"), ("1", "bland"), ("1", "unknown")],
    )
    top_terms_df = explain_predictions(vocabulary, corpus).select("id", "place", "term")
    assert collect_sorted_rows(top_terms_df) == [
        (0, 1, "zesty"),
        (0, 2, "awful"),
        (0, 3, "bland"),
        (1, 1, "bland"),
    ]
