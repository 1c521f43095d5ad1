"""Tests for the review feed scoring jobs, validated against exact reference models."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import brute_force
from tests.support.results import assert_same_table, run_sql
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import CLASSIFIERS, LOGISTIC, NAIVE_BAYES, SVM
from tonewright.plans import models, streams
from tonewright.plans.inputs import read_feed_terms
from tonewright.plans.streams_sql import FEED_SCORES_SQL


@pytest.fixture(scope="module")
def exact_probabilities(spark, made_up_dir, train):
    """Return the reference logistic model's probabilities for the review feed, ordered by review ID."""
    terms = build_vocabulary(train).terms
    x, labels = brute_force.count_matrix(train, terms)
    feed_df = read_feed_terms(spark, made_up_dir).selectExpr(
        "review_id AS id", "0 AS label", "terms"
    )
    weights, intercept = brute_force.logistic_optimum(x, labels, reg=0.2)
    margins = (
        brute_force.count_matrix(feed_df, terms)[0] @ (weights / x.std(axis=0, ddof=1))
        + intercept
    )
    return 1 / (1 + np.exp(-margins))


def collect_scores(df):
    return [row.score for row in df.orderBy("review_id").collect()]


def test_saved_models_score_each_review_once(spark, made_up_dir, exact_probabilities):
    scores_df = models.score_saved_models(spark, made_up_dir)
    by_model = {model: scores_df.filter(col("model") == model) for model in CLASSIFIERS}
    for model, df in by_model.items():
        assert (
            np.corrcoef(
                np.sign(exact_probabilities - 0.5), np.tanh(collect_scores(df))
            )[0, 1]
            > 0.5
        )
        assert df.filter(
            col("prediction")
            != (col("score") > (0 if model == SVM else 0.5)).cast("int")
        ).isEmpty()
    np.testing.assert_allclose(
        collect_scores(by_model[LOGISTIC]), exact_probabilities, atol=0.01
    )
    expected_sql = f"SELECT review_id, score FROM ({FEED_SCORES_SQL})"
    assert_same_table(
        by_model[NAIVE_BAYES].select("review_id", "score"),
        run_sql(expected_sql, made_up_dir),
    )


def test_stream_scores_each_review_once(spark, made_up_dir, exact_probabilities):
    np.testing.assert_allclose(
        collect_scores(streams.stream_score(spark, made_up_dir)),
        exact_probabilities,
        rtol=0.01,
    )
