from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import made_up
from tests.support.results import run_sql
from tonewright import runtime
from tonewright.frames import frame_from_rows
from tonewright.operators.models.updates import StoredNaiveBayes
from tonewright.plans.models_sql import RETRAINED_RATIOS_SQL
from tonewright.sources.tables import SCHEMAS, read_table


@pytest.fixture
def model(spark, tmp_path):
    return StoredNaiveBayes(spark, str(tmp_path))


def verdict(spark, label, day):
    labelled_at = made_up.START + timedelta(days=day)
    return frame_from_rows(
        spark, SCHEMAS["label_feed"], [(day, 1, label, labelled_at, labelled_at)]
    )


def create_reviews_df(spark, *rows):
    return frame_from_rows(spark, "review_id bigint, text string", rows)


def collect_model_counts(model):
    """Return the class sizes and each term's negative count, positive count and document frequency."""
    vocabulary = model.vocabulary(min_doc_freq=1)
    counts = vocabulary.counts
    return (
        counts.n_bad,
        counts.n_good,
        dict(zip(vocabulary.terms, zip(counts.bad, counts.good, counts.doc_freq))),
    )


def test_label_correction_updates_counts_and_stale_label_is_ignored(spark, model):
    reviews_df = create_reviews_df(spark, (1, "lid lid"), (1, "lid lid"))
    model.add_verdicts(verdict(spark, "1", day=1), reviews_df)
    assert collect_model_counts(model) == (1, 0, {"lid": (2, 0, 1)})
    model.add_verdicts(verdict(spark, "2", day=3), reviews_df)
    model.add_verdicts(
        verdict(spark, "1", day=2).union(verdict(spark, "bad", day=4)), reviews_df
    )
    assert collect_model_counts(model) == (0, 1, {"lid": (0, 2, 1)})


def test_pending_label_applies_to_late_arriving_review_after_compaction(spark, model):
    model.add_verdicts(verdict(spark, "2", day=1), create_reviews_df(spark))
    assert collect_model_counts(model) == (0, 0, {})
    model.compact()
    model.add_verdicts(
        verdict(spark, None, day=2), create_reviews_df(spark, (1, "lid"))
    )
    assert collect_model_counts(model) == (0, 1, {"lid": (0, 1, 1)})


def test_add_corpus_is_idempotent_per_name(spark, model):
    for name in ("first", "first", "second"):
        model.add_corpus(made_up.create_corpus(spark, [("1", "lid")]), name)
    assert collect_model_counts(model) == (2, 0, {"lid": (2, 0, 2)})


@pytest.mark.parametrize("broadcast_limit", [runtime.MAX_BROADCAST_BYTES, 0])
def test_out_of_order_and_replayed_batches_match_full_retrain(
    spark, made_up_dir, train, model, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_limit)
    labels_df, reviews_df = (
        read_table(spark, made_up_dir, name) for name in ("label_feed", "review_feed")
    )
    model.add_corpus(train)
    for batch in (2, 0):
        model.add_verdicts(labels_df.filter(col("verdict_id") % 3 == batch), reviews_df)
    model.compact()
    for batch in (1, 0):
        model.add_verdicts(labels_df.filter(col("verdict_id") % 3 == batch), reviews_df)

    vocabulary = model.vocabulary()
    expected = run_sql(RETRAINED_RATIOS_SQL, made_up_dir).to_pylist()
    assert set(
        zip(vocabulary.terms, vocabulary.counts.bad, vocabulary.counts.good)
    ) == {(row["term"], row["bad_count"], row["good_count"]) for row in expected}
