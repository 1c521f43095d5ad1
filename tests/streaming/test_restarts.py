"""Tests that streaming jobs produce the same results regardless of batch boundaries and restarts."""

from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import made_up
from tests.support.results import assert_same_table, run_sql
from tonewright.operators.corpus import labelled_corpus
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.naive_bayes import fit_naive_bayes
from tonewright.plans import features_sql, streams_sql
from tonewright.sources import files, journal
from tonewright.sources.tables import stream_table
from tonewright.streaming.job import StatefulJob, StreamJob
from tonewright.streaming.monitoring import DailyAccuracyStream, UnknownTermsStream
from tonewright.streaming.scoring import ProductSentimentStream, ScoreStream
from tonewright.streaming.training import (
    CorpusStream,
    HashedIdfStream,
    VocabularyStream,
)


class StreamingCase(NamedTuple):
    arguments: tuple
    tables: list[str]
    result: Callable[[StreamJob], DataFrame]
    sql: str


@pytest.fixture(scope="module")
def cases(spark, train):
    vocabulary = build_vocabulary(train)
    model_args = (vocabulary, fit_naive_bayes(vocabulary))
    return {
        CorpusStream: StreamingCase(
            (),
            ["train_lines"],
            lambda job: job.stored().rows.select("line_id", "status", "label", "text"),
            streams_sql.LINE_STATUS_SQL,
        ),
        VocabularyStream: StreamingCase(
            (30,),
            ["train_reviews"],
            lambda job: job.vocabulary().to_frame(spark),
            f"SELECT * FROM ({features_sql.VOCABULARY_SQL}) WHERE idx < 30",
        ),
        HashedIdfStream: StreamingCase(
            (),
            ["train_reviews"],
            lambda job: job.idf().to_frame(spark),
            features_sql.IDF_SQL,
        ),
        ScoreStream: StreamingCase(
            model_args, ["review_feed"], ScoreStream.scores, streams_sql.FEED_SCORES_SQL
        ),
        ProductSentimentStream: StreamingCase(
            model_args,
            ["review_feed"],
            ProductSentimentStream.counts,
            streams_sql.PRODUCT_SENTIMENT_SQL,
        ),
        DailyAccuracyStream: StreamingCase(
            model_args,
            ["review_feed", "label_feed"],
            DailyAccuracyStream.accuracy,
            streams_sql.DAILY_ACCURACY_SQL,
        ),
        UnknownTermsStream: StreamingCase(
            (vocabulary,),
            ["review_feed"],
            UnknownTermsStream.unknown_shares,
            streams_sql.DAILY_UNKNOWN_TERMS_SQL,
        ),
    }


@pytest.fixture(autouse=True)
def merging_early(monkeypatch):
    """Lower the compaction threshold so jobs merge after every two batches."""
    monkeypatch.setattr(journal, "FOLDERS_PER_MERGE", 2)


class StreamingJobHarness:
    """Runs a job in isolated directories, using a new instance per start so no in-memory state carries over."""

    def __init__(self, spark, folder, job_class, case):
        self.spark = spark
        self.folder = folder
        self.job_class = job_class
        self.case = case

    def job(self):
        return self.job_class(
            self.spark, str(self.folder / "job"), *self.case.arguments
        )

    def deliver(self, batch_index):
        for table in self.case.tables:
            made_up.append_table_file(
                self.folder, table, made_up.TABLES[table][batch_index::3]
            )

    def catch_up(self):
        streams = [
            stream_table(self.spark, str(self.folder), table, files_per_batch=1)
            for table in self.case.tables
        ]
        if self.case.tables == ["train_reviews"]:
            streams = [labelled_corpus(streams[0], "review_id")]
        self.job().catch_up(*streams)

    def check_against(self, full_data_dir):
        assert_same_table(
            self.case.result(self.job()), run_sql(self.case.sql, full_data_dir)
        )


@pytest.mark.parametrize(
    "job_class",
    [
        CorpusStream,
        VocabularyStream,
        HashedIdfStream,
        ScoreStream,
        ProductSentimentStream,
        DailyAccuracyStream,
        UnknownTermsStream,
    ],
)
def test_matches_batch_result_after_restart_and_compaction(
    spark, made_up_dir, tmp_path, cases, job_class
):
    harness = StreamingJobHarness(spark, tmp_path, job_class, cases[job_class])
    harness.deliver(2)
    harness.deliver(0)
    harness.catch_up()
    if issubclass(job_class, StatefulJob):
        harness.job().compact()
    harness.deliver(1)
    harness.catch_up()
    harness.check_against(made_up_dir)


@pytest.mark.parametrize(
    ("job_class", "is_stored"),
    [
        (ProductSentimentStream, False),
        (ProductSentimentStream, True),
        (VocabularyStream, True),
    ],
)
def test_recovers_from_crash_before_or_after_batch_commit(
    spark, made_up_dir, tmp_path, monkeypatch, cases, job_class, is_stored
):
    def failing_create_marker(*args):
        if is_stored:
            files.create_marker(*args)
        raise OSError("made to fail")

    harness = StreamingJobHarness(spark, tmp_path, job_class, cases[job_class])
    harness.deliver(0)
    harness.catch_up()
    harness.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(journal, "create_marker", failing_create_marker)
        harness.catch_up()
    harness.deliver(2)
    harness.catch_up()
    harness.check_against(made_up_dir)
