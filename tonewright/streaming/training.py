"""Streaming preprocessing and incremental training on labelled text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tonewright.frames import max_by_keys
from tonewright.operators.corpus import StoredLines, clean_lines
from tonewright.operators.features.counts import (
    BUCKET_COUNTS_SCHEMA,
    MIN_DOC_FREQ,
    TERM_COUNTS_SCHEMA,
    WIDTH,
    bucket_counts,
    term_counts,
)
from tonewright.operators.features.hashing import HashedIdf, hashing_tf
from tonewright.operators.features.vocabulary import Vocabulary, select_top_terms
from tonewright.streaming.job import StatefulJob, StreamJob

_LINES_SCHEMA = "line_id bigint, line string, label double, text string, status string"


class CorpusStream(StreamJob):
    """Cleans a stream of ``line_id`` and ``line``, routing each row to the prepared table or to quarantine.

    Both outputs are partitions of one file sink, so each batch commits to them atomically.
    """

    def __init__(self, spark: SparkSession, job_dir: str, mode: str = "split") -> None:
        super().__init__(spark, job_dir)
        self._mode = mode

    def stored(self) -> StoredLines:
        """Return all lines ingested so far."""
        return StoredLines(self._spark.read.schema(_LINES_SCHEMA).parquet(self._output))

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        cleaned = clean_lines(lines.select("line_id", "line"), self._mode)
        return (
            cleaned.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._output)
        )


class VocabularyStream(StatefulJob):
    """Incrementally maintains the vocabulary of a streaming corpus.

    The state store holds the counts of all terms. Counts only increase, so the new vocabulary is a subset
    of the previous one plus the terms updated in the batch, and no batch has to scan the full state.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        size: int = WIDTH,
        min_doc_freq: int = MIN_DOC_FREQ,
    ) -> None:
        super().__init__(spark, job_dir, counts=TERM_COUNTS_SCHEMA)
        self._limits = (size, min_doc_freq)

    def vocabulary(self) -> Vocabulary:
        """Return the vocabulary of all documents processed so far."""
        return Vocabulary.from_counts(self._read("counts"), *self._limits)

    def _aggregate(self, corpus: DataFrame) -> DataFrame:
        return term_counts(corpus)

    def _store(self, batch_df: DataFrame, key: str) -> None:
        candidates = max_by_keys(
            select_top_terms(batch_df, *self._limits).unionByName(self._read("counts")),
            "term",
        )
        self._journal.replace(key, counts=select_top_terms(candidates, *self._limits))


class HashedIdfStream(StatefulJob):
    """Maintains the hash bucket counts of a streaming corpus, used to fit TF-IDF and naive Bayes.

    The state holds unweighted counts, one row per bucket, because every new document changes all IDF weights.
    """

    def __init__(self, spark: SparkSession, job_dir: str, width: int = WIDTH) -> None:
        super().__init__(spark, job_dir, counts=BUCKET_COUNTS_SCHEMA)
        self._width = width

    def idf(self, min_doc_freq: int = MIN_DOC_FREQ) -> HashedIdf:
        """Return the IDF weights and class counts for all documents processed so far."""
        return HashedIdf.from_counts(
            self._read("counts").toArrow(), self._width, min_doc_freq
        )

    def _aggregate(self, corpus: DataFrame) -> DataFrame:
        return bucket_counts(hashing_tf(corpus, self._width), "counts")

    def _store(self, batch_df: DataFrame, key: str) -> None:
        self._journal.replace(
            key, counts=max_by_keys(batch_df.unionByName(self._read("counts")), "idx")
        )
