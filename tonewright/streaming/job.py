"""Base classes for streaming jobs: query lifecycle and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewright.sources.journal import Journal

# State has one small row per review or term and never expires, since data may arrive arbitrarily
# late. RocksDB keeps it off-heap and checkpoints only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A snapshot read from a running job stays readable for at least this long.
READER_GRACE_SECONDS = 6 * 3600


class StreamJob(ABC):
    """A streaming query that resumes from its checkpoint when restarted with the same directory."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._spark = spark
        self._checkpoint = f"{job_dir}/checkpoint"
        self._output = f"{job_dir}/output"

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(*streams).option("checkpointLocation", self._checkpoint)
        with _apply_state_defaults(self._spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        query = self.start(*streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and configure its sink."""


class StatefulJob(StreamJob):
    """A streaming aggregation that writes updated rows to a journal with the tables in ``schemas``.

    While running, the job compacts small batches and deletes those it wrote and later replaced.
    """

    def __init__(self, spark: SparkSession, job_dir: str, **schemas: str) -> None:
        super().__init__(spark, job_dir)
        self._journal = Journal(spark, self._output, **schemas)

    def compact(self) -> None:
        """Compact all batches into one to speed up reads. Call only while the job is stopped."""
        tables = self._journal.read_all()
        self._journal.replace(
            **{name: self._merged(name, df) for name, df in tables.items()}
        )

    @abstractmethod
    def _aggregate(self, *streams: DataFrame) -> DataFrame:
        """Build the job's aggregation, which runs in update output mode."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, key: str) -> None:
        """Write a batch's updated rows to the journal under ``key``, evaluating them only once."""

    def _merged(self, table: str, df: DataFrame) -> DataFrame:
        """Merge the rows written to ``table`` across batches."""
        return df

    def _read(self, table: str) -> DataFrame:
        return self._merged(table, self._journal.read(table))

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_once)
        )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        key = f"batch {batch_id}"
        if self._journal.has(key):
            # A replayed batch must still be evaluated so that Spark commits its state store updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._store(batch_df, key)
        self._journal.merge_small_batches(self._merged)
        self._journal.remove_superseded(READER_GRACE_SECONDS)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Emit each ``review_id`` once, in the first batch that contains it. Duplicates must be identical.

    ``dropDuplicates`` would shuffle every duplicate of a review to one task, whereas an aggregation
    combines them map-side. A review is new as long as it has been seen in only one batch.
    """
    agg_exprs = (
        first(name).alias(name) for name in reviews.columns if name != "review_id"
    )
    return (
        reviews.withColumn("batch_time", current_timestamp())
        .groupBy("review_id")
        .agg(*agg_exprs, (F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
