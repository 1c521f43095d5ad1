"""Score a review feed with a pretrained classifier.

Reviews are scored map-side before deduplication, so scores rather than full texts are shuffled
and kept in state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tonewright.frames import sum_by_keys
from tonewright.functions.instants import seconds_between, utc_date
from tonewright.functions.labels import GOOD
from tonewright.operators.corpus import with_terms
from tonewright.operators.features.counts import FeatureSpace
from tonewright.operators.models.catalog import Classifier
from tonewright.runtime import cached
from tonewright.streaming.job import StatefulJob, deduplicate_reviews

MAX_DELAY = timedelta(hours=48)

_SCORES_SCHEMA = "review_id bigint, product_id bigint, score double, prediction double"
_COUNTS_SCHEMA = "product_id bigint, day date, n_reviews bigint, n_good bigint"
_LATE_SCHEMA = "review_id bigint, product_id bigint, posted_at timestamp, received_at timestamp, prediction double"


def score_reviews(
    feed: DataFrame, feature_space: FeatureSpace, classifier: Classifier
) -> DataFrame:
    """Add ``score`` and ``prediction`` to the rows that have a ``text``."""
    return classifier.transform(feature_space.transform(with_terms(feed)))


class ScoreStream(StatefulJob):
    """Appends each review's score to a table exactly once, even with late or duplicate deliveries."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        feature_space: FeatureSpace,
        classifier: Classifier,
    ) -> None:
        super().__init__(spark, job_dir, scores=_SCORES_SCHEMA)
        self._model = (feature_space, classifier)

    def scores(self) -> DataFrame:
        """Return one row per review scored so far."""
        return self._read("scores")

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        scored = score_reviews(feed, *self._model)
        return deduplicate_reviews(
            scored.select("review_id", "product_id", "score", "prediction")
        )

    def _store(self, batch_df: DataFrame, key: str) -> None:
        self._journal.append(key, scores=batch_df)


class ProductSentimentStream(StatefulJob):
    """Counts reviews and positive predictions per product and UTC posting date.

    A review is late if it was received more than ``max_delay`` after it was posted. Unlike a
    watermark, this depends only on the record, so results are independent of batching and arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        feature_space: FeatureSpace,
        classifier: Classifier,
        max_delay: timedelta = MAX_DELAY,
    ) -> None:
        super().__init__(spark, job_dir, counts=_COUNTS_SCHEMA, late=_LATE_SCHEMA)
        self._model = (feature_space, classifier)
        self._max_delay = max_delay

    def counts(self) -> DataFrame:
        """Return counts per product and day, summed across batches."""
        return self._read("counts")

    def late_reviews(self) -> DataFrame:
        """Return the deduplicated late reviews, with the columns needed to backfill the counts."""
        return self._read("late")

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        scored = score_reviews(
            feed.dropna(subset=["product_id", "posted_at"]), *self._model
        )
        return deduplicate_reviews(
            scored.select(
                "review_id", "product_id", "posted_at", "received_at", "prediction"
            )
        )

    def _store(self, batch_df: DataFrame, key: str) -> None:
        is_late = (
            seconds_between("posted_at", "received_at")
            > self._max_delay.total_seconds()
        )
        with cached(batch_df) as reviews:
            counts = (
                reviews.filter(~is_late)
                .groupBy("product_id", utc_date("posted_at").alias("day"))
                .agg(
                    count("*").alias("n_reviews"),
                    count_if(col("prediction") == GOOD).alias("n_good"),
                )
            )
            self._journal.append(key, counts=counts, late=reviews.filter(is_late))

    def _merged(self, table: str, df: DataFrame) -> DataFrame:
        return sum_by_keys(df, "product_id", "day") if table == "counts" else df
