"""Monitor a deployed classifier by UTC posting date to detect when it needs retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, size, try_divide

from tonewright.frames import max_by_keys, sum_by_keys
from tonewright.functions.instants import utc_date
from tonewright.functions.labels import GOOD
from tonewright.functions.vectors import vector_sum
from tonewright.operators.corpus import with_terms
from tonewright.operators.features.counts import FeatureSpace
from tonewright.operators.features.vocabulary import Vocabulary
from tonewright.operators.models.catalog import Classifier
from tonewright.operators.verdicts import VERDICT_TYPE, filter_valid_verdicts
from tonewright.streaming.job import StatefulJob, deduplicate_reviews
from tonewright.streaming.scoring import score_reviews

_LABELLED_PREDICTIONS_SCHEMA = (
    f"review_id bigint, day date, prediction double, verdict {VERDICT_TYPE}"
)
_UNKNOWN_TERMS_SCHEMA = "day date, n_reviews bigint, n_terms bigint, n_unknown bigint"


class DailyAccuracyStream(StatefulJob):
    """Matches predictions for a review feed with ground-truth verdicts from a label feed.

    Both feeds update one state row per review, which holds its prediction and latest verdict.
    Records can therefore arrive in either order and arbitrarily late, corrections replace earlier
    verdicts, and no text is kept in state. Each batch writes its newly matched or updated reviews.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        feature_space: FeatureSpace,
        classifier: Classifier,
    ) -> None:
        super().__init__(spark, job_dir, judged=_LABELLED_PREDICTIONS_SCHEMA)
        self._model = (feature_space, classifier)

    def accuracy(self) -> DataFrame:
        """Return accuracy for each day with a labelled review. Filters on ``day`` are pushed down to the scan."""
        label = col("verdict.label")
        return (
            self._read("judged")
            .groupBy("day")
            .agg(
                count("*").alias("n_judged"),
                count_if(label == GOOD).alias("n_good"),
                count_if(label == col("prediction")).alias("n_correct"),
            )
            .withColumn("accuracy", col("n_correct") / col("n_judged"))
        )

    def _aggregate(self, review_feed: DataFrame, label_feed: DataFrame) -> DataFrame:
        scored = score_reviews(review_feed.filter(isnotnull("posted_at")), *self._model)
        predictions = scored.select(
            "review_id", utc_date("posted_at").alias("day"), "prediction"
        )
        return max_by_keys(
            predictions.unionByName(
                filter_valid_verdicts(label_feed), allowMissingColumns=True
            ),
            "review_id",
        )

    def _store(self, batch_df: DataFrame, key: str) -> None:
        self._journal.append(key, judged=batch_df.dropna())

    def _merged(self, table: str, df: DataFrame) -> DataFrame:
        return max_by_keys(df, "review_id", "day")


class UnknownTermsStream(StatefulJob):
    """Counts out-of-vocabulary terms in a review feed."""

    def __init__(
        self, spark: SparkSession, job_dir: str, vocabulary: Vocabulary
    ) -> None:
        super().__init__(spark, job_dir, counts=_UNKNOWN_TERMS_SCHEMA)
        self._vocabulary = vocabulary

    def unknown_shares(self) -> DataFrame:
        """Return daily counts summed across batches, with the out-of-vocabulary rate."""
        return self._read("counts").withColumn(
            "unknown_share", try_divide("n_unknown", "n_terms")
        )

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        vectors = self._vocabulary.transform(
            with_terms(feed.filter(isnotnull("posted_at")))
        )
        return deduplicate_reviews(
            vectors.select(
                "review_id",
                utc_date("posted_at").alias("day"),
                size("terms").alias("n_terms"),
                (size("terms") - vector_sum("features")).cast("int").alias("n_unknown"),
            )
        )

    def _store(self, batch_df: DataFrame, key: str) -> None:
        reviews = batch_df.select(
            "day", lit(1).alias("n_reviews"), "n_terms", "n_unknown"
        )
        self._journal.append(key, counts=sum_by_keys(reviews, "day"))

    def _merged(self, table: str, df: DataFrame) -> DataFrame:
        return sum_by_keys(df, "day")
