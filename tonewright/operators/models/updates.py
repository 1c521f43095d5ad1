"""A persisted naive Bayes model, updated incrementally from verdicts without rereading its training corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when

from tonewright.frames import max_by_keys, sum_by_keys
from tonewright.functions.labels import BAD, GOOD
from tonewright.operators.corpus import get_deduplicated_review_terms
from tonewright.operators.features.counts import (
    MIN_DOC_FREQ,
    TERM_COUNTS_SCHEMA,
    WIDTH,
    term_counts,
)
from tonewright.operators.features.vocabulary import Vocabulary
from tonewright.operators.verdicts import VERDICT_TYPE, filter_valid_verdicts
from tonewright.runtime import fits_broadcast
from tonewright.sources.journal import Journal
from tonewright.sources.scratch import stored

_LEDGER_SCHEMA = f"review_id bigint, recorded {VERDICT_TYPE}, counted {VERDICT_TYPE}"
_ID_ROW_BYTES = 16


class StoredNaiveBayes:
    """Persisted naive Bayes term counts, updated incrementally as verdicts arrive.

    Counts are stored for every term, because a rare term may enter the vocabulary later. A ledger
    tracks each labelled review's latest verdict (``recorded``) and the one applied to the counts
    (``counted``). A batch is merged by appending count deltas and ledger updates in one commit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(
            spark, path, counts=TERM_COUNTS_SCHEMA, ledger=_LEDGER_SCHEMA
        )

    def add_corpus(self, corpus: DataFrame, name: str = "training") -> None:
        """Store the counts of a labelled corpus, unless one with this ``name`` was added before."""
        empty_ledger = self._journal.read("ledger").filter(lit(False))
        self._journal.append(name, counts=term_counts(corpus), ledger=empty_ledger)

    def add_verdicts(self, label_feed: DataFrame, reviews: DataFrame) -> None:
        """Add counts for newly labelled ``reviews``, and move counts between classes for corrected labels.

        Stale and duplicate verdicts are ignored, so replaying a batch is idempotent. A verdict whose
        review has not arrived stays pending in the ledger until a later batch. For small batches,
        a broadcast semi join filters the ledger and the reviews so that only matching rows are shuffled.
        """
        ledger = self._journal.read("ledger")
        pending_df = ledger.filter("recorded IS DISTINCT FROM counted").selectExpr(
            "review_id", "recorded AS verdict"
        )
        verdicts = filter_valid_verdicts(label_feed).unionByName(pending_df)
        with stored(max_by_keys(verdicts, "review_id")) as latest_df:
            if fits_broadcast(latest_df.count() * _ID_ROW_BYTES):
                review_ids = broadcast(latest_df.select("review_id"))
                ledger, reviews = (
                    df.join(review_ids, "review_id", "left_semi")
                    for df in (ledger, reviews)
                )
            joined_df = latest_df.join(
                max_by_keys(ledger, "review_id"), "review_id", "left"
            )
            unapplied_df = joined_df.filter("counted IS NULL OR verdict > counted")
            with stored(
                unapplied_df.join(
                    get_deduplicated_review_terms(reviews), "review_id", "left"
                )
            ) as updates_df:
                self._merge(updates_df)

    def vocabulary(
        self, size: int = WIDTH, min_doc_freq: int = MIN_DOC_FREQ
    ) -> Vocabulary:
        """Return the current vocabulary and class counts, equivalent to a full retrain on all data so far."""
        return Vocabulary.from_counts(self._total_counts(), size, min_doc_freq)

    def compact(self) -> None:
        """Compact all batches into one row per term and one per review to speed up later reads."""
        self._journal.replace(
            counts=self._total_counts(),
            ledger=max_by_keys(self._journal.read("ledger"), "review_id"),
        )

    def _total_counts(self) -> DataFrame:
        return sum_by_keys(self._journal.read("counts"), "term")

    def _merge(self, updates_df: DataFrame) -> None:
        verdict = col("verdict")
        has_text = isnotnull("terms")
        label = col("verdict.label")
        old_label = col("counted.label")

        def class_delta(class_label: float) -> Column:
            return (label == class_label).cast("int") - old_label.eqNullSafe(
                class_label
            ).cast("int")

        label_changes = updates_df.filter(has_text & ~label.eqNullSafe(old_label))
        ledger_updates = updates_df.filter(
            has_text | ~verdict.eqNullSafe(col("recorded"))
        )
        self._journal.append(
            counts=term_counts(
                label_changes, bad=class_delta(BAD), good=class_delta(GOOD)
            ),
            ledger=ledger_updates.select(
                "review_id",
                verdict.alias("recorded"),
                when(has_text, verdict).alias("counted"),
            ),
        )
