"""Human-assigned review labels (verdicts), which may be duplicated, corrected or delivered out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tonewright.functions.labels import encode_label, is_valid_label

VERDICT_TYPE = "struct<labelled_at: timestamp, verdict_id: bigint, label: double>"


def filter_valid_verdicts(label_feed: DataFrame) -> DataFrame:
    """Return ``review_id`` and a ``verdict`` struct for rows with a valid label.

    The struct sorts by ``labelled_at`` first, so ``max`` selects a review's latest verdict and drops
    duplicates regardless of arrival order, with partial aggregation before the shuffle.
    """
    label = encode_label("label")
    verdict = struct("labelled_at", "verdict_id", label.alias("label"))
    return label_feed.filter(is_valid_label(label)).select(
        "review_id", verdict.alias("verdict")
    )
