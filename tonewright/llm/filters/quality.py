"""Document quality filtering with heuristic rules and a classifier trained on labelled rows.

The classifier is a logistic regression on hashed word and character n-grams, with calibrated
probabilities. Scoring reads each text once and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64
from pyspark.sql.types import StructType

from tonewright.llm.batches import (
    Arrays,
    map_batches,
    chunk_text_batches,
    with_computed_columns,
)
from tonewright.llm.columns import text_or_empty
from tonewright.llm.filters.fitting import PlattCalibration, is_held_out
from tonewright.llm.kernels import ragged
from tonewright.llm.kernels.hashing import RollingHash, assign_buckets
from tonewright.llm.kernels.texts import Words, code_points
from tonewright.runtime import select_top_rows
from tonewright.sources.scratch import stored

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 4)
BUCKETS_PER_ORDER = 2**15
N_FEATURES = BUCKETS_PER_ORDER * len(WORD_ORDERS + CHARACTER_ORDERS)

_TRAINING_ROWS_PER_TASK = 1000
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality_probability double"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds and the ASCII characters that count as symbols."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5
    repeat_window: int = 8
    symbols: str = "#*$%&|<>"


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model on hashed n-grams, calibrated to give the probability that a document is high quality."""

    weights: np.ndarray
    intercept: float = 0.0
    calibration: PlattCalibration = PlattCalibration()

    def probability(self, texts: pa.StringArray, words: Words) -> np.ndarray:
        margins = np.full(len(texts), self.intercept)
        for rows, features, values in _ngram_features(texts, words):
            margins += np.bincount(rows, values * self.weights[features], len(texts))
        return self.calibration.probability(margins)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 5000,
        reg_param: float = 1e-4,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> Self:
        """Fit on the full texts of up to ``max_rows`` documents labelled 0 or 1, sampled by hash.

        Null texts, ids and labels are excluded, as are ids with conflicting labels. 20% of the rows are held
        out for calibration; if the holdout set is missing a class, uncalibrated probabilities are used. If
        the training set is missing a class, the model predicts 0.5 for every text.
        """
        sample = _sample_labelled_texts(
            docs.select(id_column, text), labels.select(id_column, label), max_rows
        )
        schema = (
            StructType()
            .add("features", VectorUDT())
            .add("label", "double")
            .add("held_out", "boolean")
        )
        with stored(map_batches(sample, schema, _vectorize)) as vectors:
            counts = {
                row[:2]: row[2]
                for row in vectors.groupBy("held_out", "label").count().collect()
            }
            if not {(False, 0), (False, 1)} <= counts.keys():
                return cls(np.zeros(N_FEATURES))
            training = vectors.filter("not held_out").coalesce(
                1 + sum(counts.values()) // _TRAINING_ROWS_PER_TASK
            )
            regression = LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=30
            ).fit(training)
            calibration = PlattCalibration(slope=1.0)
            if {(True, 0), (True, 1)} <= counts.keys():
                scored = regression.transform(vectors.filter("held_out"))
                margins = scored.withColumn(
                    "margin", vector_to_array("rawPrediction")[1]
                )
                calibration = PlattCalibration.fit(margins, "margin", col("label") == 1)
        return cls(regression.coefficients.toArray(), regression.intercept, calibration)


def judge_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add or replace the following quality columns:

    - ``n_words`` and ``word_chars``: the number of words and of code points in words;
    - ``n_symbols`` and ``n_dup_lines``: the number of symbols and of non-blank lines that repeat an earlier line;
    - ``n_repeat_words``: the number of words in windows repeated within the text, including first occurrences;
    - ``quality_probability``: the model's predicted probability;
    - ``base_failed``: true if the text has too few words or too many repeated words;
    - ``kept``: true if ``base_failed`` is false and the probability is at least ``rules.min_probability``.

    Null and empty texts have zero counts and fail; long texts are not truncated. Rows are scored
    independently, so duplicate rows get the same result and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: pa.StringArray) -> Arrays:
        words = Words(texts)
        return (
            words.counts,
            _count_bytes(words, (words.data & 0xC0) != 0x80) - words.counts,
            _count_bytes(
                words,
                np.isin(
                    words.data, np.frombuffer(rules.symbols.encode("ascii"), np.uint8)
                ),
            ),
            _count_duplicate_lines(texts),
            _count_repeated_words(words, rules.repeat_window),
            broadcast_model.value.probability(texts, words),
        )

    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    should_keep = ~failed & (col("quality_probability") >= rules.min_probability)
    return with_computed_columns(
        docs, _METRICS_SCHEMA, compute_metrics, text
    ).withColumns({"base_failed": failed, "kept": should_keep})


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality` unchanged, even if their column names clash with its output."""
    rows = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return judge_quality(rows, model, rules).filter("kept").select("row.*")


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample rows of ``text``, ``label`` and ``held_out``. Only ids and the sampled texts are shuffled."""
    texts = texts.toDF("id", "text")
    labels = labels.toDF("id", "label")
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        texts, "id", "left_semi"
    )
    sampled_labels = select_top_rows(valid_labels, max_rows, xxhash64("id"), "id")
    sampled_texts = texts.filter(col("text").isNotNull()).join(
        broadcast(sampled_labels), "id"
    )
    deduplicated = sampled_texts.groupBy("id", "label").agg(
        text_or_empty(F.min("text")).alias("text")
    )
    return deduplicated.select("text", "label", is_held_out("text").alias("held_out"))


def _ngram_features(
    texts: pa.StringArray, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse row indices, feature indices and values for each n-gram order.

    Values are square roots of relative frequencies, so each order has unit L2 norm regardless of text length.
    """
    characters, character_offsets = code_points(texts)
    feature_offset = 0
    for symbols, offsets, orders in (
        (words.hashes, words.offsets, WORD_ORDERS),
        (characters, character_offsets, CHARACTER_ORDERS),
    ):
        rolling_hash = RollingHash(symbols)
        for order in orders:
            starts, rows = ragged.sliding_windows(offsets, order)
            flat_indices = np.sort(
                rows * BUCKETS_PER_ORDER
                + assign_buckets(rolling_hash.of(starts, order), BUCKETS_PER_ORDER)
            )
            runs = ragged.run_offsets(flat_indices)
            rows, features = np.divmod(flat_indices[runs[:-1]], BUCKETS_PER_ORDER)
            yield rows, feature_offset + features, np.sqrt(
                np.diff(runs) / (np.diff(offsets) - order + 1)[rows]
            )
            feature_offset += BUCKETS_PER_ORDER


def _vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for chunk in chunk_text_batches(batches):
        texts, n = chunk["text"], len(chunk)
        rows, features, values = map(
            np.concatenate, zip(*_ngram_features(texts, Words(texts)))
        )
        row_order = np.argsort(rows, kind="stable")
        offsets = ragged.sizes_to_offsets(np.bincount(rows, minlength=n))
        sparse_vector = {
            "type": np.zeros(n, np.int8),
            "size": np.full(n, N_FEATURES),
            "indices": ragged.to_lists(features[row_order], offsets),
            "values": ragged.to_lists(values[row_order], offsets),
        }
        yield pa.record_batch(sparse_vector).to_struct_array(), chunk["label"], chunk[
            "held_out"
        ]


def _count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return ragged.sums(mask, words.bounds[words.offsets])


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    def count_duplicates(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    return np.fromiter(
        map(count_duplicates, pc.cast(texts, pa.binary()).to_pylist()),
        np.int64,
        len(texts),
    )


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    starts, rows = ragged.sliding_windows(words.offsets, window)
    # Add the row index so identical windows in different texts get different keys.
    keys = RollingHash(words.hashes).of(starts, window) + rows.view(np.uint64)
    order = np.argsort(keys)
    occurrences = np.diff(ragged.run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    return ragged.sums(
        ragged.coverage_mask(repeated_starts, window, len(words)), words.offsets
    )
