"""Smoothed variable-order character Markov models, one for accepted strings and one for rejected strings.

If a context occurs ``N`` times, ``K`` of them followed by one of ``T`` known continuations, a character's
Witten-Bell probability is ``(count + (T + N - K) * backoff) / (N + T)``, where ``backoff`` is its
probability given the next shorter context. An n-gram is only known if it occurs repeatedly, so the
effective order depends on the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    inline,
    left,
    lit,
    regexp_extract_all,
    sequence,
    sign,
    struct,
    transform,
    when,
)

from tonewright.frames import sum_by_keys
from tonewright.llm.batches import Arrays, with_computed_columns
from tonewright.llm.filters.feature_table import BROADCAST_BYTES, Features, FeatureTable
from tonewright.llm.kernels import ragged
from tonewright.llm.kernels.hashing import RollingHash
from tonewright.llm.kernels.texts import code_points

START, END = "\x02", "\x03"
UNSEEN_PROBABILITY = 1 / 256

_CLASSES = ("accepted", "rejected")
_EMPTY_CONTEXT = np.zeros(1, np.int64)


@dataclass(frozen=True)
class MarkovModelPair:
    """The accepted and rejected models. ``table`` holds each model's ``N``, ``K`` and ``T`` per known n-gram."""

    max_order: int
    table: FeatureTable

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_order: int = 4,
        min_count: int = 2,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> Self:
        """Fit both models on ``text``, split by the ``accepted`` flag, with up to ``max_order`` characters of context.

        Keeps all n-grams that occur at least ``min_count`` times. ``broadcast_bytes`` does not affect scores.
        """
        padded = concat(lit(START), "text", lit(END))
        longest_ngrams = regexp_extract_all(
            padded, lit(f"(?s)(?=(.{{1,{max_order + 1}}}))."), 1
        )
        accepted = col("accepted").cast("long")
        ngrams = examples.select(
            explode(longest_ngrams).alias("gram"),
            accepted,
            (1 - accepted).alias("rejected"),
        )
        # Every n-gram is a prefix of the longest one at its position, so aggregate those before expanding prefixes.
        prefixes = transform(
            sequence(lit(1), F.length("gram")), lambda n: left("gram", n)
        )
        counts = sum_by_keys(
            sum_by_keys(ngrams, "gram").withColumn("gram", explode(prefixes)), "gram"
        )
        known_ngrams = _with_continuation_counts(
            counts.filter(col("accepted") + col("rejected") >= min_count)
        )
        hashed_ngrams = with_computed_columns(
            known_ngrams, "key long", _hash_ngrams, "gram"
        )
        return cls(
            max_order,
            FeatureTable.store(hashed_ngrams, 3 * len(_CLASSES), broadcast_bytes),
        )

    def with_log_ratio(self, df: DataFrame, text: str) -> DataFrame:
        """Add or replace ``log_ratio``: rejected minus accepted log-likelihood per character, including ``END``."""
        lookup_keys_fn, score_fn = (
            partial(fn, max_order=self.max_order)
            for fn in (_get_lookup_keys, _log_likelihood_ratios)
        )
        return self.table.with_scores(
            df, "log_ratio double", lookup_keys_fn, score_fn, text
        )


def _with_continuation_counts(counts: DataFrame) -> DataFrame:
    """Return ``gram``, ``values`` and ``weight``. An n-gram's count is its ``N`` and adds to its context's ``K``."""

    def make_row(gram: Column, *values: Column) -> Column:
        return struct(
            gram.alias("gram"),
            *(x.cast("double").alias(str(i)) for i, x in enumerate(values)),
        )

    gram = col("gram")
    class_counts = [col(label) for label in _CLASSES]
    zeros = [lit(0)] * len(_CLASSES)
    continuations = [when(gram != START, count).otherwise(0) for count in class_counts]
    context = make_row(
        left(gram, F.length(gram) - 1),
        *zeros,
        *continuations,
        *map(sign, continuations),
    )
    summed = sum_by_keys(
        counts.select(
            inline(array(make_row(gram, *class_counts, *zeros, *zeros), context))
        ),
        "gram",
    )
    value_cols = summed.columns[1:]
    return summed.select(
        "gram",
        array(value_cols).alias("values"),
        greatest(*value_cols, lit(1)).alias("weight"),
    )


def _hash_ngrams(ngrams: pa.StringArray) -> Arrays:
    characters, offsets = code_points(ngrams)
    return [
        RollingHash(characters + 1).of(offsets[:-1], np.diff(offsets)).view(np.int64)
    ]


def _padded_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    return code_points(pc.binary_join_element_wise(START, texts, END, ""))


def _iter_ngrams(
    characters: np.ndarray, offsets: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield n-gram keys, last-character positions and row indices for each length from 1 to ``max_order + 1``."""
    rolling_hash = RollingHash(characters + 1)
    for length in range(1, max_order + 2):
        starts, rows = ragged.sliding_windows(offsets, length)
        yield rolling_hash.of(starts, length).view(np.int64), starts + length - 1, rows


def _get_lookup_keys(
    texts: pa.StringArray, max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    keys, _, rows = zip(*_iter_ngrams(*_padded_code_points(texts), max_order))
    contexts = np.repeat(_EMPTY_CONTEXT, len(texts))
    return np.concatenate([contexts, *keys]), np.concatenate(
        [np.arange(len(texts)), *rows]
    )


def _log_likelihood_ratios(
    features: Features, texts: pa.StringArray, max_order: int
) -> Arrays:
    characters, offsets = _padded_code_points(texts)
    probability = np.full((len(characters), len(_CLASSES)), UNSEEN_PROBABILITY)
    context_stats = np.repeat(features[_EMPTY_CONTEXT], len(characters) + 1, axis=0)
    for keys, ends, _ in _iter_ngrams(characters, offsets, max_order):
        ngram_stats = features[keys]
        n_seen, n_continued, n_types = np.hsplit(context_stats[ends], 3)
        mass = np.maximum(np.maximum(n_seen, n_continued) + n_types, 1)
        probability[ends] = (
            ngram_stats[:, : len(_CLASSES)] + (mass - n_continued) * probability[ends]
        ) / mass
        context_stats[ends + 1] = ngram_stats
    probability[offsets[:-1]] = 1
    return [
        ragged.sums(np.log(probability[:, 1] / probability[:, 0]), offsets, float)
        / (np.diff(offsets) - 1)
    ]
