"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al., 2016).

A word is a lowercased run of letters. Words seen in training are scored by their log frequency in each
language. Out-of-vocabulary words are scored by the mean log frequency of their known n-grams, using the
highest order with a match. A known feature that is missing from a language gets a smoothed frequency of
``UNSEEN_COUNT`` divided by the largest language's total count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    ln,
    struct,
    transform,
)

from tonewright.frames import frame_from_rows, sum_by_keys
from tonewright.llm.batches import (
    Arrays,
    map_batches,
    chunk_text_batches,
    with_computed_columns,
)
from tonewright.llm.columns import text_or_empty, temp_column_name
from tonewright.llm.filters.feature_table import BROADCAST_BYTES, Features, FeatureTable
from tonewright.llm.kernels import ragged
from tonewright.llm.kernels.hashing import RollingHash
from tonewright.llm.kernels.texts import SPACE, code_points
from tonewright.sources.scratch import stored

UNDETERMINED = "und"
UNSEEN_COUNT = 0.01
MAX_LANGUAGES = 2_000

_PREDICTION = "lang_pred string, lang_score double"
_WHOLE_WORD = 0
_COUNTING_CHUNK_BYTES = 2**20

# Arbitrary salt that distinguishes an n-gram's key from the key of a word with the same letters.
_NGRAM_MARK = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of all training words and n-grams, relative to an unseen feature.

    ``languages`` is sorted by descending training word count. Prediction ties go to the earlier language.
    """

    languages: list[str]
    max_order: int
    table: FeatureTable

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_order: int = 4,
        text: str = "text",
        lang: str = "lang",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> Self:
        """Fit on the word and n-gram counts of all labelled rows. ``broadcast_bytes`` does not affect predictions."""
        labelled = docs.select(
            text_or_empty(text).alias("text"), col(lang).cast("string").alias("lang")
        ).dropna()
        schema = "lang string, order int, key long, count long"
        partial_counts = map_batches(
            labelled, schema, partial(_count_features, max_order=max_order)
        )
        with stored(sum_by_keys(partial_counts, "lang", "order", "key")) as counts:
            max_rows = MAX_LANGUAGES * (max_order + 1)
            totals = (
                sum_by_keys(counts.drop("key"), "lang", "order")
                .limit(max_rows + 1)
                .collect()
            )
            if len(totals) > max_rows:
                raise ValueError(
                    f"Column {lang} has more than {MAX_LANGUAGES} languages"
                )
            languages = [
                name
                for _, name in sorted(
                    (-n, name) for name, order, n in totals if order == _WHOLE_WORD
                )
            ]
            table = FeatureTable.store(
                _compute_feature_scores(counts, totals, languages),
                len(languages),
                broadcast_bytes,
            )
        return cls(languages, max_order, table)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score`` (0 to 1), based only on each row's full text.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    Duplicate rows get the same prediction, and empty input gives empty output. Common words are scored
    map-side, so only the remaining words need a lookup against the model's rare features.
    """
    languages = model.languages
    common = model.table.common
    if not languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    orders = (_WHOLE_WORD, *range(model.max_order, 0, -1))

    def score_common_words(texts: pa.StringArray) -> Arrays:
        words = _TokenizedTexts(texts)
        scores = common.value[words.keys]
        text_scores = ragged.to_lists(
            words.sums(scores).ravel(), np.arange(len(texts) + 1) * len(languages)
        )
        return (
            words.spelled(~scores.any(axis=1)),
            text_scores,
            pa.array(np.diff(words.offsets)),
        )

    def get_lookup_keys(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = _TokenizedTexts(texts)
        keys, word_indices = map(
            np.concatenate, zip(*(words.features(words.numbers, n) for n in orders))
        )
        return keys, ragged.segment_ids(np.diff(words.offsets))[word_indices]

    def predict(
        features: Features,
        texts: pa.StringArray,
        common_scores: pa.ListArray,
        word_counts: pa.Array,
    ) -> Arrays:
        words = _TokenizedTexts(texts)
        n_words = word_counts.to_numpy()
        scores = words.sums(
            _score_with_backoff(words, features, orders)
        ) + common_scores.flatten().to_numpy().reshape(len(texts), -1)
        # Words are strongly correlated, so use the square root of the word count as the softmax temperature.
        odds = np.exp(
            (scores - scores.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(n_words, 1))[:, None]
        )
        best_indices = np.where(n_words > 0, scores.argmax(axis=1), len(languages))
        return pa.array([*languages, UNDETERMINED]).take(best_indices), (
            n_words > 0
        ) / odds.sum(axis=1)

    if model.table.rare is None:
        return with_computed_columns(
            docs,
            _PREDICTION,
            lambda texts: predict(common.value, *score_common_words(texts)),
            text,
        )
    unscored_col, scores_col, n_words_col = temp_cols = [
        temp_column_name() for _ in range(3)
    ]
    partly_scored = with_computed_columns(
        docs,
        f"{unscored_col} string, {scores_col} array<double>, {n_words_col} long",
        score_common_words,
        text,
    )
    return model.table.with_scores(
        partly_scored, _PREDICTION, get_lookup_keys, predict, text, temp_cols
    ).drop(*temp_cols)


class _TokenizedTexts:
    """A chunk of texts split into words. Text ``t`` has the word keys ``keys[numbers[offsets[t]:offsets[t + 1]]]``."""

    def __init__(self, texts: pa.StringArray) -> None:
        characters, text_offsets = code_points(
            pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        )
        is_letter = np.strings.isalpha(characters.view("<U1"))
        self._characters = np.where(is_letter, characters, SPACE)
        self._rolling = RollingHash(self._characters)
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(starts, text_offsets)
        self.numbers, self.keys = pd.factorize(
            self._rolling.of(starts, ends - starts).view(np.int64)
        )
        representatives = np.empty(len(self.keys), np.int64)
        representatives[self.numbers] = np.arange(len(starts))
        self._starts = starts[representatives]
        self._lengths = (ends - starts)[representatives]

    def features(
        self, word_ids: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word or n-gram keys of the given words, and the index in ``word_ids`` of each key's word."""
        if order == _WHOLE_WORD:
            return self.keys[word_ids], np.arange(len(word_ids))
        # N-grams above order 1 include the space on either side to mark word boundaries.
        padding = int(order > 1)
        counts = np.maximum(self._lengths[word_ids] + 2 * padding - order + 1, 0)
        hashes = self._rolling.of(
            ragged.concat_ranges(self._starts[word_ids] - padding, counts), order
        )
        return hashes.view(np.int64) ^ _NGRAM_MARK, ragged.segment_ids(counts)

    def sums(self, scores: np.ndarray) -> np.ndarray:
        """Sum word scores per text, given one row of scores per distinct word."""
        return np.column_stack(
            [
                ragged.sums(column[self.numbers], self.offsets, float)
                for column in scores.T
            ]
        )

    def spelled(self, mask: np.ndarray) -> pa.StringArray:
        """Rebuild each text from the words selected by ``mask``, which has one entry per distinct word."""
        sizes = ((self._lengths + 1) * mask)[self.numbers]
        decoded = (
            self._characters[ragged.concat_ranges(self._starts[self.numbers], sizes)]
            .tobytes()
            .decode("utf-32-le")
        )
        return pa.array(
            [
                decoded[start:stop]
                for start, stop in pairwise(
                    ragged.sizes_to_offsets(sizes)[self.offsets]
                )
            ]
        )


def _score_with_backoff(
    words: _TokenizedTexts, features: Features, orders: tuple[int, ...]
) -> np.ndarray:
    """Score each distinct word using the first of ``orders`` for which it has a known feature."""
    scores = np.zeros((len(words.keys), features.values.shape[1]))
    unscored = np.arange(len(scores))
    for order in orders:
        keys, word_indices = words.features(unscored, order)
        values = features[keys]
        offsets = np.searchsorted(word_indices, np.arange(len(unscored) + 1))
        n_known = ragged.sums(values.any(axis=1), offsets)
        scores[unscored] = (
            ragged.sums(values, offsets, float) / np.maximum(n_known, 1)[:, None]
        )
        unscored = unscored[n_known == 0]
    return scores


def _count_features(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[Arrays]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in chunk_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _COUNTING_CHUNK_BYTES
            ):
                words = _TokenizedTexts(chunk["text"])
                word_counts = np.bincount(words.numbers)
                for order in range(max_order + 1):
                    keys, word_ids = words.features(np.arange(len(words.keys)), order)
                    key_ids, unique_keys = pd.factorize(keys)
                    counts = np.bincount(key_ids, word_counts[word_ids])
                    yield pa.repeat(lang, len(unique_keys)), np.full(
                        len(unique_keys), order
                    ), unique_keys, counts


def _compute_feature_scores(
    counts: DataFrame, totals: list[tuple[str, int, int]], languages: list[str]
) -> DataFrame:
    """Return each ``key`` with its ``values`` (in ``languages`` order) and ``weight`` (maximum relative frequency)."""
    max_totals = dict(sorted((order, total) for _, order, total in totals))
    rows = (
        (name, order, languages.index(name), total, UNSEEN_COUNT / max_totals[order])
        for name, order, total in totals
    )
    totals_df = frame_from_rows(
        counts.sparkSession,
        "lang string, order int, place int, total long, unseen double",
        rows,
    )
    frequency = col("count") / col("total")
    entry = struct("place", ln(frequency / col("unseen")).alias("score"))
    by_key = counts.join(broadcast(totals_df), ["lang", "order"]).groupBy("key")
    scored = by_key.agg(
        collect_list(entry).alias("entries"), F.max(frequency).alias("weight")
    )

    def get_score_or_default(default: Column, lang_index: Column) -> Column:
        return coalesce(
            array_max(F.filter("entries", lambda x: x["place"] == lang_index)["score"]),
            default,
        )

    values = transform(
        array_repeat(lit(0.0), len(languages)), get_score_or_default
    ).cast("array<float>")
    return scored.select("key", values.alias("values"), "weight")
