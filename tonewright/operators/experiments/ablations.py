"""Ablation studies of text preprocessing and feature settings, evaluated with naive Bayes.

Naive Bayes is fitted from counts alone, so most variants share a single pass over each corpus.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull

from tonewright.frames import frame_from_rows
from tonewright.functions.fields import PARSE_MODES, parse_line
from tonewright.functions.text import NEGATIONS, STOP_WORDS
from tonewright.operators.corpus import labelled_corpus
from tonewright.operators.evaluation.curves import curve_areas
from tonewright.operators.experiments.trials import Trial, run_trials
from tonewright.operators.features.counts import WIDTH, FeatureSpace, term_counts
from tonewright.operators.features.hashing import fit_idf, fit_idf_widths
from tonewright.operators.features.kinds import FEATURES, TERM_COUNTS, TFIDF
from tonewright.operators.features.vocabulary import Vocabulary, build_vocabulary
from tonewright.operators.models.catalog import CLASSIFIERS, NAIVE_BAYES
from tonewright.operators.models.naive_bayes import classify, fit_naive_bayes
from tonewright.operators.models.store import ModelSet
from tonewright.sources.scratch import stored

STOP_LISTS = {
    "full": STOP_WORDS,
    "keep_negations": STOP_WORDS - NEGATIONS,
    "none": frozenset(),
}

_Areas = tuple[float | None, float | None]


def sweep_feature_width(
    train: DataFrame,
    test: DataFrame,
    widths: Sequence[int] = (200, 2_000, 20_000, 200_000),
) -> DataFrame:
    """Compute PR and ROC AUC for each vocabulary size limit and hash bucket count.

    ``n_features`` counts the terms or buckets with non-zero weight. Each vocabulary is a prefix of
    the largest, so the training corpus is scanned once per feature type.
    """
    vocabulary = build_vocabulary(train, max(widths))
    spaces = {(TERM_COUNTS, width): vocabulary.narrowed(width) for width in widths}
    spaces |= {
        (TFIDF, width): idf for width, idf in fit_idf_widths(train, widths).items()
    }
    return _compare_feature_spaces("feature string, width int", spaces, test)


def sweep_min_doc_freq(
    train: DataFrame, test: DataFrame, min_freqs: Sequence[int] = (1, 5, 25, 125)
) -> DataFrame:
    """Compute PR and ROC AUC for each minimum document frequency of a term or hash bucket."""
    with stored(term_counts(train)) as counts:
        spaces = {
            (TERM_COUNTS, min_freq): Vocabulary.from_counts(counts, WIDTH, min_freq)
            for min_freq in min_freqs
        }
    idf = fit_idf(train)
    spaces |= {
        (TFIDF, min_freq): replace(idf, min_doc_freq=min_freq) for min_freq in min_freqs
    }
    return _compare_feature_spaces("feature string, min_doc_freq int", spaces, test)


def run_stopword_ablation(
    train: DataFrame,
    test: DataFrame,
    stop_lists: Mapping[str, Collection[str]] = STOP_LISTS,
    size: int = WIDTH,
) -> DataFrame:
    """Compute PR and ROC AUC for each stop word list. The input ``terms`` must still include stop words.

    Removing a word does not affect other words' counts, so every list's vocabulary is derived from
    one base vocabulary, oversized by the length of the longest list.
    """
    vocabulary = build_vocabulary(train, size + max(map(len, stop_lists.values())))
    spaces = {
        (name,): vocabulary.narrowed(size, without=stop_words)
        for name, stop_words in stop_lists.items()
    }
    return _compare_feature_spaces("stop_list string", spaces, test).withColumnRenamed(
        "n_features", "vocab_size"
    )


def sweep_smoothing(
    train: DataFrame, test: DataFrame, alphas: Sequence[float] = (0.1, 1.0, 10.0, 100.0)
) -> DataFrame:
    """Compute PR and ROC AUC for each feature type and additive smoothing value."""
    rows = []
    for feature, kind in FEATURES.items():
        space = kind.fit(train)
        models = ModelSet(
            space, {str(alpha): fit_naive_bayes(space, alpha) for alpha in alphas}
        )
        areas = _compute_areas_by_model(
            models.score(test, ["label"]), list(models.classifiers)
        )
        rows += [
            (feature, alpha, *metrics)
            for alpha, metrics in zip(alphas, areas, strict=True)
        ]
    return frame_from_rows(
        train.sparkSession,
        "feature string, smoothing double, pr double, auc double",
        rows,
    )


def run_parse_mode_ablation(train_lines: DataFrame, test_lines: DataFrame) -> DataFrame:
    """Compare PR and ROC AUC between plain comma splitting and quote-aware CSV parsing of ``line``."""

    def parse_corpus(lines: DataFrame, mode: str) -> DataFrame:
        return labelled_corpus(
            lines.select("line_id", *parse_line("line", mode)), "line_id"
        )

    variants = {
        mode: (parse_corpus(train_lines, mode), parse_corpus(test_lines, mode))
        for mode in PARSE_MODES
    }
    return _compare_corpora("mode", variants)


def run_title_ablation(train_reviews: DataFrame, test_reviews: DataFrame) -> DataFrame:
    """Compare PR and ROC AUC on the same reviews using ``text`` only, ``title`` only and both."""

    def build_corpus(reviews: DataFrame, fields: Sequence[str]) -> DataFrame:
        concatenated = reviews.filter(isnotnull("text")).withColumn(
            "text", concat_ws(" ", *fields)
        )
        return labelled_corpus(concatenated, "review_id")

    variants = {
        "_and_".join(fields): (
            build_corpus(train_reviews, fields),
            build_corpus(test_reviews, fields),
        )
        for fields in (["text"], ["title"], ["title", "text"])
    }
    return _compare_corpora("fields", variants)


def _compare_corpora(
    column: str, variants: Mapping[str, tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Evaluate each named train/test pair with its own vocabulary, returning one row per pair."""
    trials = [
        Trial(train, test, {name: CLASSIFIERS[NAIVE_BAYES]})
        for name, (train, test) in variants.items()
    ]
    return frame_from_rows(
        trials[0].train.sparkSession,
        f"{column} string, n_train bigint, n_test bigint, vocab_size int, pr double, auc double",
        (
            (name, run.n_train, run.n_test, run.width, run.pr, run.auc)
            for name, run in run_trials(trials).items()
        ),
    )


def _compare_feature_spaces(
    key_schema: str, spaces: Mapping[tuple, FeatureSpace], test: DataFrame
) -> DataFrame:
    """Return one row per feature space from a single pass over ``test``. Empty vocabularies get null AUCs."""
    names = [f"model_{i}" for i in range(len(spaces))]
    scored, score_columns = test, []
    for name, space in zip(names, spaces.values()):
        if space.counts.width:
            scored = classify(space, scored).select(
                *scored.columns, col("score").alias(name)
            )
            score_columns.append(name)
    areas = _compute_areas_by_model(
        scored.unpivot("label", score_columns, "model", "score"), names
    )
    rows = (
        (*key, space.n_active, *metrics)
        for (key, space), metrics in zip(spaces.items(), areas)
    )
    return frame_from_rows(
        test.sparkSession, f"{key_schema}, n_features int, pr double, auc double", rows
    )


def _compute_areas_by_model(scores: DataFrame, models: Sequence[str]) -> list[_Areas]:
    with stored(scores) as materialized:
        areas = {
            row.model: (row.pr, row.auc)
            for row in curve_areas(materialized, ["model"]).collect()
        }
    return [areas.get(model, (None, None)) for model in models]
