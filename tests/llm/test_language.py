import re
from collections import Counter, defaultdict
from math import log
from zlib import crc32

import numpy as np
import pytest

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    generate_words,
)
from tests.support.results import get_query_plan
from tonewright import runtime
from tonewright.frames import frame_from_rows
from tonewright.llm import LanguageModel, identify_languages, jobs
from tonewright.llm.filters.language import UNSEEN_COUNT

SCHEMA = "text string, lang string"
SYLLABLES = {
    "first": ["ka", "lo", "mi", "ren"],
    "second": ["ka", "zü", "ßo", "tra"],
    "third": ["да", "нет", "мы"],
}
TRAINING_ROWS = [
    (" ".join(generate_words(i, 60 - 9 * i, syllables)), lang)
    for i, (lang, syllables) in enumerate(SYLLABLES.items())
] * 2
SHORT_TEXTS = [
    "KA",
    "ka-ka, ka7",
    "kakakakaka",
    "xkax",
    "xax",
    "r",
    "trax mix",
    "qqq",
    "ДАДАДАДАДА ka",
    "o a",
    "KA",
]


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def plain_prediction(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for example, lang in TRAINING_ROWS:
        for order in range(5):
            counts[lang, order].update(
                f for word in example.split() for f in features(word, order)
            )

    def score_word(word: str) -> list[float]:
        for order in (0, 4, 3, 2, 1):
            freq_tables = [counts[lang, order] for lang in SYLLABLES]
            if known_features := [
                f
                for f in features(word, order)
                if any(f in table for table in freq_tables)
            ]:
                unseen_prob = UNSEEN_COUNT / max(table.total() for table in freq_tables)
                return [
                    np.mean(
                        [log(t[f] / t.total() or unseen_prob) for f in known_features]
                    )
                    for t in freq_tables
                ]
        return [0.0] * len(SYLLABLES)

    scores = np.array(
        [score_word(word) for word in re.findall(r"[^\W\d_]+", text.lower())]
    )
    odds = np.exp((scores.sum(axis=0) - scores.sum(axis=0).max()) / len(scores) ** 0.5)
    return list(SYLLABLES)[odds.argmax()], pytest.approx(1 / odds.sum(), abs=1e-4)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        *TRAINING_ROWS,
        (None, "first"),
        ("123", "letterless"),
        ("kalo ignored", None),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(frame_from_rows(spark, SCHEMA, rows), "total")
    )


@pytest.fixture(scope="module")
def split_model(spark) -> LanguageModel:
    return LanguageModel.fit(
        frame_from_rows(spark, SCHEMA, TRAINING_ROWS), broadcast_bytes=2000
    )


def collect_predictions(spark, model: LanguageModel, texts: list) -> list:
    predictions = identify_languages(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), "lang_pred", "lang", "keys"
        ),
        model,
    )
    return list(
        map(
            tuple,
            predictions.orderBy("doc_id").select("lang_pred", "lang_score").collect(),
        )
    )


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    assert collect_predictions(spark, model, SHORT_TEXTS) == [
        plain_prediction(text) for text in SHORT_TEXTS
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 😀 ² _"]
    for text, (lang, score) in zip(
        texts, collect_predictions(spark, model, texts), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_scores_long_text_without_truncation(spark, model):
    assert collect_predictions(spark, model, ["да нет " * 20_000 + LONG_TEXT]) == [
        ("first", 1.0)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_broadcast_limit_does_not_affect_predictions(spark, broadcast_bytes):
    fitted_model = LanguageModel.fit(
        frame_from_rows(spark, SCHEMA, TRAINING_ROWS), broadcast_bytes=broadcast_bytes
    )
    broadcast_table = fitted_model.table.common.value
    assert (
        broadcast_table.keys.nbytes + broadcast_table.values.nbytes <= broadcast_bytes
        and fitted_model.table.rare.count() > 100
    )
    assert collect_predictions(spark, fitted_model, [None, *SHORT_TEXTS]) == [
        ("und", 0),
        *map(plain_prediction, SHORT_TEXTS),
    ]


def test_joins_rows_to_materialized_predictions_without_feature_arrays(
    spark, split_model
):
    predictions = identify_languages(
        documents(spark, enumerate(SHORT_TEXTS)), split_model
    )
    plan = get_query_plan(predictions, "formatted")
    assert "Join" in plan and "Python" not in plan and "array<" not in plan


def test_join_preserves_edge_case_and_duplicate_rows(spark, model, split_model):
    texts = [*EDGE_CASE_TEXTS, *SHORT_TEXTS, LONG_TEXT]
    rows = [
        *enumerate(texts),
        *enumerate(texts),
        (None, None),
        (None, "trax mix"),
        (1, "kalo да"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "lang_score", "keys", "values", "level"
    ).repartition(3)
    join_result, broadcast_result = (
        identify_languages(docs, lang_model).orderBy("doc_id", "text")
        for lang_model in (split_model, model)
    )
    assert join_result.dtypes == broadcast_result.dtypes
    expected = [
        row.asDict() | {"lang_score": pytest.approx(row.lang_score, rel=1e-12)}
        for row in broadcast_result.collect()
    ]
    assert [row.asDict() for row in join_result.collect()] == expected and len(
        expected
    ) == len(rows)
    assert collect_predictions(spark, split_model, []) == []


def test_heavily_duplicated_text_triggers_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for conf_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "4k")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    fitted_model = LanguageModel.fit(
        frame_from_rows(session, SCHEMA, TRAINING_ROWS), broadcast_bytes=0
    )
    docs = session.range(0, 9000, 1, 8).selectExpr(
        "sha1(string(id))", "if(id % 3 = 0, 'да', 'mi' || id) AS text"
    )
    predictions = identify_languages(docs, fitted_model)
    assert Counter(row.lang_pred for row in predictions.collect()) == {
        "third": 3000,
        "first": 6000,
    }
    assert "skew=true" in get_query_plan(predictions)


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_rare_features_use_hash_join_only_within_memory_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    fitted_model = LanguageModel.fit(
        frame_from_rows(session, SCHEMA, TRAINING_ROWS), broadcast_bytes=0
    )
    assert join in get_query_plan(
        session.range(9).toDF("key").join(fitted_model.table.rare, "key")
    )
    assert collect_predictions(session, fitted_model, SHORT_TEXTS) == [
        plain_prediction(text) for text in SHORT_TEXTS
    ]


def test_fit_and_predict_handle_empty_input(spark):
    empty_model = LanguageModel.fit(frame_from_rows(spark, SCHEMA, []))
    assert collect_predictions(spark, empty_model, ["words"]) == [("und", 0)]
    assert collect_predictions(spark, empty_model, []) == []


def test_job_is_accurate_on_held_out_split(spark, sample_dir, sample_documents):
    rows = sorted(jobs.document_languages(spark, sample_dir).collect())
    assert [row.held_out for row in rows] == [
        crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in sample_documents
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, sample_documents)
                if row.held_out
            ]
        )
        > 0.97
    )
