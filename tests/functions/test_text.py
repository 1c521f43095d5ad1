import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover

from tests.support import brute_force
from tests.support.made_up import EDGE_CASE_TEXTS
from tests.support.results import evaluate_expression
from tonewright.functions.text import (
    STOP_WORDS,
    normalize_text,
    remove_stopwords,
    tokenize,
)
from tonewright.operators.corpus import with_terms
from tonewright.sources.tables import read_table


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Don't BUY it!!", "don t buy it  "),
        ("Café 5*", "caf    "),
        ("a_b\\nc", "a b nc"),
        ("a👍b", "a b"),
        ("İ\N{KELVIN SIGN}", "i k"),
        ("", ""),
        (None, None),
    ],
)
def test_normalize_text_replaces_each_code_point_outside_a_to_z_with_space(
    spark, text, expected
):
    assert evaluate_expression(spark, normalize_text("value"), [text]) == [expected]


def test_normalize_text_is_idempotent(spark):
    normalized = evaluate_expression(spark, normalize_text("value"), EDGE_CASE_TEXTS)
    assert evaluate_expression(spark, normalize_text("value"), normalized) == normalized


@settings(max_examples=8, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=20, max_size=60))
def test_normalize_and_tokenize_match_python_reference(spark, texts):
    assert evaluate_expression(spark, normalize_text("value"), texts) == [
        re.sub("[^a-z]", " ", text.lower()) for text in texts
    ]
    assert evaluate_expression(spark, tokenize("value"), texts) == [
        brute_force.split_words(text) for text in texts
    ]


def test_tokenize_does_not_truncate_long_text(spark):
    (words,) = evaluate_expression(
        spark, tokenize("value"), ["word " * 100_000 + "End"]
    )
    assert (len(words), words[-1]) == (100_001, "end")


def test_tokenize_supports_non_latin_scripts_with_custom_pattern(spark):
    assert evaluate_expression(
        spark, tokenize("value", r"\p{L}+"), ["Café, ПРИВЕТ"]
    ) == [["café", "привет"]]


def test_remove_stopwords_preserves_order_and_duplicates(spark):
    words = [["not", "good", "not", "good"], ["i", "would", "i", "won", "t"], []]
    assert evaluate_expression(
        spark, remove_stopwords("value"), words, "array<string>"
    ) == [["good", "good"], ["would"], []]


@pytest.mark.parametrize(
    ("stop_words", "kept"), [((), ["it's", "a\\b", "the"]), (["IT'S", "a\\b"], ["the"])]
)
def test_remove_stopwords_accepts_empty_list_and_special_characters(
    spark, stop_words, kept
):
    assert evaluate_expression(
        spark,
        remove_stopwords("value", stop_words),
        [["it's", "a\\b", "the"]],
        "array<string>",
    ) == [kept]


def test_default_stop_words_include_negations_but_not_all_modal_verbs():
    assert len(STOP_WORDS) == 153
    assert {"no", "nor", "not"} <= STOP_WORDS
    assert not {"would", "could", "cannot", "ought"} & STOP_WORDS


def test_terms_match_mllib_transformers(spark, made_up_dir):
    reviews = with_terms(read_table(spark, made_up_dir, "train_reviews")).withColumn(
        "text", normalize_text("text")
    )
    tokenized = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"\W"
    ).transform(reviews)
    result = StopWordsRemover(
        inputCol="words", outputCol="kept", stopWords=sorted(STOP_WORDS)
    ).transform(tokenized)
    assert result.filter("terms IS DISTINCT FROM kept").isEmpty()
