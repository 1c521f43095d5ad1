"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct, transform

from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    generate_words,
)
from tests.support.results import evaluate_expression, get_query_plan
from tonewright.llm import jobs, redact_secrets, scan_secrets
from tonewright.llm.filters.randomness import (
    ENCODINGS,
    run_randomness_tests,
    select_by_fdr,
    structure_p_value,
)
from tonewright.llm.filters.secrets import secret_spans

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret",
        "passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
    ),
    *(
        " ",
        "\n",
        "é",
        "😀",
        "AKIA",
        "ZZ99ZZ99",
        "0123abcd",
        "deadbeef",
        "x.y-z_w/",
        "token=",
        'secret" = "',
    ),
]


def random_tokens(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def collect_spans(spark, texts: list) -> list[list[tuple]]:
    return [
        [span[:3] for span in spans]
        for spans in evaluate_expression(spark, secret_spans("value"), texts)
    ]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        LONG_TEXT + " é" + " 0123456789abcdef" * 5000,
    ]
    expected = [brute_force.find_pattern_secrets(text) for text in texts]
    assert [
        [span for span in spans if span[0] != "random"]
        for spans in collect_spans(spark, texts)
    ] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_random_strings_have_correct_encoding_and_standard_normal_scores(spark):
    tokens = [
        token
        for alphabet in ENCODINGS.values()
        for token in random_tokens(alphabet, 400, 150)
    ]
    results = evaluate_expression(spark, run_randomness_tests(col("value")), tokens)
    assert [result.encoding for result in results] == [
        name for name in ENCODINGS for _ in range(150)
    ]
    scores = np.array([result[1:] for result in results]).reshape(
        len(ENCODINGS), 150, 3
    )
    assert (
        np.abs(scores.mean(axis=1)).max() < 0.3
        and np.abs(scores.std(axis=1) - 1).max() < 0.2
    )


def test_uniformity_runs_and_serial_tests_detect_non_random_strings(spark):
    base62 = ENCODINGS["base62"]
    few_symbols = "a0Z" * 20
    grouped_by_class = "3917052846" + "qzbmhwetxc" + "KRDYAVNFUJ"
    sequential = 3 * base62
    scores = evaluate_expression(
        spark,
        run_randomness_tests(col("value")),
        [few_symbols, grouped_by_class, sequential, "both+kinds_of/signs-"],
    )
    assert (
        scores[0].uniformity > 4
        and scores[1].runs > 4
        and scores[2].serial > 4
        and scores[3] is None
    )


def test_flags_random_keys_but_not_words_paths_or_identifiers(spark):
    keys = [
        token
        for alphabet in ENCODINGS.values()
        for token in random_tokens(alphabet, 40, 50)
    ]
    non_secrets = [
        separator.join(generate_words(seed, 6))
        for seed in range(100)
        for separator in ("", "_", "/", "-")
    ]
    non_secrets += [
        "".join(word.title() for word in generate_words(seed, 6)) for seed in range(100)
    ]
    non_secrets += [
        "AbstractSingletonProxyFactoryBean",
        "counterrevolutionaries",
        "DONAUDAMPFSCHIFFFAHRT",
        "-" * 80,
    ]
    detected_spans = collect_spans(
        spark, [f"see {token}." for token in keys + non_secrets]
    )
    flagged = [
        ("random", 4, 4 + len(token)) in spans
        for token, spans in zip(keys + non_secrets, detected_spans)
    ]
    assert np.mean(flagged[: len(keys)]) > 0.97
    assert not any(flagged[len(keys) :])


def test_longer_random_strings_have_smaller_p_values(spark):
    tokens = [
        token
        for length in (8, 20, 60)
        for token in random_tokens(ENCODINGS["base62"], length, 51)
    ]
    p_short, p_medium, p_long = np.median(
        np.reshape(
            evaluate_expression(spark, structure_p_value(col("value")), tokens), (3, -1)
        ),
        1,
    )
    assert p_short > 5 * p_medium > 25 * p_long


def test_fdr_selection_uses_step_up_procedure(spark):
    candidates = transform("value", lambda p: struct(p.alias("p_value")))
    p_value_lists = [[0.9, 0.03, 0.035, 0.02], [0.04], [0.04, 0.5], []]
    selected = evaluate_expression(
        spark,
        select_by_fdr(candidates, 0.05)["p_value"],
        p_value_lists,
        "array<double>",
    )
    assert selected == [[0.02, 0.03, 0.035], [0.04], [], []]


def test_redaction_replaces_exactly_the_detected_spans(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "0123456789abcdef",
        *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)),
    ]
    texts.append(LONG_TEXT + " 😀 0123456789abcdef" * 3000)
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "secrets"
    ).withColumn("n_chars", lit(-1).cast("long"))
    redacted_df = redact_secrets(docs, placeholder="#", length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    for row, text, spans in zip(
        redacted_df.collect(),
        texts,
        evaluate_expression(spark, secret_spans("value"), texts),
        strict=True,
    ):
        secret_offsets = {
            i for span in spans for i in range(span.secret_start, span.end)
        }
        expected = text and "".join(
            c if i not in secret_offsets else "" if i - 1 in secret_offsets else "#"
            for i, c in enumerate(text)
        )
        assert (row.text, row.n_chars, row.secrets) == (
            expected,
            len(expected) if spans else -1,
            "theirs",
        )


@pytest.mark.parametrize("rows", [[], [(None, "token=abcdefghijkl")] * 2])
def test_scan_preserves_rows_and_overwrites_conflicting_column(spark, rows):
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets")
    )
    assert [list(map(tuple, row.secrets)) for row in scanned_df.collect()] == [
        [("assign", 0, 18, 6)]
    ] * len(rows)


def test_secret_scan_job_reports_pattern_spans_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_texts
):
    result_df = jobs.secret_scan(spark, sample_dir)
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    for row, (doc_id, text) in zip(
        sorted(result_df.collect()), sample_texts, strict=True
    ):
        spans = brute_force.find_pattern_secrets(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            brute_force.sha256_hex(",".join(formatted_spans)),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == formatted_spans
