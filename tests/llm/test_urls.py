from collections import Counter
from math import log

import numpy as np
import pytest

from tests.llm.made_up import with_conflicting_columns, generate_words
from tests.support.results import assert_same_table, run_sql
from tonewright.frames import frame_from_columns, frame_from_rows
from tonewright.llm import UrlRule, jobs, judge_urls
from tonewright.llm.filters.markov import (
    END,
    START,
    UNSEEN_PROBABILITY,
    MarkovModelPair,
)

LONG_PATH = "/en/" + "é😀x" * 200_000
EXPECTED_BY_URL = {
    "https://A.Example.NET/en/1?q=/de/#x": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://example.com/de/a://b": (
        "example.com",
        "/de/a://b",
        "example.com/de/",
        "block",
    ),
    "://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    "http://example.net?/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://planet/": ("planet", "/", None, None),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_edge_case_urls_match_longest_rule_and_always_get_a_verdict(spark):
    pages = with_conflicting_columns(
        frame_from_columns(spark, "url string", [*EXPECTED_BY_URL, *EXPECTED_BY_URL]),
        "host",
        "verdict",
        "text",
    )
    rows = judge_urls(pages, jobs.URL_RULES).collect()
    assert [
        (row.host, row.path, row.rule, row.rule and row.verdict) for row in rows
    ] == 2 * list(EXPECTED_BY_URL.values())
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 10**6])
def test_markov_models_match_smoothing_formula_regardless_of_broadcast_limit(
    spark, broadcast_bytes
):
    examples = [("/".join(generate_words(i, 3)), i % 3 > 0) for i in range(40)]
    padded = [(START + text + END, accepted) for text, accepted in examples]
    ngrams = [
        (text[i : i + n], label)
        for text, label in padded
        for n in (1, 2, 3, 4)
        for i in range(len(text) - n + 1)
    ]
    frequent_ngrams = {
        ngram
        for ngram, count in Counter(ngram for ngram, _ in ngrams).items()
        if count >= 3
    }
    counts = Counter(pair for pair in ngrams if pair[0] in frequent_ngrams)

    def smoothed_probability(context: str, symbol: str, accepted: bool) -> float:
        backoff = (
            smoothed_probability(context[1:], symbol, accepted)
            if context
            else UNSEEN_PROBABILITY
        )
        successor_counts = [
            n
            for (ngram, label), n in counts.items()
            if ngram[:-1] == context and label == accepted and ngram != START
        ]
        context_count = counts[context, accepted] if context else sum(successor_counts)
        escape_count = len(successor_counts) + context_count - sum(successor_counts)
        return (
            (counts[context + symbol, accepted] + escape_count * backoff)
            / (context_count + len(successor_counts))
            if context_count
            else backoff
        )

    def mean_log_likelihood(text: str, accepted: bool) -> float:
        return np.mean(
            [
                log(smoothed_probability(text[max(i - 3, 0) : i], text[i], accepted))
                for i in range(1, len(text))
            ]
        )

    models = MarkovModelPair.fit(
        frame_from_rows(spark, "text string, accepted boolean", examples),
        3,
        3,
        broadcast_bytes,
    )
    texts = ["", "kalo/mi", "unknown😀", examples[0][0]]
    expected = {
        text: mean_log_likelihood(START + text + END, False)
        - mean_log_likelihood(START + text + END, True)
        for text in texts
    }
    scored_df = models.with_log_ratio(
        frame_from_columns(spark, "url string", texts), "url"
    )
    assert dict(scored_df.collect()) == pytest.approx(expected)


def test_unmatched_urls_are_classified_like_similar_rule_matched_urls(spark):
    spam_fragments = ["win", "xxx", "777", "-pills", "cash"]

    def generate_url(seed: int, domain: str, is_spam: bool) -> str:
        subdomain, *path = (
            generate_words(seed, 5, spam_fragments)
            if is_spam
            else generate_words(seed, 5)
        )
        return f"https://{subdomain}.{domain}/{'/'.join(path)}"

    matched_urls = [
        generate_url(i, "bad" if i % 2 else "good", i % 2) for i in range(600)
    ]
    unmatched_urls = [generate_url(1000 + i, "other", i % 2) for i in range(100)]
    pages = frame_from_columns(spark, "url string", matched_urls + unmatched_urls)
    verdicts_df = judge_urls(
        pages, [UrlRule("allow", "good"), UrlRule("block", "bad")]
    ).filter("rule is null")
    assert [row.verdict for row in verdicts_df.collect()] == ["allow", "block"] * 50


@pytest.mark.parametrize("urls", [[], ["http://example.com/"]])
def test_allows_all_urls_without_training_data(spark, urls):
    verdicts_df = judge_urls(frame_from_columns(spark, "url string", urls), [])
    assert verdicts_df.select("rule", "verdict").collect() == [(None, "allow")] * len(
        urls
    )


def test_url_verdicts_job_matches_reference_sql(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule is null, null, verdict) as verdict"
    )
    assert_same_table(rule_matches_df, run_sql(jobs.URL_RULE_MATCHES_SQL, sample_dir))
    agreement = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in verdicts_df.collect()
        if row.rule
    ]
    assert np.mean(agreement) > 0.8
