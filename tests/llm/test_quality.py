import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import get_query_plan
from tonewright.frames import frame_from_rows
from tonewright.llm import QualityModel, drop_low_quality, jobs, judge_quality
from tonewright.llm.filters.quality import N_FEATURES

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"
NEUTRAL_MODEL = QualityModel(np.zeros(N_FEATURES))


def test_counts_match_brute_force_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "é# ", "a\n"], k=rng.randint(5, 90)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} <\n{generate_text(99, 30)}",
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    docs = with_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "n_words", "kept"
    )
    scored_rows = (
        judge_quality(docs, NEUTRAL_MODEL).select(*COUNT_COLUMNS, "kept").collect()
    )
    assert [row[:-1] for row in scored_rows] == [
        brute_force.quality_counts(text) for text in texts
    ]
    assert all(row.kept != row.base_failed for row in scored_rows)


def test_drop_low_quality_preserves_columns_and_evaluates_udf_once(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 30)), (2, None), (3, "too short")]),
        "n_words",
        "kept",
    )
    filtered_df = drop_low_quality(docs, NEUTRAL_MODEL)
    assert get_query_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(filtered_df)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.collect() == docs.collect()[:1]
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_rows(spark, sample_dir):
    docs, labels = (
        jobs.read(spark, sample_dir, table) for table in ("documents", "labels")
    )
    model = QualityModel.fit(docs, labels.filter("doc_id % 3 > 0"))
    scored_df = judge_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
    )
    y_prob, y_true = np.array(
        scored_df.select("quality_probability", "quality").collect()
    ).T
    assert (y_prob[y_true == 1] >= 0.5).mean() > 0.98 and (
        y_prob[y_true == 0] < 0.5
    ).mean() > 0.85
    assert ((y_prob - y_true) ** 2).mean() < 0.02


def test_training_tolerates_dirty_labels_and_duplicate_rows(spark):
    def generate_low_quality_text(seed: int) -> str:
        return generate_text(seed, 40).replace(" ", " ~~ ")

    rows = [
        (i, generate_low_quality_text(i) if i % 2 else generate_text(i, 40))
        for i in range(90)
    ]
    labels = [(i, 1 - i % 2) for i in range(95)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 7),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *rows[:9], (90, None), (None, "no id")]),
        "label",
        "quality",
    )
    model = QualityModel.fit(
        docs, frame_from_rows(spark, LABELS_SCHEMA, labels), max_rows=80
    )
    scored_df = judge_quality(
        documents(
            spark, [(1, generate_text(500, 40)), (2, generate_low_quality_text(500))]
        ),
        model,
    )
    assert scored_df.select("base_failed", "kept").collect() == [
        (False, True),
        (False, False),
    ]


@pytest.mark.parametrize("n_rows", [0, 5])
def test_falls_back_to_rules_when_a_class_is_missing(spark, n_rows):
    docs = documents(spark, [(i, generate_text(i, 30)) for i in range(n_rows)])
    model = QualityModel.fit(docs, docs.select("doc_id", lit(0).alias("quality")))
    assert (
        judge_quality(docs, model).select("quality_probability", "kept").collect()
        == [(0.5, True)] * n_rows
    )


def test_document_quality_job_matches_brute_force_counts_and_labels(
    spark, sample_dir, sample_texts
):
    rows = sorted(jobs.document_quality(spark, sample_dir).collect())
    assert [row[:7] for row in rows] == [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in sample_texts
    ]
    labels = dict(
        jobs.read(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    classified_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in classified_rows]) > 0.99
