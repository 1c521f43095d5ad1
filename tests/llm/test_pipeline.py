from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import round_trip
from tonewright.frames import frame_from_rows
from tonewright.llm import jobs
from tonewright.sources.scratch import checkpoint_table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int"

CLEAN_ROWS = [
    (i, generate_text(i, 60), ["hot", "hot", "small", None][i % 4]) for i in range(60)
]
LOW_QUALITY_ROWS = [
    (100 + i, generate_text(100 + i, 60).replace(" ", "%% "), "hot") for i in range(30)
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (200, CLEAN_ROWS[1][1], "small"),
    (201, CLEAN_ROWS[2][1].replace(" ", "  ", 1).capitalize(), None),
]
# Fake credential, used only for testing.
ROW_WITH_SECRET = (
    300,
    f"{generate_text(300, 60)} password=made.up.for.the.test",
    "small",
)
EDGE_CASE_ROWS = [(400 + i, text, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)]
NULL_ID_AND_LONG_ROWS = [
    (None, generate_text(500, 60), "hot"),
    (501, LONG_TEXT, "long"),
]


def write_input_tables(spark, input_dir, rows: list[tuple]) -> str:
    docs = frame_from_rows(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(
        docs, "kept", "fingerprint", "secrets", "taken", "ids"
    ).write.parquet(f"{input_dir}/documents.parquet")
    labels = [
        (row[0], int(row in CLEAN_ROWS))
        for row in rows[::2]
        if row in CLEAN_ROWS + LOW_QUALITY_ROWS
    ]
    frame_from_rows(spark, LABELS_SCHEMA, labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    input_dir = write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_ROWS,
            ROW_WITH_SECRET,
            *EDGE_CASE_ROWS,
            *NULL_ID_AND_LONG_ROWS,
        ],
    )
    docs = jobs.read(spark, input_dir, "documents")
    rows_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_table(stage(spark, docs, input_dir), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def count_documents(rows: list) -> Counter:
    return Counter(row[:3] for row in rows)


def test_quality_stage_drops_only_low_quality_and_short_texts(after):
    assert count_documents(after["quality"]) == Counter(
        [*CLEAN_ROWS, *DUPLICATE_ROWS, ROW_WITH_SECRET, *NULL_ID_AND_LONG_ROWS]
    )


def test_deduplication_stage_keeps_first_row_per_group(after):
    assert count_documents(after["near_duplicates"]) == Counter(
        [*CLEAN_ROWS, ROW_WITH_SECRET, *NULL_ID_AND_LONG_ROWS]
    )


def test_secrets_stage_changes_only_texts_with_secrets(after):
    redacted_row = (300, f"{generate_text(300, 60)} password=[SECRET]", "small")
    assert count_documents(after["secrets"]) == Counter(
        [*CLEAN_ROWS, redacted_row, *NULL_ID_AND_LONG_ROWS]
    )
    assert all(row.n_chars == len(row.text) for row in after["secrets"])


def test_mixing_stage_upsamples_whole_rows_to_approximate_source_targets(after):
    assert (
        set(after["mixing"]) <= set(after["secrets"])
        and max(Counter(after["mixing"]).values()) == 2
    )
    sizes, sampled_words = Counter(), Counter()
    for totals, rows in ((sizes, after["secrets"]), (sampled_words, after["mixing"])):
        for row in rows:
            totals[row.source] += len(brute_force.split_words(row.text))
    for source, target in brute_force.mix_targets(sizes).items():
        assert abs(sampled_words[source] - target) <= (
            60_000 if source == "long" else 31
        )


def test_bpe_stage_encodes_every_mixed_row(after):
    expected = Counter(
        (row.doc_id, *round_trip(jobs.WORD_TOKENIZER, row.text)[0])
        for row in after["mixing"]
    )
    assert Counter((row.doc_id, *row.ids) for row in after["bpe"]) == expected


def test_cli_runs_all_stages_on_empty_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "corpus_pipeline.py",
            write_input_tables(spark, tmp_path, []),
            f"{tmp_path}/ids",
        ],
    )
    corpus_pipeline.main()
    result_df = spark.read.parquet(f"{tmp_path}/ids")
    assert result_df.collect() == [] and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("near_duplicates", 1), ("secrets", 3), ("mixing", 0), ("bpe", 3)],
)
def test_downstream_stages_handle_all_null_rows(spark, name, n_rows):
    docs = frame_from_rows(
        spark,
        f"{DOCUMENTS_SCHEMA}, n_chars long",
        [(None, None, None, None)] * 2 + [(1, "", "a", 0)],
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").count() == n_rows
