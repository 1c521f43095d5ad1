from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import round_trip
from tests.support.results import get_query_plan
from tonewright.llm import TokenFiles, jobs, tokenizer_path, write_token_files

END_ID = 70_000
ROWS = [
    *((50 - 7 * i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])),
    *((i % 40, generate_text(i % 50, 30)) for i in range(300)),
    (None, "without an id"),
]


def encode_to_bytes(text: str | None, end_id: int) -> bytes:
    return np.array(
        [*round_trip(jobs.BYTE_TOKENIZER, text)[0], end_id], "<u4"
    ).tobytes()


def write(docs, output_dir) -> TokenFiles:
    return write_token_files(
        docs,
        str(output_dir / "tokens"),
        tokenizer_path(jobs.BYTE_TOKENIZER),
        END_ID,
        block_ids=500,
    )


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory) -> TokenFiles:
    return write(
        with_conflicting_columns(documents(spark, ROWS), "offset", "packed"),
        tmp_path_factory.mktemp("files"),
    )


@pytest.fixture(scope="module")
def stream(files) -> list:
    return files.documents().orderBy("start").collect()


def test_rows_round_trip_in_doc_id_order_with_contiguous_offsets(stream):
    assert Counter((row.doc_id, row.ids) for row in stream) == Counter(
        (i, encode_to_bytes(text, END_ID)) for i, text in ROWS
    )
    assert [row.doc_id for row in stream] == [
        *sorted(doc_id for doc_id, _ in ROWS[:-1]),
        None,
    ]
    assert [row.start for row in stream] == list(
        accumulate((row.n_tokens for row in stream[:-1]), initial=0)
    )


def test_stream_is_independent_of_input_order(spark, tmp_path, stream):
    assert (
        write(documents(spark, ROWS[::-1]), tmp_path)
        .documents()
        .orderBy("start")
        .collect()
        == stream
    )


def test_token_ids_are_packed_at_minimum_bit_width(files):
    for block in pq.read_table(f"{files.path}/blocks").to_pylist():
        assert len(block["packed"]) == (17 * block["n_ids"] + 7) // 8
        assert block["n_ids"] <= 500 or len(block["doc_ids"]) == 1


def test_supports_random_access_by_token_span_and_document_range(files, stream):
    token_ids = np.frombuffer(b"".join(row.ids for row in stream), "<u4")
    for start, stop in (
        (0, 1),
        (13, 13),
        (len(token_ids) - 9001, len(token_ids) - 11),
        (len(token_ids) - 3, len(token_ids) + 50),
    ):
        assert files.span(start, stop).tolist() == token_ids[start:stop].tolist()
    range_df = files.documents(10, 12)
    assert "GreaterThanOrEqual(last_doc,10)" in get_query_plan(range_df, "formatted")
    assert range_df.orderBy("start").collect() == [
        row for row in stream if row.doc_id in (10, 11, 12)
    ]


def test_empty_input_writes_empty_stream_that_cannot_be_overwritten(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).documents().collect() == []
    with pytest.raises(FileExistsError):
        write(documents(spark, []), tmp_path)


def test_packed_tokens_job_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    expected, start = [], 0
    for doc_id, text in sample_texts:
        token_bytes = encode_to_bytes(text, 0)
        expected.append((doc_id, start, len(token_bytes) // 4, crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert sorted(jobs.packed_tokens(spark, sample_dir).collect()) == expected
