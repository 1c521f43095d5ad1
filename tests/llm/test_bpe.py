import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support.results import get_query_plan
from tonewright.frames import frame_from_columns
from tonewright.llm import decode_bpe, encode_bpe, jobs, tokenizer_path
from tonewright.llm.tokens import pieces
from tonewright.llm.tokens.backtracking import BacktrackingEncoder
from tonewright.llm.tokens.bpe import BpeCodec
from tonewright.llm.tokens.library import LibraryTokenizer

TOKENIZER_FILES = [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!'sdA1é\u0301\u00a0\u2028\u3000\x85\x1f",
    "<|endoftext|>",
    "the",
    "ΑΣ",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
    ).map("".join),
    max_size=4,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


@cache
def codec(name: str) -> BpeCodec:
    return BpeCodec(tokenizer_path(name))


@cache
def piecewise(name: str) -> LibraryTokenizer:
    return LibraryTokenizer(tokenizer_path(name))


def round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_encode_and_decode_match_huggingface(name, texts):
    ids, offsets = codec(name).encode(pa.array(texts, pa.string()))
    actual = zip(
        (token_ids.tolist() for token_ids in np.split(ids, offsets[1:])),
        codec(name).decode(ids, offsets).to_pylist(),
    )
    assert list(actual) == [round_trip(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = piecewise(name).encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]] == [
        round_trip(name, text)[0] for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_standard_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {token: i for i, token in enumerate(tokens)}
    encoder = BacktrackingEncoder(vocabulary, merges)
    reference_bpe = BPE(vocabulary, merges)
    for length in range(200):
        word = "".join(rng.choices("aab", k=length % 40))
        assert encoder.encode(word) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


def test_full_cache_stays_within_limit_and_encodes_correctly(monkeypatch):
    monkeypatch.setattr(pieces, "MEMORY_BYTES", 1000)
    encode = BpeCodec(tokenizer_path(jobs.BYTE_TOKENIZER)).encode
    for start in range(0, 300, 20):
        text = " ".join(f"w{i}" for i in range(start, start + 30))
        assert (
            encode(pa.array([text]))[0].tolist()
            == round_trip(jobs.BYTE_TOKENIZER, text)[0]
        )
        assert 0 < encode.remembered_bytes <= 1000


def test_text_is_not_split_when_tokenizer_adds_prefix_space(tmp_path):
    definition = pieces.read_tokenizer_definition(tokenizer_path(jobs.BYTE_TOKENIZER))
    assert pieces.supports_splitting(definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(definition))
    text = "one,two\nthree"
    assert (
        BpeCodec(path).encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_file(str(path)).encode(text).ids
    )


def test_rejects_tokenizer_with_unsupported_features(tmp_path):
    definition = pieces.read_tokenizer_definition(tokenizer_path(jobs.BYTE_TOKENIZER))
    definition["model"]["dropout"] = 0.1
    (path := tmp_path / "dropout.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(path)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 100_000]
    docs = with_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "ids", "decoded"
    ).coalesce(2)
    result = decode_bpe(encode_bpe(docs, tokenizer_path(name)), tokenizer_path(name))
    assert result.columns == docs.columns and "Exchange" not in get_query_plan(result)
    assert [(row.ids, row.decoded) for row in result.collect()] == [
        round_trip(name, text) for text in texts
    ]


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    df = frame_from_columns(
        spark, "ids array<int>", [None, [], [15496, None, -1, 10**6, 0], [127]]
    ).coalesce(1)
    decoded = decode_bpe(df, tokenizer_path(jobs.BYTE_TOKENIZER))
    assert [row.decoded for row in decoded.collect()] == ["", "", "Hello!", "\ufffd"]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_bpe(
            documents(spark, []), tokenizer_path(jobs.WORD_TOKENIZER), decode=True
        ).collect()
        == []
    )


def test_round_trip_job_matches_huggingface(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts:
        ids, decoded = round_trip(jobs.WORD_TOKENIZER, text)
        expected.append(
            (
                doc_id,
                len(ids),
                brute_force.sha256_hex(" ".join(map(str, ids))),
                brute_force.sha256_hex(decoded),
            )
        )
    assert sorted(jobs.bpe_round_trip(spark, sample_dir).collect()) == expected
