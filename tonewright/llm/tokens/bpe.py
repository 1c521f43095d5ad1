"""Byte-level BPE encoding and decoding from a ``tokenizers`` file, matching that library's output.

The library is only used for the normaliser and pre-tokenizer, whose Unicode tables must match
exactly. Words are encoded by :mod:`tonewright.llm.tokens.backtracking`, and ids are decoded with a
table of offsets into the vocabulary's bytes.
"""

import json
import re
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from tokenizers import Tokenizer

from tonewright.llm.batches import Arrays, with_computed_columns
from tonewright.llm.kernels import ragged
from tonewright.llm.tokens.backtracking import BacktrackingEncoder
from tonewright.llm.tokens.pieces import (
    CHUNK_BYTES,
    CachingPieceEncoder,
    one_by_one,
    read_tokenizer_definition,
)
from tonewright.shipping import ship_library

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_IDS_PER_CHUNK = 2**20


class BpeCodec:
    """Codec for a tokenizer file. Lookup tables are built lazily, once per worker, and reused across tasks."""

    def __init__(self, path: str | Path) -> None:
        definition = read_tokenizer_definition(path)
        if unsupported := _unsupported_features(definition):
            raise ValueError(
                f"{path} needs features that are not supported: {', '.join(unsupported)}"
            )
        self._json = json.dumps(definition)

    @cached_property
    def encode(self) -> CachingPieceEncoder:
        """Callable that encodes texts as flat token ids and per-text offsets."""
        definition = json.loads(self._json)
        return CachingPieceEncoder(
            definition, partial(one_by_one, _TextEncoder(definition))
        )

    @cached_property
    def decode(self) -> "_Decoder":
        """Callable that decodes token ids and offsets into texts, including special tokens."""
        return _Decoder(json.loads(self._json))


def encode_bpe(
    docs: DataFrame,
    tokenizer_path: str | Path,
    text: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add or replace ``ids`` with each text's untruncated token ids, and also ``decoded`` if ``decode`` is set.

    Special tokens are not added, but any that appear in the text are encoded. Null or empty text yields
    no ids. There is no shuffle: duplicate rows get identical results and empty input gives empty output.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BpeCodec(tokenizer_path))

    def encode_chunk(texts: pa.StringArray) -> Arrays:
        ids, offsets = codec.value.encode(texts)
        # Otherwise Arrow's pool temporarily retains every previous copy of the growing piece cache.
        pa.default_memory_pool().release_unused()
        id_lists = ragged.to_lists(ids, offsets)
        return [id_lists, codec.value.decode(ids, offsets)] if decode else [id_lists]

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_computed_columns(
        docs, schema, encode_chunk, text, chunk_bytes=CHUNK_BYTES
    )


def decode_bpe(
    df: DataFrame, tokenizer_path: str | Path, ids: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from each array of token ids.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    ship_library(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(BpeCodec(tokenizer_path))

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = ragged.chunk_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_CHUNK
        )
        return pa.concat_arrays(
            [
                codec.value.decode(*ragged.from_lists(id_lists[chunk]))
                for chunk in chunks
            ]
        )

    return df.withColumn("decoded", decode_ids(array_compact(ids)))


class _TextEncoder:
    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._words = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        preprocessor = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split_words = preprocessor.pre_tokenizer.pre_tokenize_str

    def __call__(self, text: str) -> list[int]:
        ids = []
        for part in self._split_at_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split_words(self._normalize(part)):
                    ids += self._words.encode(word)
        return ids


class _Decoder:
    """Decodes token ids with a single gather from an Arrow binary array, which stores offsets into one buffer."""

    def __init__(self, definition: dict) -> None:
        token_texts = {
            token: text for text, token in definition["model"]["vocab"].items()
        }
        token_texts |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        if definition["decoder"]:
            unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
            char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
                chr(0x100 + i): b for i, b in enumerate(unprintable)
            }
            token_bytes = {
                token: (
                    bytes(map(char_to_byte.get, text))
                    if char_to_byte.keys() >= set(text)
                    else text.encode()
                )
                for token, text in token_texts.items()
            }
            self._separator = b""
        else:
            # Without a decoder, the raw vocabulary strings are joined with spaces.
            token_bytes = {token: text.encode() for token, text in token_texts.items()}
            self._separator = b" "
        self._unknown = max(token_bytes) + 1
        entries = (
            token_bytes[i] + self._separator if i in token_bytes else b""
            for i in range(self._unknown + 1)
        )
        self._table = pa.array(entries, pa.large_binary())

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, byte_offsets = ragged.from_binary(self._table.take(lookup_ids))
        texts = ragged.to_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [
                text.removesuffix(self._separator).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )


def _unsupported_features(definition: dict) -> list[str]:
    model = definition["model"]
    token_options = ("lstrip", "rstrip", "single_word", "normalized")
    features = {
        f"a {model['type']} model": model["type"] != "BPE",
        "an alphabet that is not bytes": "ByteLevel"
        not in json.dumps(definition["pre_tokenizer"]),
        "a decoder that is not byte-level": definition["decoder"]
        and definition["decoder"]["type"] != "ByteLevel",
        "added tokens with options": any(
            t[option] for t in definition["added_tokens"] for option in token_options
        ),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
    }
    return [feature for feature, is_required in features.items() if is_required]
