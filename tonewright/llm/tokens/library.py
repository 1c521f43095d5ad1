"""Caching wrapper for any ``tokenizers`` tokenizer that minimises calls to the library."""

import json
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tonewright.llm.kernels import ragged
from tonewright.llm.tokens.pieces import (
    CachingPieceEncoder,
    supports_splitting,
    find_split_points,
    one_by_one,
    read_tokenizer_definition,
)

_PIECES_PER_CALL = 128


class LibraryTokenizer:
    """Tokenizer serialised as JSON. Each worker builds the encoder once and reuses its cache across tasks."""

    def __init__(self, path: str | Path) -> None:
        self._json = json.dumps(read_tokenizer_definition(path))
        self.n_ids = max(Tokenizer.from_str(self._json).get_vocab().values()) + 1

    @cached_property
    def encode(self) -> CachingPieceEncoder:
        """Callable that encodes texts as flat token ids and per-text offsets, without adding special tokens."""
        definition = json.loads(self._json)
        tokenizer = Tokenizer.from_str(self._json)
        encode_each = partial(
            one_by_one,
            lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids,
        )
        if not _is_lossless_byte_level(definition):
            return CachingPieceEncoder(definition, encode_each)

        byte_lengths = np.zeros(self.n_ids, np.int64)
        for token_text, token_id in definition["model"]["vocab"].items():
            byte_lengths[token_id] = len(token_text)
        for added_token in definition["added_tokens"]:
            byte_lengths[added_token["id"]] = len(added_token["content"].encode())

        def encode_batched(pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
            """Concatenate pieces that meet at a split point, encode them together, and split the ids by byte length."""
            data, bounds = ragged.from_binary(pieces)
            is_batch_boundary = ~find_split_points(data)[bounds]
            is_batch_boundary[::_PIECES_PER_CALL] = True
            ids, _ = encode_each(
                ragged.to_binary(data, bounds[is_batch_boundary]).view(pa.string())
            )
            return ids, np.searchsorted(
                ragged.sizes_to_offsets(byte_lengths[ids]), bounds
            )

        return CachingPieceEncoder(definition, encode_batched)


def _is_lossless_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer supports splitting and preserves the input exactly, one character per byte."""
    model = definition["model"]
    transforms = (
        definition["normalizer"],
        model.get("end_of_word_suffix"),
        model.get("continuing_subword_prefix"),
    )
    return (
        supports_splitting(definition)
        and (model["type"], definition["pre_tokenizer"]["type"]) == ("BPE", "ByteLevel")
        and not any(transforms)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
