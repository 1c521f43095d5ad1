"""Cached tokenisation that encodes each distinct piece of text once.

A small set of words makes up most of a corpus. If a tokenizer never looks across word boundaries,
texts are split at those boundaries and each worker caches the token ids of the pieces it has seen.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewright.llm.kernels import ragged
from tonewright.llm.kernels.texts import SPACE, is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text encoded per chunk, and the per-worker cache size limit (about 40 bytes per piece).
CHUNK_BYTES = 2**21
MEMORY_BYTES = 2**25
_OFFSET_BYTES = 4

# Text is also split before these characters when they follow an ASCII letter.
_PUNCTUATION = b".,;:!?"

# Second-to-last UTF-8 bytes of all non-ASCII whitespace, from U+0085 to U+3000.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"

# Tokenizer steps known to process the two sides of a split point independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str) -> Path:
    """Resolve a file name against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_definition(path: str | Path) -> dict:
    """Read a ``tokenizers`` JSON file and disable truncation and padding. Executors do not need the file."""
    return json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }


def supports_splitting(definition: dict) -> bool:
    """Return whether encoding a text piece by piece is guaranteed to give the same ids as encoding it whole."""
    steps = [
        *_flatten_steps(definition["normalizer"]),
        *_flatten_steps(definition["pre_tokenizer"]),
    ]

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in settings.items())
            for settings in known_steps
        )

    def may_span_split_point(token: dict) -> bool:
        has_options = any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        return (
            has_options
            or len(cut(pa.array([token["content"]]))[0]) > 1
            or token["content"][0].isspace()
        )

    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and not any(map(may_span_split_point, definition["added_tokens"]))
    )


def cut(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into a flat array of pieces with per-text offsets. Whitespace attaches to the following piece."""
    data, text_offsets = ragged.from_binary(texts)
    is_split = find_split_points(data)
    is_split[text_offsets] = True
    bounds = np.flatnonzero(is_split)
    return ragged.to_binary(data, bounds), np.searchsorted(bounds, text_offsets)


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of valid split points over byte offsets 0 to ``len(data)`` inclusive."""
    is_split = np.zeros(len(data) + 1, bool)
    space_indices = 2 + np.flatnonzero(is_space(data[2:]))
    prev = data[space_indices - 1]
    is_split[space_indices] = (prev > SPACE) & (
        (prev < 0x80) | ~_isin(data[space_indices - 2], _UNICODE_SPACE_BYTES)
    )
    punctuation_indices = 1 + np.flatnonzero(_isin(data[1:], _PUNCTUATION))
    is_split[punctuation_indices] = np.strings.isalpha(
        data[punctuation_indices - 1].view("S1")
    )
    return is_split


def one_by_one(
    encode: Callable[[str], list[int]], texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``encode`` to each text and return flat token ids and per-text offsets."""
    ids = [encode(text) for text in texts.to_numpy(zero_copy_only=False)]
    return ragged.from_lists(pa.array(ids, pa.list_(pa.int32())))


class CachingPieceEncoder:
    """Wraps ``encode`` with a per-piece cache, so only cache misses are encoded."""

    def __init__(
        self,
        definition: dict,
        encode: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        self._cuts = supports_splitting(definition)
        self._encode = encode
        self._pieces = self._ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.float32)

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as flat token ids and per-text offsets."""
        pieces, offsets = (
            cut(texts)
            if self._cuts
            else (texts.cast(pa.binary()), np.arange(len(texts) + 1))
        )
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        data, byte_offsets = ragged.from_binary(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        if self.remembered_bytes > MEMORY_BYTES:
            self._forget_rare()
        ids = data.view(np.int32)
        return ids, byte_offsets[offsets] // ids.itemsize

    @property
    def remembered_bytes(self) -> int:
        return self._pieces.nbytes + self._ids.nbytes

    def _remember(self, distinct_pieces: pa.BinaryArray) -> np.ndarray:
        """Encode and cache any missing pieces, then return the cache index of each piece."""
        # Probe the chunk with the cached pieces, rather than the reverse, to build the smaller hash table.
        matches = pc.index_in(self._pieces, distinct_pieces)
        hit_indices = pc.indices_nonzero(matches.is_valid()).to_numpy()
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = hit_indices
        self._uses[hit_indices] += 1

        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays(
            [self._ids, ragged.to_binary(*self._encode(misses.view(pa.string())))]
        )
        self._uses = np.pad(self._uses, (0, len(misses)), constant_values=1)
        return cache_indices

    def _forget_rare(self) -> None:
        """Evict the least frequently used pieces down to 75% of the limit, and decay counts to adapt to data drift."""
        order = np.argsort(-self._uses, kind="stable")
        sizes = sum(
            pc.binary_length(column).to_numpy() + _OFFSET_BYTES
            for column in (self._pieces, self._ids)
        )
        retained = order[np.cumsum(sizes[order]) <= MEMORY_BYTES * 3 // 4]
        self._pieces, self._ids, self._uses = (
            self._pieces.take(retained),
            self._ids.take(retained),
            self._uses[retained] * 0.9,
        )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    children = step.get("normalizers") or step.get("pretokenizers")
    return (
        [leaf for child in children for leaf in _flatten_steps(child)]
        if children
        else [step]
    )


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in values])
