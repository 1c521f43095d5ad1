"""Flat-array representations of the words and characters in a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tonewright.llm.kernels import ragged

SPACE = 0x20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and the offsets of the texts within it."""
    data, _ = ragged.from_binary(texts)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return characters, ragged.sizes_to_offsets(pc.utf8_length(texts).to_numpy())


class Words:
    """The whitespace-delimited words in a batch of texts.

    ``data`` holds all words, each followed by one space. Word ``i`` starts at byte ``bounds[i]``, and
    text ``t`` spans word indices ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        data, text_offsets = ragged.from_binary(
            pc.binary_join_element_wise(texts, "", " ")
        )
        keep_mask = ~is_space(data)
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[ends] = True
        self.data = data[keep_mask]
        self.bounds = ragged.sizes_to_offsets(ends - starts + 1)
        self.data[self.bounds[1:] - 1] = SPACE
        self.offsets = np.searchsorted(starts, text_offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        encoded = ragged.to_binary(self.data, self.bounds).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            encoded.indices.to_numpy()
        ]

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        sizes = np.diff(self.bounds)
        offsets = ragged.sizes_to_offsets(sizes * mask)[self.offsets]
        return pc.ascii_rtrim(
            ragged.to_binary(self.data[np.repeat(mask, sizes)], offsets).view(
                pa.string()
            ),
            " ",
        )
