"""Delta and varint encoding for ascending sequences of 64-bit integers.

Varints store seven bits per byte, least significant first, with the continuation bit set on all but the last
byte. Encoding is vectorized across sequences, so many short ones need no more calls than a single long one.
"""

import numpy as np
import pyarrow as pa

from tonewright.llm.kernels import ragged

_CONTINUATION_BIT = 0x80
_DIGIT_BITS = 7
_SIZE_LIMITS = np.array(
    [2**bits for bits in range(_DIGIT_BITS, 64, _DIGIT_BITS)], np.uint64
)


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each sequence as its first value followed by deltas. Sequences must be non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    remaining = deltas.view(np.uint64)
    byte_offsets = ragged.sizes_to_offsets(
        1 + np.searchsorted(_SIZE_LIMITS, remaining, "right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining >= _CONTINUATION_BIT
        data[positions] = (
            remaining.astype(np.uint8) | has_more.view(np.uint8) << _DIGIT_BITS
        )
        remaining = remaining[has_more] >> _DIGIT_BITS
        positions = positions[has_more] + 1
    return ragged.to_binary(data, byte_offsets[offsets])


def decode(sequences: pa.BinaryArray) -> np.ndarray:
    """Decode all sequences into one flat array."""
    data, byte_offsets = ragged.from_binary(sequences)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    deltas = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        deltas[pending] = (
            deltas[pending] << _DIGIT_BITS
            | data[ends[pending] - offset_from_end] - _CONTINUATION_BIT
        )
    prefix_sums = ragged.sizes_to_offsets(deltas)
    offsets = np.searchsorted(ends, byte_offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
