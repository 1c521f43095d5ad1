"""Fixed-width bit packing of unsigned integers, least significant bit first, with no padding between values.

Eight values fill exactly ``width`` bytes, so the n-th value of every group has the same bit offset.
Packing and unpacking therefore take eight strided passes, regardless of input length.
"""

from collections.abc import Iterator

import numpy as np

MAX_WIDTH = 32

_GROUP_SIZE = 8


def bits_needed(n_values: int) -> int:
    """Return the minimum bit width needed to represent integers below ``n_values``."""
    return max((n_values - 1).bit_length(), 1)


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack ``values`` into ``width`` bits each, zero-padding the output to a byte boundary."""
    if not 1 <= width <= MAX_WIDTH or (
        len(values) and not 0 <= values.min() <= values.max() < 2**width
    ):
        raise ValueError(
            f"The values do not fit a width of {width} bits, or that is not from 1 to {MAX_WIDTH}"
        )
    groups = np.pad(values, (0, -len(values) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    # Give each group a padded row so that 64-bit writes to adjacent groups never overlap.
    rows = np.zeros((len(groups) + 1, width + 8), np.uint8)
    for column, (words, shift) in zip(
        groups.T, _iter_lanes(rows, len(groups), rows.shape[1], width)
    ):
        words |= column.astype(np.uint64) << shift
    return rows[:, :width].ravel()[: (len(values) * width + 7) // 8].tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices ``[start, stop)``, reading only the groups that contain them."""
    first_group = start // _GROUP_SIZE
    n_groups = -(-stop // _GROUP_SIZE) - start // _GROUP_SIZE
    data = np.frombuffer(packed, np.uint8)[
        first_group * width : (first_group + n_groups) * width
    ]
    padded = np.pad(data, (0, width + 8))
    groups = np.empty((n_groups, _GROUP_SIZE), np.uint32)
    for column, (words, shift) in zip(
        groups.T, _iter_lanes(padded, n_groups, width, width)
    ):
        column[:] = words >> shift & 2**width - 1
    return groups.ravel()[
        start - first_group * _GROUP_SIZE : stop - first_group * _GROUP_SIZE
    ]


def _iter_lanes(
    data: np.ndarray, n_groups: int, stride: int, width: int
) -> Iterator[tuple[np.ndarray, int]]:
    """For each position in a group, yield a strided view of the 64-bit words holding its values and the bit offset."""
    for lane in range(_GROUP_SIZE):
        byte_offset, shift = divmod(lane * width, 8)
        yield np.ndarray(n_groups, "<u8", data, byte_offset, (stride,)), shift
