"""Bit-sliced Hamming distance search: each word operation compares one fingerprint bit against 64 candidates."""

from collections.abc import Iterator

import numpy as np

from tonewright.llm.kernels import ragged

BITS = 64
LANES = 64

_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_STEP = 2**14
_LOW_LANE_MASKS = np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)


def words_to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words; the inverse of :func:`words_to_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all ``(i, j)`` with ``starts[i] <= j < stops[i]`` and Hamming distance <= ``radius``."""
    planes = _bit_planes(fingerprints)
    first_blocks = starts // LANES
    n_blocks = np.where(starts < stops, (stops - 1) // LANES - first_blocks + 1, 0)
    for rows in ragged.chunk_slices(n_blocks, _BLOCKS_PER_STEP):
        probes = rows.start + ragged.segment_ids(n_blocks[rows])
        blocks = ragged.concat_ranges(first_blocks[rows], n_blocks[rows])
        candidate_mask = _lane_mask_before(stops[probes], blocks) & ~_lane_mask_before(
            starts[probes], blocks
        )
        match_indices, lanes = _match_probes(
            fingerprints[probes], planes, blocks, candidate_mask, radius
        )
        hit, lane = np.nonzero(words_to_bits(lanes))
        yield probes[match_indices][hit], blocks[match_indices][hit] * LANES + lane


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: ``planes[bit, block]`` holds that bit of the block's 64 fingerprints, one per lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return bits_to_words(words_to_bits(padded).T).reshape(BITS, -1)


def _lane_mask_before(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(positions - blocks * LANES, 0, LANES)]


def _match_probes(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block; return the indices of matching probes and their lane masks.

    ``counter[d]`` holds bit ``d`` of 64 distance counters, biased to overflow exactly when a distance
    exceeds the radius. A block is pruned once all of its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(probes), _LOW_LANE_MASKS[LANES * (bias >> d & 1)])
        for d in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[b, blocks] ^ -(probes >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder adds two difference planes to the lowest counter bit, producing a single carry.
        half_sum = counter[0] ^ low_diff
        counter[0], carry = half_sum ^ high_diff, (counter[0] & low_diff) | (
            half_sum & high_diff
        )
        for d in range(1, counter_bits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        active = active & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(active)
            indices, probes, blocks, active, *counter = (
                x[keep] for x in (indices, probes, blocks, active, *counter)
            )
    return indices, active
