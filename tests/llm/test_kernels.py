import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tonewright.llm.kernels import ragged
from tonewright.llm.kernels.bit_packing import bits_needed, pack, unpack
from tonewright.llm.kernels.hamming import find_pairs_within_radius
from tonewright.llm.kernels.hashing import RollingHash
from tonewright.llm.kernels.texts import Words


@settings(deadline=None)
@given(st.lists(st.text("ab é😀\n\t\x0b\x1c\u00a0", max_size=12), max_size=5))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(["sliced away", *texts])[1:])
    expected = [brute_force.split_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.joined(np.ones(len(words), bool)).to_pylist() == [
        " ".join(doc_words) for doc_words in expected
    ]
    assert len(set(words.hashes)) == len(
        {word for doc_words in expected for word in doc_words}
    )


def test_rolling_hashes_match_iff_windows_are_equal():
    values = np.random.default_rng(1).integers(1, 3, 500).astype(np.uint64)
    windows = brute_force.sliding_windows(values.tolist(), 6)
    hashes = RollingHash(values).of(np.arange(len(windows)), 6)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_chunk_slices_respect_size_limit_and_cover_all_rows():
    chunks = list(ragged.chunk_slices(np.array([3, 3, 0, 9, 1, 4, 2]), 6))
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 33, 63])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(0, 2**64, 5, np.uint64), 60)
    for _ in range(5):
        fingerprints ^= rng.integers(0, 2, 300, np.uint64) << rng.integers(
            0, 64, 300, np.uint64
        )
    starts, stops = rng.integers(0, 301, (2, 300))
    actual = [
        pair
        for batch in find_pairs_within_radius(fingerprints, starts, stops, radius)
        for pair in zip(*batch)
    ]
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert actual == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], stops[i])
        if within_radius[i, j]
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_dense_and_supports_range_reads(width):
    for count in (0, 1, 8, 29):
        values = np.random.default_rng(count).integers(0, 2**width, count)
        expected_bits = sum(
            value << width * i for i, value in enumerate(values.tolist())
        )
        packed = pack(values, width)
        assert packed == expected_bits.to_bytes((count * width + 7) // 8, "little")
        for start, stop in (
            (0, count),
            (count // 3, count),
            (count // 2, count // 2),
            (count // 3, count * 2 // 3),
        ):
            assert (
                unpack(packed, width, start, stop).tolist()
                == values[start:stop].tolist()
            )


def test_pack_rejects_out_of_range_values():
    assert [bits_needed(n) for n in (1, 2, 3, 65_536, 65_537)] == [1, 1, 2, 16, 17]
    for values in ([8], [-1]):
        with pytest.raises(ValueError, match="do not fit"):
            pack(np.array(values), 3)
