from itertools import chain

import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st

from tonewright.llm.kernels import deltas, ragged

NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@given(st.lists(st.lists(NUMBERS, min_size=1).map(sorted)), st.integers(0, 3))
@example([[-(2**63), 2**63 - 1], [-1], [0, 127, 255, 256 + 2**14]], 0)
def test_slice_decodes_independently_of_preceding_sequences(sequences, start):
    values = np.fromiter(chain(*sequences), np.int64)
    encoded = deltas.encode(
        values, ragged.sizes_to_offsets([len(sequence) for sequence in sequences])
    )
    assert deltas.decode(encoded[start:]).tolist() == list(chain(*sequences[start:]))


def test_small_deltas_between_large_values_use_one_byte_each():
    encoded = deltas.encode(2**62 + 100 * np.arange(1000), np.array([0, 1000]))
    assert len(encoded[0].as_py()) == 9 + 999
