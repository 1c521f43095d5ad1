import pytest
from pyspark.sql.functions import col

from tonewright.frames import frame_from_columns
from tonewright.plans.inputs import split_into_batches


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ([1, 2, 2, 3, 4], [[1, 2, 2], [3, 4]]),
        ([-(2**63), 2**63 - 1], [[-(2**63)], [2**63 - 1]]),
        ([5, 5], [[5, 5]]),
        ([], []),
    ],
)
def test_batches_contain_each_row_exactly_once_in_order(spark, positions, expected):
    batches = split_into_batches(
        frame_from_columns(spark, "position bigint", positions), col("position"), 2
    )
    assert [[row.position for row in batch.collect()] for batch in batches] == expected
