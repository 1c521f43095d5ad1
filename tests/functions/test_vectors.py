from pyspark.ml.linalg import Vectors

from tonewright.functions.vectors import constant_array, entries, vector_sum


def test_entries_and_vector_sum_handle_sparse_dense_and_empty_vectors(spark):
    vectors = [
        Vectors.sparse(9, {2: 1.5, 7: 2.0}),
        Vectors.dense([3.0, 0.0]),
        Vectors.sparse(9, {}),
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], ["vector"])
    assert df.select(entries("vector"), vector_sum("vector")).collect() == [
        ([(2, 1.5), (7, 2.0)], 3.5),
        ([(0, 3.0), (1, 0.0)], 3.0),
        ([], 0.0),
    ]


def test_constant_array_preserves_precision(spark):
    doubles = [0.1 + 0.2, None, -1e-300]
    integers = [2**62 + 1, -3]
    row = (
        spark.range(1)
        .select(constant_array(doubles, "double"), constant_array(integers, "bigint"))
        .first()
    )
    assert row == (doubles, integers)
