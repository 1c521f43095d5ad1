"""Join selected keys back to their full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tonewright.llm.columns import temp_column_name
from tonewright.sources.scratch import checkpoint_table


def lookup_rows(
    docs: DataFrame, key: Column, requests: DataFrame, output_column: str
) -> DataFrame:
    """Return one row of ``docs`` per row of ``requests``, with the request attached as the struct ``output_column``.

    ``requests`` has a ``key`` and a ``repeated`` flag marking keys that are duplicated in ``docs``. Those rows are
    deduplicated, keeping an arbitrary one. All other rows skip aggregation and are shuffled once, without sorting.
    """
    join_key = temp_column_name()
    struct_key = temp_column_name()
    keyed = docs.withColumn(join_key, key)
    requests = checkpoint_table(requests, "wanted-rows")

    def join_requests(
        df: DataFrame, request_subset: DataFrame, how: str = "inner"
    ) -> DataFrame:
        build_side = request_subset.select(
            col("key").alias(join_key), struct("*").alias(output_column)
        )
        return df.join(build_side.hint("shuffle_hash"), join_key, how)

    matched = join_requests(keyed, requests.filter("not repeated"))
    duplicate_keys = requests.filter("repeated")
    if not duplicate_keys.isEmpty():
        # Wrap the key in a struct: Spark won't split a skewed join partition if the next step groups by the join key.
        duplicates = join_requests(keyed, duplicate_keys, "left_semi").withColumn(
            struct_key, struct(join_key)
        )
        matched = matched.union(
            join_requests(
                duplicates.dropDuplicates([struct_key]).drop(struct_key), duplicate_keys
            )
        )
    return matched.drop(join_key)
