from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, sha2, when

from tests.llm.made_up import documents, with_conflicting_columns
from tests.support.results import get_query_plan
from tonewright.frames import frame_from_rows
from tonewright.llm.lookup import lookup_rows

LOOKUP_SCHEMA = "key long, repeated boolean, note string"


@pytest.fixture
def tiny_partitions(spark) -> Iterator[None]:
    """Lower the AQE partition size thresholds so a few kilobytes can trigger skew join handling."""
    conf_keys = [
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    for conf_key in conf_keys:
        spark.conf.set(conf_key, "4k")
    yield
    for conf_key in conf_keys:
        spark.conf.unset(conf_key)


def test_returns_one_row_per_request_despite_duplicate_keys(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (2, None), (2, None), (3, "c"), (3, "c"), (4, "d")]
        ),
        "repeated",
    )
    requests = frame_from_rows(
        spark,
        LOOKUP_SCHEMA,
        [(1, False, "x"), (1, False, "y"), (2, True, "x"), (2, True, "y")],
    )
    result = lookup_rows(docs, col("doc_id"), requests, "request")
    assert result.columns == [*docs.columns, "request"]
    expected = [(1, "a", "x"), (1, "a", "y"), (2, None, "x"), (2, None, "y")]
    assert Counter(
        (row.doc_id, row.text, row.request.note) for row in result.collect()
    ) == Counter(expected)


def test_unique_key_lookup_avoids_sort_aggregate_and_broadcast(spark):
    requests = frame_from_rows(spark, LOOKUP_SCHEMA, [(1, False, "x")])
    plan = get_query_plan(
        lookup_rows(
            documents(spark, [(1, "a"), (2, "b")]), col("doc_id"), requests, "request"
        )
    )
    assert not any(operator in plan for operator in ("Sort", "Aggregate", "Broadcast"))


def test_hot_key_triggers_aqe_skew_handling_in_both_joins(spark, tiny_partitions):
    docs = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "id"
    )
    docs = docs.select(
        "doc_id",
        when(col("doc_id") == 0, sha2(col("id").cast("string"), 256)).alias("text"),
    )
    requests = frame_from_rows(
        spark, LOOKUP_SCHEMA, [(0, True, "hot"), (1, False, "alone")]
    )
    result = lookup_rows(docs, col("doc_id"), requests, "request")
    assert sorted(row.doc_id for row in result.collect()) == [0, 1]
    assert get_query_plan(result).count("skew=true") == 2
