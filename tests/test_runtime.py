import pytest
from pyspark.sql.functions import col

from tests.support.results import get_query_plan
from tonewright.runtime import map_jobs, repartition_small_scan, select_top_rows


def test_repartitions_only_scans_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize(("partitions", "is_gathered"), [(8, False), (20_000, True)])
def test_select_top_rows_uses_two_stages_for_high_partition_counts(
    spark, partitions, is_gathered
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    top_df = select_top_rows(
        session.range(30_000).groupBy((-col("id")).alias("key")).count(), 20_000, "key"
    )
    assert ("RoundRobinPartitioning(500)" in get_query_plan(top_df)) == is_gathered
    assert "TakeOrderedAndProject" in get_query_plan(top_df)
    assert top_df.toArrow()["key"].to_pylist() == list(range(-29_999, -9_999))


@pytest.mark.parametrize("overlap", [False, True])
def test_map_jobs_preserves_order_and_propagates_job_description(spark, overlap):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        results = map_jobs(
            spark,
            lambda n: (n, sc.getLocalProperty("spark.job.description")),
            range(20),
            overlap,
        )
    finally:
        sc.setJobDescription(None)
    assert results == [(n, "nightly") for n in range(20)]
