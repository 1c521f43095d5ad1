"""Helpers for caching, partitioning, join sizing, job concurrency and timing."""

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_COALESCED_ROWS = 10_000_000
MAX_CONCURRENT_JOBS = 8

# Below this many values per task, scheduling overhead exceeds execution time.
VALUES_PER_TASK = 2_000_000


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk, and unpersist it on exit. Lost partitions are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Large inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the session's target number of concurrent tasks, even if few executors have started."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def select_top_rows(
    aggregated: DataFrame, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of an aggregation, ordered by ``order_by``, without a full sort.

    Every partition sends its local top ``n`` to a single task. If thousands of partitions would
    overload that task, the input is first repartitioned into fewer.
    """
    max_partitions = max(MAX_COALESCED_ROWS // n, 2)
    if get_target_parallelism(aggregated.sparkSession) > max_partitions:
        aggregated = aggregated.repartition(max_partitions)
    return aggregated.orderBy(*order_by).limit(n)


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether a table of this measured size is small enough to broadcast."""
    return n_bytes <= MAX_BROADCAST_BYTES


def fits_hash_join(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether each partition of a table with unique keys fits in task memory, even after coalescing."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return fits_broadcast(n_bytes // min_tasks)


def underutilizes_cores(spark: SparkSession, n_values: int) -> bool:
    """Return whether the data is so small that scheduling overhead dominates model fitting."""
    return n_values <= VALUES_PER_TASK * spark.sparkContext.defaultParallelism


def map_jobs[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], parallel: bool
) -> list[R]:
    """Run ``job`` for each item, concurrently if ``parallel`` is set and sequentially otherwise."""
    items = list(items)
    if not parallel or len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


class Stopwatch:
    """Measures wall-clock seconds between calls to :meth:`lap`."""

    def __init__(self) -> None:
        self._last = time.perf_counter()

    def lap(self) -> float:
        previous, self._last = self._last, time.perf_counter()
        return self._last - previous
