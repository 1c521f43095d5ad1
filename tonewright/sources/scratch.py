"""Scratch storage for intermediate data, shared by all executors and unaffected by executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonewright.sources.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, create a temporary one in local mode, or raise on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonewright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a scratch directory and delete it on exit."""
    scratch_dir = new_scratch_path(spark, prefix)
    fs, jvm_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(jvm_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(jvm_path, True)


@contextmanager
def stored(df: DataFrame, **options: int | str) -> Iterator[DataFrame]:
    """Materialize ``df`` as temporary Parquet with the given writer ``options`` and yield a scan of it.

    For sparse vectors this uses about a sixth of the space of a cache, is as fast to read, and
    survives executor loss.
    """
    with scratch_folder(df.sparkSession, "table") as scratch_dir:
        yield _write_and_read(df, f"{scratch_dir}/rows", **options)


def checkpoint_table(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`stored`, but keep the files so that lazily evaluated results can still read them."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix))


def _write_and_read(df: DataFrame, path: str, **options: int | str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
