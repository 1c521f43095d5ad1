"""File operations on any Hadoop-compatible file system available to the Spark session."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no wrapper."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists, so a job can fail fast before computing its output."""
    if exists(spark, path):
        raise FileExistsError(f"Output path {path} already exists")


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file. Fails if ``path`` exists."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, path: str, content: bytes) -> None:
    """Like :func:`create_file`, but write a temporary file and rename it so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    create_file(spark, temp_path, content)
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path) or not fs.rename(hadoop_path(spark, temp_path)[1], jvm_path):
        raise OSError(f"Could not create {path}; is another job writing there?")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes())
