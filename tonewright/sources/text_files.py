"""Readers for headerless ``label,title,text`` files, plain or compressed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewright.functions.fields import parse_line


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a ``value`` column, with one row per line.

    The codec is inferred from the extension. Uncompressed and bzip2 files are both splittable.
    """
    return spark.read.text(path)


def read_labeled(spark: SparkSession, path: str, mode: str = "csv") -> DataFrame:
    """Parse the raw ``label`` and ``text`` from each non-empty line. Multiline records are not supported."""
    return (
        read_lines(spark, path)
        .filter(col("value") != "")
        .select(*parse_line("value", mode))
    )
