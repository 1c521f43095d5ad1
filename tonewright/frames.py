"""Helpers for combining, aggregating and creating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def union_with_source(column: str, **frames: DataFrame) -> DataFrame:
    """Union ``frames`` by column name, prepending a ``column`` that holds each row's source name."""
    tagged_dfs = (
        df.select(lit(name).alias(column), "*") for name, df in frames.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def max_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and take the maximum of every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in df.columns if name not in keys)
    )


def frame_from_columns(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a small DataFrame, such as a model's parameters, via Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    if not any(len(column) for column in columns):
        # PySpark cannot convert an empty Arrow list column, but it can convert an untyped one.
        columns = [[] for _ in spark_schema]
    return spark.createDataFrame(
        pa.table(list(columns), names=spark_schema.names), spark_schema
    )


def frame_from_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from row-oriented data. See :func:`frame_from_columns`."""
    return frame_from_columns(spark, schema, *map(list, zip(*rows)))
