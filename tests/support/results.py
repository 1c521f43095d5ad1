"""Helpers for collecting results, inspecting physical plans and comparing tables regardless of row order."""

import io
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tonewright.frames import frame_from_columns


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Sequence,
    value_type: str = "string",
) -> list:
    """Evaluate ``expression`` against a ``value`` column containing ``values`` and collect the results."""
    return [
        row[0]
        for row in frame_from_columns(spark, f"value {value_type}", values)
        .select(expression)
        .collect()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} should be {expected_schema}"
    assert len(tables[0]) == len(
        tables[1]
    ), f"{len(tables[0])} rows should be {len(tables[1])}"

    sort_columns = sorted(
        actual_schema, key=lambda column: pa.types.is_floating(column[1])
    )
    left, right = (
        table.sort_by([(name, "ascending") for name, _ in sort_columns])
        for table in tables
    )
    for name, column_type in actual_schema:
        if pa.types.is_floating(column_type):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            pairs = zip(left[name].to_pylist(), right[name].to_pylist(), strict=True)
            raise AssertionError(
                f"{name} first differs in {next(pair for pair in pairs if pair[0] != pair[1])}"
            )
