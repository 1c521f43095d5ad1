"""Helpers for reading MLlib vectors as SQL arrays without densifying sparse vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    lit,
    sequence,
    size,
    split,
    unwrap_udt,
)


def stored_values(vector: Column | str) -> Column:
    """Return all values of a dense vector, or the active values of a sparse vector."""
    return unwrap_udt(vector)["values"]


def stored_indices(vector: Column | str) -> Column:
    """Return the indices of :func:`stored_values` in ascending order."""
    dense_indices = sequence(lit(0), size(stored_values(vector)) - 1)
    return coalesce(unwrap_udt(vector)["indices"], dense_indices)


def entries(vector: Column | str) -> Column:
    """Convert a vector to an array of ``(idx, value)`` structs.

    Explode the result with ``inline_outer``. With plain ``inline``, Spark adds a filter on the array
    size and pushes it down, which tokenises every text again.
    """
    return arrays_zip(
        stored_indices(vector).alias("idx"), stored_values(vector).alias("value")
    )


def vector_sum(vector: Column | str) -> Column:
    """Sum a vector's values in index order, so equal vectors produce identical sums."""
    return aggregate(stored_values(vector), lit(0.0), lambda acc, x: acc + x)


def constant_array(values: Sequence[float | None], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single string to avoid one call per element."""
    serialized = ",".join("" if value is None else str(value) for value in values)
    return split(lit(serialized), ",").try_cast(f"array<{element_type}>")
