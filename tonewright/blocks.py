"""Utilities for packing DataFrames into blocks: rows of a few million values that tasks read as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tonewright.runtime import VALUES_PER_TASK
from tonewright.shipping import ship_library
from tonewright.sources.scratch import stored

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library first so that executors can import it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def pack_blocks(
    df: DataFrame,
    column: str,
    pack: Callable[[pa.RecordBatch], dict],
    schema: StructType | str,
) -> DataFrame:
    """Pack consecutive rows into one row per block, sized by the value count of array ``column``, without a shuffle.

    ``pack`` returns the block's fields: bytes for binary columns and Arrow arrays for array columns.
    """
    return map_batches(
        df,
        partial(_pack_batches, column=column, pack=pack, size=VALUES_PER_TASK),
        schema,
    )


def materialize_blocks(blocks_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Write each block to its own file to limit reader memory and balance the load across tasks."""
    return stored(blocks_df, maxRecordsPerFile=1)


def iter_blocks(batches: Batches) -> Iterator[dict[str, pa.Array | pa.Buffer]]:
    """Yield each block as a dict mapping field names to Arrow arrays or buffers."""
    for batch in batches:
        for block in batch.to_struct_array():
            yield {
                name: (
                    field.values
                    if isinstance(field, pa.ListScalar)
                    else field.as_buffer()
                )
                for name, field in block.items()
            }


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _pack_batches(
    batches: Batches, column: str, pack: Callable[[pa.RecordBatch], dict], size: int
) -> Batches:
    def to_single_row_array(field: bytes | pa.Array) -> pa.Array:
        return (
            pa.array([field])
            if isinstance(field, bytes)
            else pa.ListArray.from_arrays([0, len(field)], field)
        )

    def build_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        (combined_batch,) = pa.Table.from_batches(chunks).combine_chunks().to_batches()
        return pa.record_batch(
            {
                name: to_single_row_array(field)
                for name, field in pack(combined_batch).items()
            }
        )

    buffered_batches, n_values = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_values += len(batch) + len(batch[column].flatten())
        if n_values >= size:
            yield build_block(buffered_batches)
            buffered_batches, n_values = [], 0
    if n_values:
        yield build_block(buffered_batches)
