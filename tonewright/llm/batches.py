"""Running a NumPy routine over a column of texts, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewright.llm.columns import text_or_empty, temp_column_name
from tonewright.llm.kernels import ragged
from tonewright.shipping import ship_library

# Routines keep several 8-byte numbers per character, so their memory is a multiple of this.
CHUNK_BYTES = 2**19

Arrays = Sequence[np.ndarray | pa.Array]


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches whose first column is a text to about ``chunk_bytes`` of it. No text is split."""
    for batch in batches:
        batch = batch.set_column(
            0, batch.schema.names[0], batch.column(0).cast(pa.string())
        )
        for rows in ragged.chunk_slices(
            pc.binary_length(batch.column(0)).to_numpy(), chunk_bytes
        ):
            yield batch[rows]


def map_batches(
    df: DataFrame,
    schema: str | StructType,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Arrays]],
) -> DataFrame:
    """``mapInArrow`` for a routine of this library that yields one array per column of ``schema``."""
    ship_library(df.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(arrays, arrow_schema) for arrays in compute(batches)
        ),
        struct,
    )


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Arrays],
    text: Column | str,
    *more: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute(texts, *more)`` gives for each chunk of rows.

    A null text arrives as an empty one. Columns of ``df`` with the same names are replaced, and
    all others stay in the JVM.
    """
    ship_library(df.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def computed(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_text_batches(
            map(pa.RecordBatch.from_struct_array, inputs), chunk_bytes
        ):
            yield _to_record_batch(
                compute(*chunk.columns), arrow_schema
            ).to_struct_array()

    # Without this mark the optimiser copies the call into any filter on its result, and runs it twice.
    once = computed.asNondeterministic()
    name = temp_column_name()
    packed = df.withColumn(name, once(F.struct(text_or_empty(text).alias(name), *more)))
    return packed.withColumns({field: col(name)[field] for field in struct.names}).drop(
        name
    )


def _to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(arrays), names=schema.names).cast(schema)
