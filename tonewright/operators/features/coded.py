"""Dictionary-encoded corpora, tokenized once and reused as integer codes.

Tokenization and per-term string handling cost more than training, so each block of rows stores a
dictionary of its distinct terms and an integer code per occurrence. Counting and vectorization then
look up or hash only a block's distinct terms. No corpus-wide dictionary is built.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, StructField, StructType

from tonewright.blocks import (
    Batches,
    iter_blocks,
    map_batches,
    pack_blocks,
    materialize_blocks,
)
from tonewright.frames import sum_by_keys
from tonewright.operators.features.counts import (
    BUCKET_COUNTS_SCHEMA,
    COUNT_COLUMNS,
    CLASS_TOTALS_IDX,
    CLASS_TOTALS_TERM,
    TERM_COUNTS_SCHEMA,
)

# Maps each term to its feature index, or -1 if the term is unknown.
TermIndexer = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class EncodedCorpus:
    """Blocks of ``rows`` with per-row term counts (``lengths``) and ``codes`` into a ``terms`` dictionary."""

    blocks: DataFrame

    def term_counts(self) -> DataFrame:
        """Aggregate ``COUNT_COLUMNS`` by ``term``, including a ``CLASS_TOTALS_TERM`` row."""
        return sum_by_keys(
            map_batches(self.blocks, _count_terms, TERM_COUNTS_SCHEMA), "term"
        )

    def bucket_counts(self, placing: TermIndexer) -> DataFrame:
        """Aggregate ``COUNT_COLUMNS`` by ``idx`` for non-empty buckets, including a ``CLASS_TOTALS_IDX`` row."""
        return sum_by_keys(
            map_batches(
                self.blocks,
                partial(_count_buckets, placing=placing),
                BUCKET_COUNTS_SCHEMA,
            ),
            "idx",
        )

    def vectors(self, placing: TermIndexer, unit: np.ndarray) -> DataFrame:
        """Return the rows with a sparse ``features`` vector of counts scaled by the per-feature ``unit`` weights."""
        row_schema = self.blocks.schema["rows"].dataType.elementType
        schema = StructType([*row_schema, StructField("features", VectorUDT())])
        return map_batches(
            self.blocks, partial(_vectorize, placing=placing, unit=unit), schema
        )


@contextmanager
def coded(
    corpus: DataFrame | EncodedCorpus, keep: Sequence[str] = ("id", "label")
) -> Iterator[EncodedCorpus]:
    """Encode ``terms`` and materialize them with the ``keep`` columns for the duration of the context.

    An already encoded corpus is yielded unchanged.
    """
    if isinstance(corpus, EncodedCorpus):
        yield corpus
        return
    rows = corpus.select(struct(*keep).alias("row"), "terms")
    schema = StructType.fromDDL("terms array<string>, lengths binary, codes binary")
    schema.add("rows", ArrayType(rows.schema["row"].dataType))
    with materialize_blocks(pack_blocks(rows, "terms", _encode, schema)) as blocks:
        yield EncodedCorpus(blocks)


def _encode(rows: pa.RecordBatch) -> dict:
    encoded = rows["terms"].flatten().dictionary_encode()
    return {
        "terms": encoded.dictionary,
        "lengths": rows["terms"].value_lengths().fill_null(0).to_numpy().tobytes(),
        "codes": encoded.indices.to_numpy().tobytes(),
        "rows": rows["row"],
    }


def _count_sparse_entries(
    block: dict, idx_by_code: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return occurrence counts as COO arrays ``(row, idx, count)``, sorted by row and feature index."""
    lengths = np.frombuffer(block["lengths"], np.int32)
    idx = idx_by_code[np.frombuffer(block["codes"], np.int32)]
    packed_pairs = np.repeat(np.arange(len(lengths)) << 32, lengths) + idx
    packed_pairs, counts = np.unique(packed_pairs[idx >= 0], return_counts=True)
    return packed_pairs >> 32, packed_pairs.astype(np.int32), counts


def _count_by_class(block: dict, idx_by_code: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each feature index from 0 to the maximum, followed by the class totals."""
    row_idx, idx, counts = _count_sparse_entries(block, idx_by_code)
    labels = block["rows"].field("label").to_numpy()
    good_counts = np.bincount(idx, counts * labels[row_idx])
    feature_counts = (
        np.bincount(idx, counts) - good_counts,
        good_counts,
        np.bincount(idx),
    )
    class_totals = len(labels) - labels.sum(), labels.sum(), len(labels)
    return {
        name: np.append(*parts).astype(np.int64)
        for name, *parts in zip(COUNT_COLUMNS, feature_counts, class_totals)
    }


def _count_terms(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        terms = pa.concat_arrays(
            [block["terms"], pa.array([CLASS_TOTALS_TERM], block["terms"].type)]
        )
        yield pa.record_batch(
            {"term": terms, **_count_by_class(block, np.arange(len(block["terms"])))}
        )


def _count_buckets(batches: Batches, placing: TermIndexer) -> Batches:
    for block in iter_blocks(batches):
        buckets, inverse_indices = np.unique(
            placing(block["terms"]), return_inverse=True
        )
        idx = np.append(buckets, CLASS_TOTALS_IDX).astype(np.int32)
        yield pa.record_batch({"idx": idx, **_count_by_class(block, inverse_indices)})


def _vectorize(batches: Batches, placing: TermIndexer, unit: np.ndarray) -> Batches:
    field_names = VectorUDT.sqlType().names
    for block in iter_blocks(batches):
        rows = pa.RecordBatch.from_struct_array(block["rows"])
        row_idx, idx, counts = _count_sparse_entries(block, placing(block["terms"]))
        offsets = np.searchsorted(row_idx, np.arange(len(rows) + 1)).astype(np.int32)
        sparse_type = np.zeros(len(rows), np.int8)
        size = np.full(len(rows), len(unit), np.int32)
        indices_and_values = (
            pa.ListArray.from_arrays(offsets, part)
            for part in (idx, counts * unit[idx])
        )
        yield rows.append_column(
            "features",
            pa.StructArray.from_arrays(
                [sparse_type, size, *indices_and_values], field_names
            ),
        )
