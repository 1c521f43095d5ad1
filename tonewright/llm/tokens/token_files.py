"""Storage for a tokenised corpus as a single stream of bit-packed token ids, sorted by ascending document id.

The directory contains two Parquet tables, so Spark can commit them safely on any file system:

``blocks``
    One row per block of whole documents: ``shard``, ``offset`` (token offset within the shard),
    ``n_ids``, ``first_doc`` and ``last_doc``, the ``doc_ids``, their ``doc_offsets`` within the block,
    and ``packed``, the token ids packed by :mod:`tonewright.llm.kernels.bit_packing`.
``shards``
    One row per shard: ``shard``, ``start`` (token offset within the stream), ``n_ids``, and ``width``
    (bits per id). This table is written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, lit, xxhash64

from tonewright.llm.batches import Arrays, map_batches, chunk_text_batches
from tonewright.llm.columns import text_or_empty
from tonewright.llm.kernels import ragged
from tonewright.llm.kernels.bit_packing import bits_needed, pack, unpack
from tonewright.llm.tokens.library import LibraryTokenizer
from tonewright.llm.tokens.pieces import CHUNK_BYTES
from tonewright.runtime import get_target_parallelism
from tonewright.sources.files import require_path_absent

_BLOCKS_SCHEMA = (
    "shard int, offset long, n_ids long, first_doc long, last_doc long, "
    "doc_ids array<long>, doc_offsets array<long>, packed binary"
)
_SHARDS_SCHEMA = "shard int, start long, n_ids long, width int"

# Keep row groups small, since reading even a few ids fetches a whole row group.
_ROW_GROUP_BYTES = 8 * 2**20


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`. Token ids are read as little-endian uint32."""

    spark: SparkSession
    path: str

    def documents(
        self, min_id: int | None = None, max_id: int | None = None
    ) -> DataFrame:
        """Read all documents, or those within an inclusive range of document ids.

        Returns ``doc_id``, ``start`` (offset within the stream), ``n_tokens`` and binary ``ids``.
        """

        def overlaps(low: str, high: str) -> Column:
            return (lit(min_id is None) | (col(high) >= min_id)) & (
                lit(max_id is None) | (col(low) <= max_id)
            )

        def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            for block in _rows(batches):
                offsets = np.array(block["doc_offsets"])
                ids = ragged.to_binary(
                    unpack(block["packed"], block["width"], 0, block["n_ids"]), offsets
                )
                yield pa.array(block["doc_ids"]), block["position"] + offsets[
                    :-1
                ], np.diff(offsets), ids

        blocks = self._blocks().filter(overlaps("first_doc", "last_doc"))
        documents = map_batches(
            blocks,
            "doc_id long, start long, n_tokens long, ids binary",
            unpack_documents,
        )
        return documents.filter(overlaps("doc_id", "doc_id"))

    def span(self, start: int, stop: int) -> np.ndarray:
        """Return the stream's ids in ``[start, stop)``, e.g. a training sequence, reading only overlapping blocks."""
        overlapping_shards = self._shards().filter(
            (col("start") < stop) & (col("start") + col("n_ids") > start)
        )
        predicate = lit(False)
        for shard in overlapping_shards.collect():
            ends_after_start = col("offset") + col("n_ids") > start - shard.start
            predicate |= (
                (col("shard") == shard.shard)
                & (col("offset") < stop - shard.start)
                & ends_after_start
            )
        parts = [
            unpack(
                block.packed,
                block.width,
                max(start - block.position, 0),
                min(stop - block.position, block.n_ids),
            )
            for block in sorted(
                self._blocks().filter(predicate).collect(),
                key=lambda block: block.position,
            )
        ]
        return np.concatenate([np.empty(0, np.uint32), *parts])

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def _blocks(self) -> DataFrame:
        """Read the blocks with their bit ``width`` and ``position`` in the stream.

        The shards table is small enough to broadcast, since there is one shard per write task.
        """
        blocks = self.spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{self.path}/blocks")
        joined_df = blocks.join(broadcast(self._shards().drop("n_ids")), "shard")
        return joined_df.withColumn("position", col("start") + col("offset"))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_ids: int = 2**16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Encode each full text with a ``tokenizers`` file, append ``end_id``, and write the ids to a new directory.

    Null or empty text yields only ``end_id``. Every row is written: duplicate integer ids are ordered by
    text hash, and null ids sort last. A block holds up to ``block_ids`` token ids, or a single longer
    document. Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    require_path_absent(spark, path)
    tokenizer = LibraryTokenizer(tokenizer_path)
    width = bits_needed(max(tokenizer.n_ids, end_id + 1))
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        shard, offset = TaskContext.get().partitionId(), 0
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            ids, offsets = broadcast_tokenizer.value.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for row_slice in ragged.chunk_slices(np.diff(offsets), block_ids):
                doc_ids = chunk["id"][row_slice]
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                block = ids[bounds[0] : bounds[-1]]
                doc_range = pc.min_max(doc_ids).as_py().values()
                row = (
                    shard,
                    offset,
                    len(block),
                    *doc_range,
                    doc_ids.to_pylist(),
                    bounds - bounds[0],
                    pack(block, width),
                )
                yield [pa.array([value]) for value in row]
                offset += len(block)

    texts = docs.select(
        text_or_empty(text_column).alias("text"),
        col(id_column).cast("long").alias("id"),
    )
    sort_keys = asc_nulls_last("id"), xxhash64("text")
    # Use at least one shard per input split, so shards stay roughly split-sized as the input grows.
    n_shards = max(texts.rdd.getNumPartitions(), get_target_parallelism(spark))
    blocks = map_batches(
        texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(*sort_keys),
        _BLOCKS_SCHEMA,
        pack_shard,
    )
    blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{path}/blocks"
    )

    sizes = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    sizes.select(
        "shard", start.alias("start"), "n_ids", lit(width).alias("width")
    ).write.parquet(f"{path}/shards")
    return TokenFiles(spark, path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
