"""Substring deduplication: remove passages that already appear in an earlier document.

1. Tasks compute the Rabin-Karp hash of every sliding window of words. Within a task's buffer, only the
   first document containing a window remains a candidate, so common passages do not become hot keys.
2. Candidate ``(hash, id)`` pairs are packed and shuffled by bucket. If a hash occurs more than once,
   it is marked as a duplicate in every document except the first.
3. Duplicates are repacked and shuffled by document. Windows with those hashes are merged into maximal
   intervals.

Windows are considered equal if their 64-bit hashes and buckets match. Buckets come from a second hash and
hold about a million windows at any corpus size, so the false positive rate is about one window in 10**13.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tonewright.llm.batches import (
    Arrays,
    map_batches,
    chunk_text_batches,
    with_computed_columns,
)
from tonewright.llm.columns import text_or_empty, temp_column_name
from tonewright.llm.kernels import deltas, ragged
from tonewright.llm.kernels.hashing import SECONDARY_BASE, RollingHash, assign_buckets
from tonewright.llm.kernels.texts import Words
from tonewright.runtime import get_target_parallelism

TEXT_BYTES_PER_BUCKET = 4 * 2**20

_OCCURRENCE_DTYPE = np.dtype([("hash", "<i8"), ("id", "<i8")])
_BUCKETED_OCCURRENCE_DTYPE = np.dtype([*_OCCURRENCE_DTYPE.descr, ("bucket", "<i4")])
_PACK_SCHEMA = "bucket int, settled boolean, hashes binary, ids binary"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text: str = "text",
    buffer_size: int = 2**20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal intervals as zero-based word offsets, end exclusive)
    and ``kept_text`` (the remaining words joined by single spaces), replacing any columns with those names.
    Windows are matched against the original input, and those repeated only within one document are kept.

    Null or empty text has no words, long text is never truncated, and empty input produces an empty result.
    Rows with the same integer id are not deduplicated against each other. Rows with a null id are kept
    but excluded from matching. ``buffer_size`` is the number of windows a task sorts at once and does
    not affect results.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    doc_id = col(id_column).cast("long")
    texts = docs.filter(doc_id.isNotNull()).select(
        text_or_empty(text).alias("text"), doc_id.alias("id")
    )
    key_col = temp_column_name()
    hashes_col = temp_column_name()
    duplicates_df = _find_duplicate_windows(texts, window, buffer_size).toDF(
        key_col, hashes_col
    )
    joined_df = docs.join(duplicates_df, doc_id == col(key_col), "left")
    return with_computed_columns(
        joined_df,
        _RESULT_SCHEMA,
        partial(_remove_duplicate_spans, window=window),
        text,
        hashes_col,
    ).drop(key_col, hashes_col)


def _find_duplicate_windows(
    texts: DataFrame, window: int, buffer_size: int
) -> DataFrame:
    """Return each affected ``id`` with the ``hashes`` of its windows that also occur under a smaller id."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // TEXT_BYTES_PER_BUCKET, get_target_parallelism(texts.sparkSession)
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        occurrences = (
            _hash_windows(chunk, window, n_buckets)
            for chunk in chunk_text_batches(batches)
        )
        for buffer in _buffer_arrays(occurrences, buffer_size):
            first_seen, duplicates = _split_first_occurrences(buffer)
            yield _pack_occurrences(
                first_seen, first_seen["bucket"], settled=False
            ).columns
            # Pass locally confirmed duplicates through the same shuffle so the text is hashed only once.
            yield pack_by_document(duplicates).columns

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_seen = np.empty(0, _OCCURRENCE_DTYPE)
        for batch in batches:
            yield batch.filter(batch["settled"])
            candidates = batch.filter(pc.invert(batch["settled"]))
            sizes = (
                pc.binary_length(candidates["hashes"]).to_numpy()
                // _OCCURRENCE_DTYPE["hash"].itemsize
            )
            for row_slice in ragged.chunk_slices(sizes, buffer_size):
                first_seen, duplicates = _split_first_occurrences(
                    np.concatenate(
                        [first_seen, _unpack_occurrences(candidates[row_slice])]
                    )
                )
                yield pack_by_document(duplicates)

    def pack_by_document(duplicates: np.ndarray) -> pa.RecordBatch:
        return _pack_occurrences(
            duplicates,
            assign_buckets(duplicates["id"].view(np.uint64), n_buckets),
            settled=True,
        )

    occurrences_df = map_batches(texts, _PACK_SCHEMA, hash_partition)
    duplicates_df = occurrences_df.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, _PACK_SCHEMA
    )
    return duplicates_df.groupBy("bucket").applyInArrow(
        _group_by_document, "id long, hashes array<long>"
    )


def _hash_windows(chunk: pa.RecordBatch, window: int, n_buckets: int) -> np.ndarray:
    words = Words(chunk["text"])
    starts, row_idx = ragged.sliding_windows(words.offsets, window)
    occurrences = np.empty(len(starts), _BUCKETED_OCCURRENCE_DTYPE)
    occurrences["hash"] = RollingHash(words.hashes).of(starts, window).view(np.int64)
    occurrences["id"] = chunk["id"].to_numpy()[row_idx]
    occurrences["bucket"] = assign_buckets(
        RollingHash(words.hashes, SECONDARY_BASE).of(starts, window), n_buckets
    )
    return occurrences


def _buffer_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``size`` elements. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _split_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one occurrence per hash with its smallest id, and separately all occurrences with larger ids."""
    order = np.argsort(occurrences["hash"])
    ids = occurrences["id"][order]
    offsets = ragged.run_offsets(occurrences["hash"][order])
    min_ids = np.minimum.reduceat(ids, offsets[:-1])
    first_seen = occurrences.take(order[offsets[:-1]])
    first_seen["id"] = min_ids
    return first_seen, occurrences.take(
        order[ids > np.repeat(min_ids, np.diff(offsets))]
    )


def _group_by_document(packed: pa.Table) -> pa.Table:
    occurrences = np.concatenate(
        [_unpack_occurrences(batch) for batch in packed.to_batches()]
    )
    order = np.argsort(occurrences["id"], kind="stable")
    ids = occurrences["id"][order]
    offsets = ragged.run_offsets(ids)
    return pa.table(
        {
            "id": ids[offsets[:-1]],
            "hashes": ragged.to_lists(occurrences["hash"][order], offsets),
        }
    )


def _pack_occurrences(
    occurrences: np.ndarray, target_buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Pack occurrences into one row per distinct bucket in ``target_buckets``.

    Ids are sorted and delta-encoded, so each occurrence takes little more than its eight-byte hash.
    Encoding is vectorised across rows, because packed rows get smaller and more numerous as the corpus grows.
    """
    order = np.lexsort((occurrences["id"], target_buckets))
    offsets = ragged.run_offsets(target_buckets[order])
    buckets = target_buckets[order[offsets[:-1]]].astype(np.int32)
    hashes = ragged.to_binary(occurrences["hash"][order], offsets)
    ids = deltas.encode(occurrences["id"][order], offsets)
    return pa.record_batch(
        {
            "bucket": buckets,
            "settled": np.full(len(buckets), settled),
            "hashes": hashes,
            "ids": ids,
        }
    )


def _unpack_occurrences(packed: pa.RecordBatch) -> np.ndarray:
    ids = deltas.decode(packed["ids"])
    occurrences = np.empty(len(ids), _OCCURRENCE_DTYPE)
    occurrences["hash"], occurrences["id"] = (
        ragged.from_binary(packed["hashes"])[0].view(np.int64),
        ids,
    )
    return occurrences


def _remove_duplicate_spans(
    texts: pa.StringArray, duplicate_hashes: pa.ListArray, window: int
) -> Arrays:
    words = Words(texts)
    hashes, offsets = ragged.from_lists(duplicate_hashes)
    affected_rows = np.flatnonzero(np.diff(offsets))
    affected_words = Words(texts.take(affected_rows))
    rolling_hash = RollingHash(affected_words.hashes)
    is_removed = np.zeros(len(words), bool)
    intervals = [[] for _ in range(len(texts))]
    for row, start, n_words in zip(
        affected_rows, affected_words.offsets, affected_words.counts
    ):
        doc_hashes = rolling_hash.of(
            start + np.arange(n_words - window + 1), window
        ).view(np.int64)
        is_duplicate = ragged.coverage_mask(
            np.flatnonzero(
                np.isin(doc_hashes, hashes[offsets[row] : offsets[row + 1]])
            ),
            window,
            n_words,
        )
        is_removed[words.offsets[row] : words.offsets[row + 1]] = is_duplicate
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        intervals[row] = list(zip(boundaries[::2], boundaries[1::2]))
    spans = pa.array(
        intervals, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    return (
        words.counts,
        ragged.sums(is_removed, words.offsets),
        spans,
        words.joined(~is_removed),
    )
