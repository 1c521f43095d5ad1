"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so exact copies collapse into a single node. Distinct fingerprints
are bucketed so that any two within the Hamming radius share a bucket, then compared within each bucket
64 at a time, by bit plane. Tasks emit one edge per fingerprint instead of every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tonewright.llm.batches import Arrays, map_batches, with_computed_columns
from tonewright.llm.columns import row_key, temp_column_name
from tonewright.llm.dedup.components import (
    EDGE_SCHEMA,
    LocalComponents,
    connected_components,
)
from tonewright.llm.kernels import ragged
from tonewright.llm.kernels.hamming import (
    BITS,
    words_to_bits,
    find_pairs_within_radius,
    bits_to_words,
)
from tonewright.llm.kernels.texts import Words
from tonewright.llm.lookup import lookup_rows
from tonewright.runtime import get_target_parallelism
from tonewright.sources.scratch import checkpoint_table, stored

_TARGET_BUCKET_SIZE = 1024
_MAX_SEGMENTS_PER_KEY = 4
_FINGERPRINTS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash fingerprinting and near-duplicate matching.

    Text is lowercased (A-Z only) and split into shingles of ``shingle_words`` words, including
    duplicates. A fingerprint bit is 1 if more than half of the shingles' XXH64 hashes have it set.
    Shorter text forms a single shingle, and long text is never truncated. Text that is null or has no
    words has fingerprint zero. Fingerprints match if their Hamming distance is at most ``radius``.

    Buckets with more than ``part_size`` fingerprints are split across tasks; this does not affect results.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    part_size: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.part_size < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"Sizes must be positive and the radius from 0 to {BITS - 1}: {self}"
            )

    def fingerprints(self, texts: pa.StringArray) -> np.ndarray:
        """Compute the fingerprint of each text as a signed 64-bit integer."""
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        first_word_idx = ragged.concat_ranges(words.offsets[:-1], n_shingles)
        starts = words.bounds[first_word_idx]
        stops = words.bounds[first_word_idx + np.repeat(widths, n_shingles)] - 1
        data = words.data.tobytes()
        shingles = (
            data[start:stop]
            for start, stop in zip(memoryview(starts), memoryview(stops))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)),
            np.uint64,
            len(first_word_idx),
        )
        bits_by_text = np.split(words_to_bits(hashes), np.cumsum(n_shingles)[:-1])
        return bits_to_words(
            np.array([bits.sum(0, np.uint32) > len(bits) // 2 for bits in bits_by_text])
        ).view(np.int64)


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Rows with duplicate ids are fingerprinted independently, and each appears in the result. Rows with
    null ids are matched like any other; ``component_id`` is null if every id in the group is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    groups_df = _assign_duplicate_groups(docs, settings, id_column, text)
    min_ids_df = checkpoint_table(
        groups_df.groupBy("group").agg(F.min("id").alias("component_id")),
        "simhash-groups",
    )
    return groups_df.join(min_ids_df, "group").select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    groups_df = _assign_duplicate_groups(docs, settings, id_column, text)
    distinct_df = groups_df.groupBy("group", "id", "key").agg(
        (count("*") > 1).alias("repeated")
    )
    first_row = F.min(struct(col("id").isNull(), "id", "key", "repeated")).alias(
        "first"
    )
    keys_df = (
        distinct_df.groupBy("group")
        .agg(first_row)
        .select("first.key", "first.repeated")
    )
    temp_col = temp_column_name()
    return lookup_rows(docs, row_key(id_column, text), keys_df, temp_col).drop(temp_col)


def fingerprint_components(fingerprints_df: DataFrame, settings: SimHash) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component."""
    with stored(fingerprints_df.select("fingerprint").distinct()) as distinct_df:
        masks = lit(bucket_masks(settings.radius, distinct_df.count())).cast(
            "array<long>"
        )
        # The table is small but expensive to process, so its input splits would give too little parallelism.
        repartitioned_df = distinct_df.repartition(
            get_target_parallelism(distinct_df.sparkSession), "fingerprint"
        )
        bucketed_df = repartitioned_df.select(
            "fingerprint", explode(masks).alias("mask")
        ).select(
            "fingerprint",
            xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
                "bucket"
            ),
        )
        part_counts_df = bucketed_df.groupBy("bucket").agg(
            ceil(count("*") / settings.part_size).alias("n_parts")
        )
        with stored(part_counts_df.filter("n_parts > 1")) as skewed_df:
            edges_df = map_batches(
                _build_tiles(bucketed_df, skewed_df),
                EDGE_SCHEMA,
                partial(_link_tiles, radius=settings.radius),
            )
            return connected_components(edges_df).withColumnRenamed(
                "node", "fingerprint"
            )


def bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    Out of ``radius + n`` segments, at least ``n`` must be identical. A larger ``n`` gives more masks but
    smaller buckets, so ``n`` grows with the number of fingerprints.
    """
    for n_equal in range(1, _MAX_SEGMENTS_PER_KEY + 1):
        n_segments = radius + n_equal
        if n_fingerprints <= _TARGET_BUCKET_SIZE * 2 ** (BITS * n_equal / n_segments):
            break
    segments = [
        sum(1 << bit for bit in range(first_bit, BITS, n_segments))
        for first_bit in range(n_segments)
    ]
    return (
        np.array([sum(subset) for subset in combinations(segments, n_equal)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimHash, id_column: str, text: str
) -> DataFrame:
    """Return ``id``, ``key``, ``fingerprint`` and ``group`` for each row, scanning the text only once."""
    df = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text).alias("key"),
        col(text).alias("text"),
    )
    df = with_computed_columns(
        df, "fingerprint long", lambda texts: [settings.fingerprints(texts)], "text"
    )
    with stored(df.drop("text")) as fingerprints_df:
        joined_df = fingerprints_df.join(
            fingerprint_components(fingerprints_df, settings), "fingerprint", "left"
        )
        return checkpoint_table(
            joined_df.withColumn("group", coalesce("root", "fingerprint")).drop("root"),
            "simhash",
        )


def _build_tiles(bucketed_df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Build size-bounded comparison tiles, each holding a whole bucket or one or two parts of a skewed bucket.

    The first ``n_probes`` members are compared with the rest. If ``n_probes`` is 0, all pairs are compared.
    """
    joined_df = bucketed_df.join(skewed_df, "bucket", "left").fillna({"n_parts": 1})
    salted_df = joined_df.select(
        "bucket",
        "fingerprint",
        pmod(xxhash64("fingerprint"), col("n_parts")).alias("part"),
        explode(sequence(lit(0), col("n_parts") - 1)).alias("partner"),
    )
    is_probe = col("part") < col("partner")
    # Three separate keys would let Spark reuse the join's partitioning, leaving all of a bucket's tiles in one task.
    tile_key = struct("bucket", least("part", "partner"), greatest("part", "partner"))
    tiles_df = salted_df.groupBy(tile_key).agg(
        collect_list(when(is_probe, col("fingerprint"))).alias("probes"),
        collect_list(when(~is_probe, col("fingerprint"))).alias("others"),
    )
    members = concat("probes", "others")
    return tiles_df.filter(size(members) > 1).select(
        members.alias("members"), size("probes").alias("n_probes")
    )


def _link_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Arrays]:
    for batch in batches:
        for row_slice in ragged.chunk_slices(
            batch["members"].value_lengths().to_numpy(), _FINGERPRINTS_PER_CHUNK
        ):
            members, offsets = ragged.from_lists(batch["members"][row_slice])
            tile_ids = ragged.segment_ids(np.diff(offsets))
            positions = np.arange(len(members))
            n_probes = batch["n_probes"][row_slice].to_numpy()[tile_ids]
            probe_stops = offsets[tile_ids] + n_probes
            stops = offsets[tile_ids + 1]
            starts = np.select(
                [n_probes == 0, positions < probe_stops],
                [positions + 1, probe_stops],
                stops,
            )
            components = LocalComponents(members)
            for left, right in find_pairs_within_radius(
                members.view(np.uint64), starts, stops, radius
            ):
                components.link(left, right)
            yield components.stars()
