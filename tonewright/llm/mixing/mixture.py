"""Sample documents so that each source contributes its target word count.

Each source's documents are concatenated in a seeded random order and split into blocks of words. The source's
target is converted to an exact block quota, and a splitting tree distributes the quotas across shards. Each
shard reads its assigned slots from a per-epoch permutation of each source's blocks, then shuffles those
blocks. The mixture consists of the contents of the sampled blocks.

Planning uses only keys and sizes. Document text is shuffled only in :func:`mixed_documents`.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tonewright.llm.columns import row_key, temp_column_name, word_count
from tonewright.llm.lookup import lookup_rows
from tonewright.llm.mixing.splitting_tree import split_quotas
from tonewright.llm.mixing.targets import with_source_targets
from tonewright.sources.scratch import checkpoint_table, stored

# Cap the number of sources because the sources table is ranked in a single task and broadcast.
MAX_SOURCES = 1_000_000

_SHUFFLE_ROUNDS = 48
_EQUAL_ROWS_PER_RUN = 4096


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a mixture.

    The mixture has ``volume`` times the input word count, with each source capped at ``max_repeats`` times its
    size. With ``cut_last``, a source's last document copy is counted only up to the target, so the target is met
    exactly. Otherwise that copy is included in full or dropped, whichever is closer to the target. In both cases
    a copy is assigned to the block in which it starts.

    With ``split_documents``, documents span block boundaries instead. All blocks except a source's last then
    have the same length, so any of them can be sampled while still meeting the target exactly.
    """

    volume: float = 1.0
    max_repeats: float = 1.0
    cut_last: bool = False
    block_words: int = 8192
    shard_words: int = 20_000_000
    min_shards: int = 256
    seed: int = 2018
    split_documents: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.volume, self.max_repeats) < 0
            or min(self.block_words, self.shard_words, self.min_shards) < 1
        ):
            raise ValueError(
                f"Amounts must not be negative, and sizes must be positive: {self}"
            )


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: the sampled document copies and their shard assignments.

    ``documents`` has each input row's ``id``, ``key``, duplicate-key flag ``repeated``, ``size``, ``source_rank``,
    ``source_size`` and ``target``, plus the random sort key ``lot`` that sets its word offset ``start`` in the source.
    ``copies`` has the same columns for each document span in a sampled ``block``, plus the span's ``first_word`` and
    word count ``taken``, and the block's ``epoch``, ``shard`` and shuffled position ``place`` within the shard.
    """

    documents: DataFrame
    copies: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with total words ``taken`` (including repeats) and span ``shards`` and ``places``."""
        # Many empty documents can share a start offset. Including the random key (lot) avoids skew.
        join_keys = ["source_rank", "start", "size", "lot"]
        spans = sort_array(collect_list(struct("shard", "place")))
        doc_usage = self.copies.groupBy(join_keys).agg(
            F.sum("taken").alias("taken"), spans.alias("spans")
        )
        joined = self.documents.join(doc_usage, join_keys, "left").fillna({"taken": 0})
        shards, positions = (
            coalesce(field, array()) for field in ("spans.shard", "spans.place")
        )
        return joined.withColumns({"shards": shards, "places": positions}).drop("spans")


def plan_mixture(
    docs: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> Mixture:
    """Plan a mixture of ``docs`` using a ``weight`` expression from :mod:`tonewright.llm.mixing.targets`.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled, and long
    texts are counted in full. Duplicate rows and rows with a null id count as separate documents. Other
    columns are ignored, and empty input produces an empty mixture. The plan is deterministic for the
    given rows and seed, regardless of row order or partitioning.
    """
    sizes = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, source, text).alias("key"),
        col(source).alias("source"),
        word_count(text).alias("size"),
    )
    with stored(_with_random_keys(sizes, settings.seed)) as sizes:
        sources = _compute_source_stats(sizes, weight, settings)
        documents = checkpoint_table(
            _assign_word_offsets(sizes, sources), "mix-documents"
        )
    blocks = _shuffle_shards(_sample_blocks(sources, settings), settings.seed)
    return Mixture(documents, _select_document_spans(documents, blocks, settings))


def mixed_documents(
    docs: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return a full row of ``docs`` for each copy in :func:`plan_mixture`, randomly ordered within each shard.

    For rows with the same id, source and text, an arbitrary one supplies the remaining columns. Each row is
    sent once to every shard that uses it and replicated there.
    """
    if settings.split_documents:
        raise ValueError(
            "Rows are mixed whole; plan_mixture gives the spans of split documents"
        )
    copies = plan_mixture(docs, weight, settings, id_column, source, text).copies
    copy_counts = copies.groupBy("key", "repeated", "shard").agg(
        count("*").cast("int").alias("n_copies")
    )
    usage = temp_column_name()
    copy_id = temp_column_name()
    shard = col(usage)["shard"]
    sharded = lookup_rows(
        docs, row_key(id_column, source, text), copy_counts, usage
    ).repartition(shard)
    replicated = sharded.withColumn(
        copy_id, explode(sequence(lit(1), col(usage)["n_copies"]))
    )
    return replicated.sortWithinPartitions(
        shard, xxhash64(lit(settings.seed), usage, copy_id)
    ).drop(usage, copy_id)


def _with_random_keys(sizes: DataFrame, seed: int) -> DataFrame:
    """Add a seeded random sort key (``lot``) and a duplicate flag (``repeated``) to each row.

    Duplicate rows are counted and then numbered in batches, so each gets its own random key and no
    single task has to process them all.
    """
    n_rows = col("n_rows")
    batch_start = col("first")
    distinct = sizes.groupBy(sizes.columns).agg(count("*").alias("n_rows"))
    batches = distinct.withColumn(
        "first", explode(sequence(lit(0), n_rows - 1, lit(_EQUAL_ROWS_PER_RUN)))
    )
    row_numbers = sequence(
        batch_start, least(batch_start + _EQUAL_ROWS_PER_RUN, n_rows) - 1
    )
    numbered = batches.repartition("key", "first").withColumn(
        "number", explode(row_numbers)
    )
    random_key = xxhash64(lit(seed), "key", "number")
    return numbered.select(
        *sizes.columns, random_key.alias("lot"), (n_rows > 1).alias("repeated")
    )


def _compute_source_stats(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    with stored(totals) as totals:
        if (n_sources := totals.count()) > MAX_SOURCES:
            raise ValueError(
                f"Cannot weigh {n_sources} sources; group them into at most {MAX_SOURCES}"
            )
        return checkpoint_table(
            with_source_targets(totals, weight, settings.volume, settings.max_repeats),
            "mix-sources",
        )


def _assign_word_offsets(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's word offset within its source (``start``), in an order set by the random keys.

    A source with n documents is hashed into sqrt(n) buckets, limiting each running sum to about sqrt(n) rows.
    """
    with_source = sizes.join(
        broadcast(sources), sizes["source"].eqNullSafe(sources["source"])
    )
    bucketed = with_source.withColumn(
        "stripe", pmod(col("lot"), F.ceil(sqrt("n_docs")))
    )
    bucket_keys = ["source_rank", "stripe"]

    def sum_preceding_words(partition_by: list[str], *order_by: Column | str) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    totals = bucketed.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = totals.select(
        *bucket_keys,
        sum_preceding_words(["source_rank"], "stripe").alias("stripe_start"),
    )
    start = (
        col("stripe_start") + sum_preceding_words(bucket_keys, "lot", "key")
    ).alias("start")
    output_columns = (
        "id",
        "key",
        "repeated",
        "size",
        "source_rank",
        "source_size",
        "target",
        "lot",
    )
    return bucketed.join(bucket_offsets, bucket_keys).select(*output_columns, start)


def _sample_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each sampled block's ``shard``, ``source_rank``, ``epoch``, ``block`` and words used (``block_size``)."""
    block_words = lit(settings.block_words)
    target_words = F.round("target").cast("long")
    size = col("source_size")
    slot = col("slot")
    epoch = col("epoch")
    blocks_per_epoch = F.ceil(size / block_words)
    sources = sources.filter(size > 0)
    quota = floor(target_words / size) * blocks_per_epoch + F.ceil(
        target_words % size / block_words
    )
    quotas = sources.select("source_rank", quota.alias("quota"))
    n_words = (quotas.agg(F.sum("quota")).first()[0] or 0) * settings.block_words
    n_shards = max(ceil(n_words / settings.shard_words), settings.min_shards)
    slots = (
        split_quotas(quotas, n_shards, settings.seed)
        .withColumn("slot", explode(sequence("first", col("first") + col("quota") - 1)))
        .join(broadcast(sources), "source_rank")
        .withColumn("epoch", floor(slot / blocks_per_epoch))
    )
    epoch_slot = slot % blocks_per_epoch
    epoch_words = least(size, target_words - epoch * size)
    # Blocks of unsplit documents vary in length, so only a contiguous range of them sums to the target.
    n_full_blocks = floor(
        (size if settings.split_documents else epoch_words) / block_words
    )
    permuted_index = _permute_index(
        epoch_slot, n_full_blocks, xxhash64(lit(settings.seed), "source_rank", epoch)
    )
    block = (
        when(epoch_slot < n_full_blocks, permuted_index)
        .otherwise(epoch_slot)
        .alias("block")
    )
    block_size = least(block_words, epoch_words - epoch_slot * block_words).alias(
        "block_size"
    )
    return slots.select("shard", "source_rank", "epoch", block, block_size)


def _permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` through a keyed random permutation of ``[0, n)`` using the swap-or-not shuffle."""

    def swap_or_not(current: Column, round_id: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_id), n) - current, n)
        return when(
            xxhash64(key, round_id, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _shuffle_shards(blocks: DataFrame, seed: int) -> DataFrame:
    """Assign each sampled block a zero-based position (``place``) in a seeded random ordering of its shard."""
    block_keys = "source_rank", "epoch", "block"
    window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "shard", *block_keys), *block_keys
    )
    return blocks.withColumn("place", row_number().over(window) - 1)


def _select_document_spans(
    documents: DataFrame, blocks: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the spans of ``documents`` that belong to the sampled ``blocks``."""
    size = col("size")
    start = col("start")
    block_start = col("block") * settings.block_words
    if settings.split_documents:
        last_offset = start + size - 1
        first_word = greatest(block_start - start, lit(0))
        span_words = least(size, block_start + col("block_size") - start) - first_word
    else:
        last_offset = start
        first_word = lit(0).cast("long")
        remaining_words = (
            F.round("target").cast("long") - col("epoch") * col("source_size") - start
        )
        span_words = (
            least(size, remaining_words)
            if settings.cut_last
            else when(2 * remaining_words >= size, size)
        )
    block_ids = sequence(
        floor(start / settings.block_words), floor(last_offset / settings.block_words)
    )
    spans = (
        documents.filter(size > 0)
        .withColumn("block", explode(block_ids))
        .join(blocks, ["source_rank", "block"])
    )
    return (
        spans.withColumns({"first_word": first_word, "taken": span_words})
        .filter("taken > 0")
        .drop("block_size")
    )
