from collections import Counter, defaultdict
from dataclasses import replace
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import get_query_plan
from tonewright.frames import frame_from_rows
from tonewright.llm import (
    MixSettings,
    jobs,
    mixed_documents,
    named_weights,
    plan_mixture,
    repeating_weights,
)
from tonewright.llm.mixing import mixture, splitting_tree
from tonewright.llm.mixing.targets import with_source_targets

SCHEMA = "doc_id long, source string, text string"
SMALL_SETTINGS = MixSettings(volume=1.5, max_repeats=2, block_words=64, min_shards=5)


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    """Assert that the sampled word count of each source meets its target.

    ``usage`` rows start with ``id, size, source_size, target, taken``. Rows that share an id must share a source.
    """
    sizes = Counter()
    source_by_id = {doc_id: source for doc_id, source, _ in rows}
    for _, source, text in rows:
        sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.mix_targets(sizes)
    sampled_words = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (i, len(brute_force.split_words(text))) for i, _, text in rows
    )
    for doc_id, size, source_size, target, n_sampled, *_ in usage:
        assert (source_size, target) == (
            sizes[source_by_id[doc_id]],
            pytest.approx(targets[source_by_id[doc_id]]),
        )
        assert 0 <= n_sampled <= 2 * size
        sampled_words[source_by_id[doc_id]] += n_sampled
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5001)


def test_samples_follow_hypergeometric_distribution(spark):
    population = 30
    successes = 12
    draws = 21
    n = 20_000
    params = (lit(value).cast("long") for value in (population, successes, draws))
    observed = dict(
        spark.range(n)
        .groupBy(splitting_tree.sample_hypergeometric(*params, col("id")))
        .count()
        .collect()
    )
    expected = {
        k: n
        * comb(successes, k)
        * comb(population - successes, draws - k)
        / comb(population, draws)
        for k in observed
    }
    assert sum((observed[k] - expected[k]) ** 2 / expected[k] for k in observed) < 30


def test_split_quotas_assigns_each_slot_to_one_shard_like_a_random_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(splitting_tree, "SOURCES_PER_TREE", 4)
    quotas = [30_000, 0, 1, 70_006, 13, 250]
    n_shards = 100
    quotas_df = frame_from_rows(spark, "source_rank int, quota long", enumerate(quotas))
    counts = np.zeros((len(quotas), n_shards))
    slots = defaultdict(list)
    for shard, source, first_slot, quota in splitting_tree.split_quotas(
        quotas_df, n_shards, seed=1
    ).collect():
        counts[source, shard] += quota
        slots[source] += range(first_slot, first_slot + quota)
    assert all(
        sorted(slots[source]) == list(range(quota))
        for source, quota in enumerate(quotas)
    )
    assert np.ptp(counts[:4].sum(axis=0)) == np.ptp(counts[4:].sum(axis=0)) == 1
    assert counts[0].std() == pytest.approx((1000 * 0.3 * 0.7) ** 0.5, rel=0.25)


@pytest.mark.parametrize("volume", [0.2, 1.5, 1.99, 3.0])
def test_source_targets_match_iterative_redistribution(spark, volume):
    sizes = {
        "b": 10,
        None: 400,
        "": 7,
        "B": 0,
        "é": 90,
        "😀": 1000,
        "\uffff": 35,
        "a": 300,
    }
    sizes_df = frame_from_rows(spark, "source string, source_size long", sizes.items())
    actual = dict(
        with_source_targets(sizes_df, repeating_weights(5, 2, 1), volume, 2)
        .select("source", "target")
        .collect()
    )
    assert actual == pytest.approx(brute_force.mix_targets(sizes, volume=volume))


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *(generate_text(i, i) for i in range(100))]
    rows = [
        (i, ["hot", "hot", None, "", "rare"][i % 5], text)
        for i, text in enumerate(texts)
    ]
    rows += [
        *rows[20:30],
        (None, "hot", "no id"),
        (None, "hot", "no id"),
        (999, "wordless", None),
    ]
    docs = with_conflicting_columns(
        frame_from_rows(spark, SCHEMA, rows), "target", "taken", "source_rank", "stripe"
    )

    def collect_usage(n_partitions: int) -> list:
        plan = plan_mixture(
            docs.repartition(n_partitions),
            repeating_weights(5, 2, 1),
            replace(SMALL_SETTINGS, cut_last=True),
        )
        return (
            plan.usage()
            .select("id", "size", "source_size", "target", "taken", F.hash("shards"))
            .collect()
        )

    baseline = collect_usage(1)
    assert_meets_targets(baseline, rows)
    assert Counter(baseline) == Counter(collect_usage(7))


def test_mixed_documents_shuffles_whole_documents_without_python_udfs(spark):
    rows = [
        (i, ["big", "big", "small", "unwanted"][i % 4], generate_text(i, 10))
        for i in range(200)
    ]
    docs = with_conflicting_columns(
        frame_from_rows(spark, SCHEMA, [*rows, rows[2]]), "taken"
    )
    mixed_df = mixed_documents(
        docs,
        named_weights({"big": 1, "small": 4}),
        replace(SMALL_SETTINGS, volume=0.75),
    )
    assert mixed_df.columns == docs.columns
    assert not any(
        operator in get_query_plan(mixed_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    actual = [tuple(row[:3]) for row in mixed_df.collect()]
    assert set(actual) <= set(rows)
    assert Counter(source for _, source, _ in actual) == {"small": 102, "big": 49}
    assert (
        Counter(actual).most_common(2)[0] == (rows[2], 4)
        and Counter(actual).most_common(2)[1][1] == 2
    )
    assert sum(a[1] != b[1] for a, b in zip(actual, actual[1:])) > 30


def test_duplicate_rows_are_interleaved_and_all_upsampled(spark, monkeypatch):
    monkeypatch.setattr(mixture, "_EQUAL_ROWS_PER_RUN", 64)
    rows = [(i, "only", "a word") for i in range(600)] + [
        (None, "only", "the same")
    ] * 300
    docs = frame_from_rows(spark, SCHEMA, rows)
    settings = replace(SMALL_SETTINGS, volume=2)
    planned_rows = plan_mixture(
        docs, repeating_weights(1), settings
    ).documents.collect()
    assert sorted(row.start for row in planned_rows) == list(range(0, 1800, 2))
    duplicates_per_third = np.bincount(
        [row.start // 600 for row in planned_rows if row.repeated], minlength=3
    )
    assert duplicates_per_third == pytest.approx([100] * 3, abs=30)
    assert Counter(
        map(tuple, mixed_documents(docs, repeating_weights(1), settings).collect())
    ) == Counter(2 * rows)


def test_empty_input_returns_empty_mixture(spark):
    assert (
        plan_mixture(
            frame_from_rows(spark, SCHEMA, []), repeating_weights(1), SMALL_SETTINGS
        )
        .usage()
        .collect()
        == []
    )


def test_raises_when_too_many_sources_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(mixture, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="2 sources"):
        plan_mixture(
            frame_from_rows(spark, SCHEMA, [(1, "a", "x"), (2, "b", "y")]),
            repeating_weights(1),
        )


def test_source_mix_job_meets_all_targets(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["source"], row["text"]) for row in sample_documents]
    assert_meets_targets(jobs.source_mix(spark, sample_dir).collect(), rows)


def test_source_mix_job_uses_sampled_blocks_and_shuffles_each_shard(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "MIX", SMALL_SETTINGS)
    rows = [(i, "abb"[i % 3], "word " * SMALL_SETTINGS.block_words) for i in range(240)]
    docs = frame_from_rows(spark, SCHEMA, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    usage = jobs.source_mix(spark, str(tmp_path)).collect()
    assert_meets_targets(usage, rows)

    sampled_words = {row.doc_id: row.taken for row in usage}
    ordered_df = (
        plan_mixture(docs, repeating_weights(1), SMALL_SETTINGS)
        .documents.where("source_rank = 1")
        .orderBy("start")
    )
    assert (
        np.count_nonzero(
            np.diff([sampled_words[row.id] for row in ordered_df.collect()])
        )
        > 30
    )

    shards = defaultdict(dict)
    for row in usage:
        for shard, position in zip(row.shards, row.places, strict=True):
            shards[shard][position] = rows[row.doc_id][1]
    assert [sorted(sources) for sources in shards.values()] == [list(range(72))] * 5
    assert (
        sum(
            sources[position] != sources[position + 1]
            for sources in shards.values()
            for position in range(71)
        )
        > 120
    )


def test_split_documents_fill_blocks_without_repeating_words_within_an_epoch(spark):
    rows = [(i, ["a", "b", None][i % 3], "word " * (7 * i)) for i in range(60)] + [
        (60, "c", None),
        (61, "d", "one"),
    ]
    docs = frame_from_rows(spark, SCHEMA, rows)
    settings = replace(SMALL_SETTINGS, split_documents=True)
    plan = plan_mixture(docs, repeating_weights(5, 2, 1), settings)
    assert_meets_targets(
        plan.usage().select("id", "size", "source_size", "target", "taken").collect(),
        rows,
    )
    word_counts, block_sizes = Counter(), Counter()
    for span in plan.copies.collect():
        assert 0 <= span.first_word < span.first_word + span.taken <= span.size
        word_counts.update(
            (span.id, span.epoch, span.first_word + n) for n in range(span.taken)
        )
        block_sizes[span.source_rank, span.epoch, span.shard, span.place] += span.taken
    assert (
        set(word_counts.values()) == {1}
        and max(block_sizes.values()) == SMALL_SETTINGS.block_words
    )
    assert set(
        Counter(
            block_key[:2]
            for block_key, n in block_sizes.items()
            if n < SMALL_SETTINGS.block_words
        ).values()
    ) == {1}
    with pytest.raises(ValueError, match="mixed whole"):
        mixed_documents(docs, repeating_weights(1), settings)
