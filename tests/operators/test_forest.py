from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.support import brute_force, made_up
from tonewright.operators.experiments.comparison import compare_models
from tonewright.operators.features.hashing import fit_idf
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models import forest as growing
from tonewright.operators.models.bins import compute_bin_edges
from tonewright.operators.models.forest import (
    draw_bootstrap_samples,
    sample_features,
    fit_forest,
)
from tonewright.operators.models.trees import LOWER, ROOT, UPPER
from tonewright.plans import models

TREES = 20


@pytest.fixture(scope="module")
def vocabulary(train):
    return build_vocabulary(train)


@pytest.fixture(scope="module")
def forest(train, vocabulary):
    return fit_forest(vocabulary.transform(train), vocabulary, TREES)


def bootstrap_weights(corpus, trees):
    """Return the count of each row in each tree's bootstrap sample, ordered by row id."""
    samples_df = draw_bootstrap_samples(
        corpus.select("id", explode(sequence(lit(0), lit(trees - 1))).alias("sample"))
    )
    counts = samples_df.toPandas().pivot(index="sample", columns="id", values="copies")
    return (
        counts.reindex(columns=sorted(row.id for row in corpus.collect()))
        .fillna(0)
        .to_numpy()
    )


def impurity(weights, labels):
    return 2 * (weights @ labels) * (weights @ (1 - labels)) / max(weights.sum(), 1)


def predict_with_tree(forest, tree, row):
    node = forest.nodes[tree, ROOT]
    while node.idx is not None:
        node = forest.nodes[
            node.child(UPPER if row[node.idx] > node.threshold else LOWER)
        ]
    return node.n_good / node.n_rows


@pytest.mark.parametrize("hashed", [False, True])
def test_each_node_has_correct_counts_and_best_candidate_split(
    train, vocabulary, hashed
):
    space = fit_idf(train, width=200) if hashed else vocabulary
    model = fit_forest(space.transform(train), space, TREES)
    rows = space.transform(train).orderBy("id").collect()
    x = np.array([row.features.toArray() for row in rows])
    labels = np.array([row.label for row in rows])

    def split_impurity(weights, idx, threshold):
        is_upper = x[:, idx] > threshold
        return impurity(weights * is_upper, labels) + impurity(
            weights * ~is_upper, labels
        )

    def check_subtree(node, weights):
        assert (node.n_rows, node.n_good) == (weights.sum(), weights @ labels)
        candidates = sample_features(node, x.shape[1]) if node.level < 4 else []
        impurities = [
            split_impurity(weights, idx, value)
            for idx in candidates
            for value in np.unique(x[:, idx])
        ]
        min_impurity = min([impurity(weights, labels), *impurities])
        if node.idx is None:
            assert min_impurity == pytest.approx(impurity(weights, labels))
            return 1
        assert node.idx in candidates
        assert split_impurity(weights, node.idx, node.threshold) == pytest.approx(
            min_impurity
        )
        is_upper = x[:, node.idx] > node.threshold
        return 1 + sum(
            check_subtree(model.nodes[node.child(side)], weights * (is_upper == side))
            for side in (LOWER, UPPER)
        )

    samples = bootstrap_weights(train, TREES)
    assert sum(
        check_subtree(model.nodes[tree, ROOT], samples[tree]) for tree in range(TREES)
    ) == len(model.nodes)


def test_bootstrap_samples_are_independent_poisson_draws(spark):
    samples = bootstrap_weights(spark.range(20_000), 4)
    np.testing.assert_allclose(samples.mean(axis=1), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(samples), np.eye(4), atol=0.05)


def test_scores_equal_mean_leaf_probability(held_out, vocabulary, forest):
    x, _ = brute_force.count_matrix(held_out, vocabulary.terms)
    expected = np.array(
        [
            np.mean([predict_with_tree(forest, tree, row) for tree in range(TREES)])
            for row in x
        ]
    )
    scored = forest.transform(vocabulary.transform(held_out)).orderBy("id").collect()
    np.testing.assert_allclose([row.score for row in scored], expected)
    assert [row.prediction for row in scored] == (expected > 0.5).tolist()


def test_forest_depends_on_seed_but_not_on_partitioning_or_batching(
    train, vocabulary, forest, monkeypatch
):
    vectors = vocabulary.transform(train.repartition(3))
    assert (
        fit_forest(vectors, vocabulary, TREES, depth=0, seed=1).nodes[0, ROOT][:4]
        != forest.nodes[0, ROOT][:4]
    )
    monkeypatch.setattr(growing, "MAX_CANDIDATES", 600)
    assert fit_forest(vectors, vocabulary, TREES) == forest


@pytest.mark.parametrize("fit_space", [build_vocabulary, partial(fit_idf, width=1)])
@pytest.mark.parametrize(("bad", "good"), [(18, 30), (40, 3_000), (1_000, 1_001)])
def test_splits_distinguish_high_term_counts(spark, fit_space, bad, good):
    # Include rows without the term so that its IDF is greater than 0.
    corpus = made_up.create_corpus(
        spark, [("1", "word " * bad), ("2", "word " * good), ("1", "")] * 10
    )
    space = fit_space(corpus)
    vectors = space.transform(corpus)
    assert (
        fit_forest(vectors, space, trees=3, depth=1)
        .transform(vectors)
        .where("score != label")
        .isEmpty()
    )


def test_binning_is_exact_for_low_cardinality_and_uses_quantiles_otherwise(spark):
    counts_by_term = {
        "even": range(1, 91),
        "rare": [2, 2, 7, 100],
        "skewed": [1] * 50 + [2, 3, 4, 5],
    }
    corpus = made_up.create_corpus(
        spark,
        [
            ("1", f"{word} " * n)
            for word, counts in counts_by_term.items()
            for n in counts
        ],
    )
    vectors = build_vocabulary(corpus, min_doc_freq=1).alphabetical().transform(corpus)
    assert compute_bin_edges(vectors, 4, bins=4).to_pylist() == [
        [0.5, 30.5, 60.5],
        [1, 4.5, 53.5],
        [0.5, 1.5, 2.5],
        None,
    ]


def test_inseparable_rows_produce_nonempty_single_leaf_trees(spark):
    corpus = made_up.create_corpus(spark, [("1", "lid"), ("2", "lid")])
    vocabulary = build_vocabulary(corpus, min_doc_freq=1)
    model = fit_forest(vocabulary.transform(corpus), vocabulary, trees=40)
    assert [(node.node, node.n_rows > 0) for node in model.nodes.values()] == [
        (ROOT, True)
    ] * 40
    assert model.transform(vocabulary.transform(corpus)).first().score == pytest.approx(
        0.5, abs=0.25
    )
    assert model.importance(spark).isEmpty()


def test_does_not_split_when_all_sampled_buckets_have_zero_idf(spark):
    corpus = made_up.create_corpus(spark, made_up.TINY_TRAIN)
    idf = fit_idf(corpus)
    assert idf.n_active == 0
    assert list(fit_forest(idf.transform(corpus), idf, trees=3).nodes) == [
        (tree, ROOT) for tree in range(3)
    ]


@pytest.mark.parametrize("setting", [{"trees": 0}, {"depth": 31}, {"bins": 1}])
def test_rejects_invalid_hyperparameters(train, vocabulary, setting):
    with pytest.raises(ValueError, match="A forest needs"):
        fit_forest(vocabulary.transform(train), vocabulary, **setting)


def test_node_table_describes_consistent_trees(spark, made_up_dir, vocabulary):
    nodes = {
        (row.tree, row.node): row
        for row in models.fit_forest(spark, made_up_dir).collect()
    }
    assert {tree for tree, node in nodes if node == ROOT} == set(range(100))
    for (tree, node_id), row in nodes.items():
        children = [
            nodes[tree, child]
            for child in (2 * node_id, 2 * node_id + 1)
            if (tree, child) in nodes
        ]
        assert node_id <= 31 and row.n_rows > 0
        assert (row.term is None) == (row.threshold is None) == (not children)
        if children:
            assert row.term in vocabulary.terms
            assert sum(child.n_rows for child in children) == row.n_rows
            n_positive = sum(child.n_rows * child.good_share for child in children)
            assert n_positive == pytest.approx(row.n_rows * row.good_share)


def test_synthetic_sentiment_terms_have_highest_importance(spark, made_up_dir):
    ranked = models.forest_term_importance(spark, made_up_dir).orderBy("rank").collect()
    assert {row.term for row in ranked[:10]} <= {
        *made_up.GOOD_WORDS,
        *made_up.BAD_WORDS,
    }
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked == sorted(ranked, key=lambda row: -row.importance)


@pytest.mark.parametrize("seed", [7, 2**40])
def test_deep_forest_reads_vectors_once_and_trains_on_bootstrap_samples(spark, seed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    corpus = made_up.create_corpus(
        spark, [(str(1 + n % 2), "word " * n) for n in range(24)]
    )
    vocabulary = build_vocabulary(corpus)
    vectors = vocabulary.transform(corpus.mapInArrow(count_rows, corpus.schema))
    model = fit_forest(vectors, vocabulary, trees=3, depth=6, seed=seed)
    assert max(node.level for node in model.nodes.values()) == 6
    assert rows_read.value == 24
    samples_df = draw_bootstrap_samples(
        corpus.select("id", explode(lit([0, 1, 2])).alias("sample")), seed
    )
    sample_sizes = dict(samples_df.groupBy("sample").sum("copies").collect())
    assert {tree: model.nodes[tree, ROOT].n_rows for tree in range(3)} == sample_sizes
