"""Save and load classifiers with their feature space, and use them to score new texts."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tonewright.frames import frame_from_rows
from tonewright.operators.corpus import with_terms
from tonewright.operators.features.counts import FeatureCounts
from tonewright.operators.features.hashing import HashedIdf
from tonewright.operators.features.kinds import FEATURES, TERM_COUNTS, FeatureKind
from tonewright.operators.features.vocabulary import Vocabulary
from tonewright.operators.models.catalog import CLASSIFIERS, Classifier, Fit
from tonewright.operators.models.linear import LinearModel
from tonewright.operators.models.trees import NODE_SCHEMA, Forest, Node
from tonewright.runtime import underutilizes_cores, map_jobs
from tonewright.sources.journal import Journal

# ``features`` has one row, with ``terms`` set for a vocabulary or ``min_doc_freq`` set for hashed features.
_SCHEMAS = {
    "features": (
        "terms array<string>, min_doc_freq int, bad array<bigint>, good array<bigint>, "
        "doc_freq array<bigint>, n_bad bigint, n_good bigint"
    ),
    "linear": "model string, weights array<double>, intercept double, margin_is_log_odds boolean",
    "forests": f"model string, {NODE_SCHEMA}",
}


@dataclass(frozen=True)
class ModelSet:
    """Named classifiers that share one fitted feature space."""

    space: Vocabulary | HashedIdf
    classifiers: Mapping[str, Classifier]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        fit_fns: Mapping[str, Fit] = CLASSIFIERS,
        features: FeatureKind = FEATURES[TERM_COUNTS],
    ) -> "ModelSet":
        """Fit ``features`` on a corpus, then run each of ``fit_fns`` on the same materialized vectors."""
        spark = train_df.sparkSession
        with features.fit_vectors(train_df) as (feature_space, vectors):
            run_concurrently = underutilizes_cores(spark, feature_space.counts.n_values)
            models = map_jobs(
                spark,
                lambda fit_fn: fit_fn(vectors, feature_space),
                fit_fns.values(),
                run_concurrently,
            )
        return cls(feature_space, dict(zip(fit_fns, models)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelSet":
        """Load the latest fully written model set from ``path``."""
        journal = Journal(spark, path, **_SCHEMAS)
        if journal.is_empty():
            raise FileNotFoundError(f"No models are saved in {path}")
        tables = journal.read_all()
        classifiers = {
            row.model: LinearModel(
                np.array(row.weights), row.intercept, row.margin_is_log_odds
            )
            for row in tables["linear"].collect()
        }
        for model, *fields in tables["forests"].collect():
            node = Node(*fields)
            classifiers.setdefault(model, Forest({})).nodes[node.key] = node
        return cls(_space_from_row(tables["features"].first()), classifiers)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this model set to ``path`` as three Parquet tables, replacing any existing set."""
        rows = {"features": [_space_to_row(self.space)], "linear": [], "forests": []}
        for model, classifier in self.classifiers.items():
            if isinstance(classifier, Forest):
                rows["forests"] += [
                    (model, *node) for node in classifier.nodes.values()
                ]
            elif isinstance(classifier, LinearModel):
                rows["linear"].append(
                    (
                        model,
                        classifier.weights,
                        classifier.intercept,
                        classifier.margin_is_log_odds,
                    )
                )
            else:
                raise TypeError(
                    f"Only linear models and forests can be saved, and {model!r} is neither"
                )
        tables = {
            name: frame_from_rows(spark, schema, rows[name]).coalesce(1)
            for name, schema in _SCHEMAS.items()
        }
        Journal(spark, path, **_SCHEMAS).replace(**tables)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``score`` and ``prediction`` for each row and ``model``, vectorizing ``terms`` only once."""
        scored_df = self.space.transform(df).select(*keep_cols, "features")
        result_cols = [f"verdict_{i}" for i in range(len(self.classifiers))]
        for col_name, (model, classifier) in zip(result_cols, self.classifiers.items()):
            result = struct(lit(model).alias("model"), "score", "prediction")
            scored_df = classifier.transform(scored_df).select(
                *scored_df.columns, result.alias(col_name)
            )
        return scored_df.select(*keep_cols, inline(array(*result_cols)))

    def score_feed(self, feed: DataFrame) -> DataFrame:
        """Apply :meth:`score` to each review that has text, deduplicating repeated deliveries.

        Reviews are scored before deduplication, so only ids and results are shuffled.
        """
        return self.score(with_terms(feed), ["review_id"]).dropDuplicates(
            ["review_id", "model"]
        )


def _space_to_row(space: Vocabulary | HashedIdf) -> tuple:
    settings = (
        (space.terms, None)
        if isinstance(space, Vocabulary)
        else (None, space.min_doc_freq)
    )
    return *settings, *astuple(space.counts)


def _space_from_row(row: Row) -> Vocabulary | HashedIdf:
    counts = FeatureCounts(
        np.array(row.bad),
        np.array(row.good),
        np.array(row.doc_freq),
        row.n_bad,
        row.n_good,
    )
    return (
        HashedIdf(counts, row.min_doc_freq)
        if row.terms is None
        else Vocabulary(row.terms, counts)
    )
