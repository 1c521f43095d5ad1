"""DuckDB reference queries for the naive Bayes experiments, excluding run times."""

from tonewright.plans.fragments_sql import (
    CORPORA_CTES,
    ModelConfig,
    experiment_sql,
    keyed_split_sql,
    terms,
)


def _report_sql(metrics_sql: str) -> str:
    return f"""
        SELECT 'Naive Bayes' AS model, feature, unnest(['pr', 'auc']) AS metric, unnest([pr, auc]) AS "values"
        FROM ({metrics_sql})"""


TERM_COUNT_AREAS_SQL = f"WITH {CORPORA_CTES} {_report_sql(experiment_sql())}"

TFIDF_AREAS_SQL = (
    f"WITH {CORPORA_CTES} {_report_sql(experiment_sql(ModelConfig(hashed=True)))}"
)

TOXICITY_AREAS_SQL = f"""
    WITH labelled AS (
        SELECT doc_id AS review_id, toxic::DOUBLE AS label, {terms("text")} AS terms
        FROM documents JOIN labels USING (doc_id) WHERE text IS NOT NULL AND toxic IN (0, 1)),
    {keyed_split_sql("labelled")}
    {_report_sql(experiment_sql(score="round(log_odds, 6)"))}
"""
