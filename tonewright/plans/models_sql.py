"""DuckDB reference queries for the naive Bayes jobs."""

from tonewright.plans.fragments_sql import (
    CORPORA_CTES,
    term_counts_sql,
    encode_label_sql,
    naive_bayes_sql,
    naive_bayes_scores_sql,
)

LATEST_VERDICTS_SQL = f"""
    SELECT review_id, last(class ORDER BY labelled_at, verdict_id) AS label
    FROM (SELECT *, {encode_label_sql("label")} AS class FROM label_feed)
    WHERE class IN (0, 1) GROUP BY review_id
"""

TERM_LIKELIHOODS_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT term, label, feature_sum::BIGINT AS term_count, log_likelihood, log_prior
    FROM ({naive_bayes_sql("train")})
"""

HELD_OUT_SCORES_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT review_id, label, log_odds, score, (log_odds > 0)::DOUBLE AS prediction
    FROM ({naive_bayes_scores_sql("train", "test")})
"""

STRONGEST_TERMS_SQL = f"""
    WITH {CORPORA_CTES},
    ratios AS (
        SELECT term, sum((2 * label - 1) * log_likelihood) AS ratio
        FROM ({naive_bayes_sql("train")}) GROUP BY term)
    SELECT review_id,
           (row_number() OVER (PARTITION BY review_id ORDER BY round(abs(n * ratio), 9) DESC, term))::INT AS place,
           term, n * ratio AS contribution
    FROM ({term_counts_sql("test")}) JOIN ratios USING (term) QUALIFY place <= 3
"""

RETRAINED_RATIOS_SQL = f"""
    WITH {CORPORA_CTES},
    everything AS (
        SELECT 'old' AS origin, review_id, label, terms FROM train
        UNION ALL
        SELECT 'new', review_id, label, terms FROM feed JOIN ({LATEST_VERDICTS_SQL}) USING (review_id))
    SELECT term,
           (sum(feature_sum) FILTER (label = 0))::BIGINT AS bad_count,
           (sum(feature_sum) FILTER (label = 1))::BIGINT AS good_count,
           sum((2 * label - 1) * log_likelihood) AS log_ratio
    FROM ({naive_bayes_sql("everything")}) GROUP BY term
"""
