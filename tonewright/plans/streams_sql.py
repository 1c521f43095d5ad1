"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from tonewright.plans.fragments_sql import (
    CORPORA_CTES,
    ModelConfig,
    term_counts_sql,
    naive_bayes_sql,
    naive_bayes_scores_sql,
    vocabulary,
)
from tonewright.plans.models_sql import LATEST_VERDICTS_SQL
from tonewright.plans.preparation_sql import VALIDATED_LINES_SQL

_DAY = "make_timestamp(epoch_us(posted_at))::DATE"

LINE_STATUS_SQL = f"""
    SELECT line_id, status, if(status = 'ok', label, NULL) AS label, if(status = 'ok', text, NULL) AS text
    FROM ({VALIDATED_LINES_SQL}) WHERE side = 'train'
"""

BUCKET_LIKELIHOODS_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT label, idx, unit AS idf, feature_sum, log_likelihood, log_prior
    FROM ({naive_bayes_sql("train", ModelConfig(hashed=True))})
"""

FEED_SCORES_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT review_id, product_id, score, (log_odds > 0)::DOUBLE AS prediction
    FROM ({naive_bayes_scores_sql("train", "feed")})
"""

PRODUCT_SENTIMENT_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT product_id, {_DAY} AS day, count(*) AS n_reviews, count(*) FILTER (log_odds > 0) AS n_good
    FROM ({naive_bayes_scores_sql("train", "feed")})
    WHERE product_id IS NOT NULL AND received_at <= posted_at + INTERVAL 48 HOURS
    GROUP BY product_id, day
"""

DAILY_ACCURACY_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT {_DAY} AS day, count(*) AS n_judged, count(*) FILTER (label = 1) AS n_good,
           count(*) FILTER ((log_odds > 0) = (label = 1)) AS n_correct, n_correct / n_judged AS accuracy
    FROM ({naive_bayes_scores_sql("train", "feed")}) JOIN ({LATEST_VERDICTS_SQL}) USING (review_id)
    WHERE posted_at IS NOT NULL GROUP BY day
"""

DAILY_UNKNOWN_TERMS_SQL = f"""
    WITH {CORPORA_CTES},
    missed AS (
        SELECT review_id, sum(n) AS n_missed
        FROM ({term_counts_sql("feed")}) ANTI JOIN ({vocabulary("train")}) USING (term) GROUP BY review_id)
    SELECT {_DAY} AS day, count(*) AS n_reviews, sum(len(terms))::BIGINT AS n_terms,
           coalesce(sum(n_missed), 0)::BIGINT AS n_unknown, n_unknown / nullif(n_terms, 0) AS unknown_share
    FROM feed LEFT JOIN missed USING (review_id) WHERE posted_at IS NOT NULL GROUP BY day
"""
