"""DuckDB reference queries for the feature jobs."""

from tonewright.plans.fragments_sql import (
    CORPORA_CTES,
    term_counts_sql,
    hash_buckets_sql,
    hashed_term_counts_sql,
    idf,
    terms,
    vocabulary,
)

_ALL_REVIEWS_CTE = "reviews AS (SELECT 'train' AS side, * FROM train UNION ALL SELECT 'test', * FROM test)"

VOCABULARY_SQL = f"WITH {CORPORA_CTES} {vocabulary('train')}"

FEED_TERM_COUNTS_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT review_id, idx, term, n::DOUBLE AS value
    FROM ({term_counts_sql("feed")}) JOIN ({vocabulary("train")}) USING (term)
"""

BUCKET_COUNTS_SQL = f"""
    WITH texts AS (SELECT review_id, {terms("text")} AS terms FROM train_reviews WHERE text IS NOT NULL)
    SELECT review_id, idx, n::DOUBLE AS value FROM ({hashed_term_counts_sql("texts")})
"""

IDF_SQL = f"WITH {CORPORA_CTES} {idf('train')}"

FEED_TFIDF_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT review_id, idx, n AS term_count, n * idf AS value
    FROM ({hashed_term_counts_sql("feed")}) JOIN ({idf("train")}) USING (idx)
"""

TERM_COUNT_VECTORS_SQL = f"""
    WITH {CORPORA_CTES}, {_ALL_REVIEWS_CTE},
    entries AS (
        SELECT side, review_id, idx, n::DOUBLE AS value
        FROM ({term_counts_sql("reviews")}) JOIN ({vocabulary("train")}) USING (term))
    SELECT side, review_id, label, coalesce(idx, -1) AS idx, coalesce(value, 0) AS value
    FROM reviews LEFT JOIN entries USING (side, review_id)
"""

TFIDF_VECTORS_SQL = f"""
    WITH {CORPORA_CTES}, {_ALL_REVIEWS_CTE},
    entries AS (
        SELECT side, review_id, idx, n * idf AS value
        FROM ({hashed_term_counts_sql("reviews")}) JOIN ({idf("train")}) USING (idx) WHERE idf <> 0)
    SELECT side, review_id, label, coalesce(idx, -1) AS idx, coalesce(value, 0) AS value
    FROM reviews LEFT JOIN entries USING (side, review_id)
"""

BUCKET_COLLISIONS_SQL = f"""
    WITH {CORPORA_CTES}
    SELECT idx, count(*) AS n_terms, sum(total)::BIGINT AS occurrences,
           first(term ORDER BY total DESC, term) AS top_term, max(total) / sum(total) AS top_share
    FROM (SELECT term, sum(n) AS total FROM ({term_counts_sql("train")}) GROUP BY term)
    JOIN ({hash_buckets_sql("train")}) USING (term) GROUP BY idx
"""

VOCABULARY_COVERAGE_SQL = f"""
    WITH {CORPORA_CTES}, {_ALL_REVIEWS_CTE},
    ranked AS ({vocabulary("train")}),
    per_review AS (
        SELECT max_size, side, n_terms, coalesce(sum(n) FILTER (idx < max_size), 0) AS n_known
        FROM (
            SELECT unnest([100, 1000, 5000, 20000]) AS max_size, side, review_id, len(terms) AS n_terms
            FROM reviews)
        LEFT JOIN (SELECT * FROM ({term_counts_sql("reviews")}) JOIN ranked USING (term)) USING (side, review_id)
        GROUP BY max_size, side, review_id, n_terms)
    SELECT max_size, side, least(max_size, (SELECT count(*) FROM ranked))::INT AS vocab_size,
           sum(n_terms)::BIGINT AS occurrences, sum(n_known)::BIGINT AS known,
           known / nullif(occurrences, 0) AS coverage, count(*) FILTER (n_known = 0) AS empty_docs
    FROM per_review GROUP BY max_size, side
"""
