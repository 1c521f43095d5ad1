"""DuckDB reference queries for the evaluation jobs."""

from tonewright.plans.fragments_sql import (
    CORPORA_CTES,
    areas_sql,
    curve_sql,
    naive_bayes_scores_sql,
)

_SCORES = "SELECT * FROM run_scores WHERE label IN (0, 1) AND isfinite(score)"

_PREDICTIONS = f"""
    SELECT *, score > if(model = 'LinearSVM', 0, 0.5) AS predicted_good
    FROM ({_SCORES}) JOIN model_runs USING (run_id)
"""

_FINISHED_RUNS = f"""
    SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM model_runs LEFT JOIN ({areas_sql(_SCORES, "run_id")}) USING (run_id)
    WHERE finished_at IS NOT NULL
"""

_REPORT_ROWS = f"""
    SELECT *, unnest(['pr', 'auc']) AS metric, unnest([pr, auc]) AS "values",
           trunc(seconds / 60)::BIGINT AS runtimes
    FROM ({_FINISHED_RUNS})
"""

PR_AREAS_SQL = f"SELECT * EXCLUDE (auc) FROM ({areas_sql(_SCORES, 'run_id')})"

ROC_AREAS_SQL = f"SELECT * EXCLUDE (pr) FROM ({areas_sql(_SCORES, 'run_id')})"

CURVE_POINTS_SQL = f"""
    SELECT run_id, score AS threshold, tp, fp, tp / (tp + fp) AS "precision",
           if(n_good = 0, 0, tp / n_good) AS recall, if(n_bad = 0, 0, fp / n_bad) AS fpr
    FROM ({curve_sql(_SCORES, "run_id")})
"""

BEST_THRESHOLDS_SQL = f"""
    SELECT run_id, score AS threshold, tp, fp, n_good - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
    FROM ({curve_sql(_SCORES, "run_id")})
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, score DESC) = 1
"""

CALIBRATION_BINS_SQL = f"""
    SELECT run_id, model, feature, least(floor(score * 10), 9)::INT AS bin, count(*) AS n_rows,
           avg(score) AS mean_score, avg(label) AS good_share, avg(score - label) AS gap,
           avg(pow(score - label, 2)) AS brier
    FROM ({_PREDICTIONS}) WHERE model <> 'LinearSVM' AND score BETWEEN 0 AND 1 GROUP BY ALL
"""

CONFUSION_METRICS_SQL = f"""
    SELECT run_id, model, feature,
           count(*) FILTER (predicted_good AND label = 1) AS tp,
           count(*) FILTER (predicted_good AND label = 0) AS fp,
           count(*) FILTER (NOT predicted_good AND label = 1) AS fn,
           count(*) FILTER (NOT predicted_good AND label = 0) AS tn,
           (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
           tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM ({_PREDICTIONS}) GROUP BY run_id, model, feature
"""

RUN_DISAGREEMENT_SQL = f"""
    WITH judged AS (
        SELECT DISTINCT comparison_id, run_id, example_id, predicted_good = (label = 1) AS correct
        FROM ({_PREDICTIONS}))
    SELECT comparison_id, a.run_id AS run_a, b.run_id AS run_b,
           count(*) FILTER (a.correct AND b.correct) AS both_right,
           count(*) FILTER (a.correct AND NOT b.correct) AS only_a,
           count(*) FILTER (NOT a.correct AND b.correct) AS only_b,
           count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
           pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS chi_square
    FROM judged AS a JOIN judged AS b USING (comparison_id, example_id)
    WHERE a.run_id < b.run_id GROUP BY comparison_id, run_a, run_b
"""

QUALITY_COST_FRONTIER_SQL = f"""
    WITH runs AS (SELECT *, round(auc, 9) AS quality FROM ({_FINISHED_RUNS}) WHERE auc IS NOT NULL)
    SELECT comparison_id, run_id, model, feature, auc, seconds,
           (rank() OVER (PARTITION BY comparison_id ORDER BY quality DESC))::INT AS quality_rank,
           NOT EXISTS (
               SELECT 1 FROM runs AS other
               WHERE other.comparison_id = runs.comparison_id
                 AND other.quality >= runs.quality AND other.seconds <= runs.seconds
                 AND (other.quality > runs.quality OR other.seconds < runs.seconds)) AS on_frontier
    FROM runs
"""

REPORT_BY_RUN_SQL = f"""
    SELECT comparison_id, run_id, model, feature, metric, "values", runtimes FROM ({_REPORT_ROWS})
"""

NEWEST_RESULTS_SQL = f"""
    SELECT model, feature, metric, run_id, "values", runtimes FROM ({_REPORT_ROWS}) WHERE n_rows > 0
    QUALIFY row_number() OVER (PARTITION BY model, feature, metric ORDER BY finished_at DESC, run_id DESC) = 1
"""

REPORT_SQL = f"SELECT * EXCLUDE (run_id) FROM ({NEWEST_RESULTS_SQL})"

PRODUCT_AREAS_SQL = f"""
    WITH {CORPORA_CTES},
    scored AS (
        SELECT side, product_id, label, round(log_odds, 6) AS score
        FROM (
            SELECT 'train' AS side, * FROM ({naive_bayes_scores_sql("train", "train")})
            UNION ALL
            SELECT 'test', * FROM ({naive_bayes_scores_sql("train", "test")}))
        WHERE product_id IS NOT NULL)
    SELECT side, product_id, n_rows, n_good, if(n_good IN (0, n_rows), NULL, auc) AS auc
    FROM ({areas_sql("FROM scored", "side, product_id")})
"""

LENGTH_AREAS_SQL = f"""
    WITH {CORPORA_CTES},
    measured AS (SELECT *, if(terms = [], 0, pow(2, floor(log2(len(terms)))))::INT AS min_terms FROM test),
    scored AS (SELECT min_terms, label, round(log_odds, 6) AS score FROM ({naive_bayes_scores_sql("train", "measured")}))
    SELECT min_terms, n_rows, n_good, if(n_good IN (0, n_rows), NULL, auc) AS auc
    FROM ({areas_sql("FROM scored", "min_terms")})
"""
