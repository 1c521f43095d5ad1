"""Check each job that has a SQL equivalent against DuckDB's result on the same tables."""

import pytest

from tests.support.results import assert_same_table, run_sql
from tonewright.plans import (
    comparisons,
    comparisons_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    models,
    models_sql,
    preparation,
    preparation_sql,
    settings,
    settings_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    preparation.split_fields: preparation_sql.SPLIT_FIELDS_SQL,
    preparation.strip_quotes: preparation_sql.LABEL_SPELLINGS_SQL,
    preparation.encode_label: preparation_sql.ENCODED_LABELS_SQL,
    preparation.normalize_text: preparation_sql.NORMALIZED_TEXTS_SQL,
    preparation.tokenize: preparation_sql.WORDS_SQL,
    preparation.remove_stopwords: preparation_sql.FILTERED_WORDS_SQL,
    preparation.prepare_corpus: preparation_sql.PREPARED_LINES_SQL,
    preparation.validate_lines: preparation_sql.LINE_COUNTS_BY_FILE_SQL,
    preparation.preview: preparation_sql.FIRST_PREPARED_LINES_SQL,
    preparation.keyed_split: preparation_sql.KEYED_SPLIT_SQL,
    features.build_vocabulary: features_sql.VOCABULARY_SQL,
    features.count_vectorize: features_sql.FEED_TERM_COUNTS_SQL,
    features.hashing_tf: features_sql.BUCKET_COUNTS_SQL,
    features.fit_idf: features_sql.IDF_SQL,
    features.apply_idf: features_sql.FEED_TFIDF_SQL,
    features.tf_features: features_sql.TERM_COUNT_VECTORS_SQL,
    features.tfidf_features: features_sql.TFIDF_VECTORS_SQL,
    features.hash_collisions: features_sql.BUCKET_COLLISIONS_SQL,
    features.vocabulary_coverage: features_sql.VOCABULARY_COVERAGE_SQL,
    models.fit_naive_bayes: models_sql.TERM_LIKELIHOODS_SQL,
    models.score: models_sql.HELD_OUT_SCORES_SQL,
    models.explain_predictions: models_sql.STRONGEST_TERMS_SQL,
    models.naive_bayes_update: models_sql.RETRAINED_RATIOS_SQL,
    comparisons.naive_bayes_joined_labels: comparisons_sql.TOXICITY_AREAS_SQL,
    settings.feature_width_sweep: settings_sql.AREAS_BY_WIDTH_SQL,
    settings.min_doc_freq_sweep: settings_sql.AREAS_BY_MIN_DOC_FREQ_SQL,
    settings.smoothing_sweep: settings_sql.AREAS_BY_SMOOTHING_SQL,
    settings.stopword_ablation: settings_sql.AREAS_BY_STOP_LIST_SQL,
    settings.parse_mode_ablation: settings_sql.AREAS_BY_PARSE_MODE_SQL,
    settings.title_ablation: settings_sql.AREAS_BY_FIELDS_SQL,
    evaluation.area_under_pr: evaluation_sql.PR_AREAS_SQL,
    evaluation.area_under_roc: evaluation_sql.ROC_AREAS_SQL,
    evaluation.threshold_curves: evaluation_sql.CURVE_POINTS_SQL,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS_SQL,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_BINS_SQL,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS_SQL,
    evaluation.run_disagreement: evaluation_sql.RUN_DISAGREEMENT_SQL,
    evaluation.quality_cost_frontier: evaluation_sql.QUALITY_COST_FRONTIER_SQL,
    evaluation.results_table: evaluation_sql.REPORT_BY_RUN_SQL,
    evaluation.write_results: evaluation_sql.REPORT_SQL,
    evaluation.results_upsert: evaluation_sql.NEWEST_RESULTS_SQL,
    evaluation.auc_by_product: evaluation_sql.PRODUCT_AREAS_SQL,
    evaluation.auc_by_length: evaluation_sql.LENGTH_AREAS_SQL,
    streams.stream_prepare_corpus: streams_sql.LINE_STATUS_SQL,
    streams.stream_vocabulary: features_sql.VOCABULARY_SQL,
    streams.stream_naive_bayes: streams_sql.BUCKET_LIKELIHOODS_SQL,
    streams.stream_product_sentiment: streams_sql.PRODUCT_SENTIMENT_SQL,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY_SQL,
    streams.stream_unknown_terms: streams_sql.DAILY_UNKNOWN_TERMS_SQL,
}

SQL_BY_TIMED_JOB = {
    comparisons.naive_bayes_tf: comparisons_sql.TERM_COUNT_AREAS_SQL,
    comparisons.naive_bayes_tfidf: comparisons_sql.TFIDF_AREAS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert len(expected) > 0
    assert_same_table(job(spark, data_dir), expected)


@pytest.mark.parametrize("job", SQL_BY_TIMED_JOB, ids=lambda job: job.__name__)
def test_timed_job_matches_reference_sql_excluding_runtimes(spark, data_dir, job):
    assert_same_table(
        job(spark, data_dir).drop("runtimes"), run_sql(SQL_BY_TIMED_JOB[job], data_dir)
    )
