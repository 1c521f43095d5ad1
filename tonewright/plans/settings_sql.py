"""DuckDB SQL for the naive Bayes sweeps and ablations. Each variant is fitted from scratch."""

from collections.abc import Iterable

from tonewright.operators.experiments.ablations import STOP_LISTS
from tonewright.plans.fragments_sql import (
    CORPORA_CTES,
    ModelConfig,
    corpus_sql,
    experiment_sql,
    keyed_split_sql,
    csv_field_sql,
)

_VALIDATION_SPLIT_CTES = (
    f"reviews AS ({corpus_sql('train_reviews')}), {keyed_split_sql('reviews')}"
)


def _union_all_sql(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def _parsed_corpus_sql(table: str, mode: str) -> str:
    label, text = (
        (
            csv_field_sql("line", position)
            if mode == "csv"
            else f"string_split(line, ',')[{position + 1}]"
        )
        for position in (0, 2)
    )
    return corpus_sql(
        f"(SELECT line_id AS review_id, 0 AS product_id, {label} AS label, {text} AS text FROM {table})"
    )


def _corpus_from_fields_sql(table: str, fields: str) -> str:
    return corpus_sql(
        f"(SELECT * REPLACE (concat_ws(' ', {fields}) AS text) FROM {table} WHERE {table}.text IS NOT NULL)"
    )


AREAS_BY_WIDTH_SQL = f"WITH {CORPORA_CTES}" + _union_all_sql(
    f"SELECT feature, {width} AS width, n_features, pr, auc FROM ({experiment_sql(ModelConfig(hashed, width))})"
    for hashed in (False, True)
    for width in (200, 2_000, 20_000, 200_000)
)

AREAS_BY_MIN_DOC_FREQ_SQL = f"WITH {_VALIDATION_SPLIT_CTES}" + _union_all_sql(
    f"""
    SELECT feature, {min_doc_freq} AS min_doc_freq, n_features, pr, auc
    FROM ({experiment_sql(ModelConfig(hashed, min_doc_freq=min_doc_freq))})"""
    for hashed in (False, True)
    for min_doc_freq in (1, 5, 25, 125)
)

AREAS_BY_SMOOTHING_SQL = f"WITH {_VALIDATION_SPLIT_CTES}" + _union_all_sql(
    f"SELECT feature, {alpha}::DOUBLE AS smoothing, pr, auc FROM ({experiment_sql(ModelConfig(hashed, smoothing=alpha))})"
    for hashed in (False, True)
    for alpha in (0.1, 1.0, 10.0, 100.0)
)

AREAS_BY_STOP_LIST_SQL = _union_all_sql(
    f"""
    WITH train AS ({corpus_sql("train_reviews", stop_words)}), test AS ({corpus_sql("test_reviews", stop_words)})
    SELECT '{name}' AS stop_list, n_features AS vocab_size, pr, auc FROM ({experiment_sql()})"""
    for name, stop_words in STOP_LISTS.items()
)

AREAS_BY_PARSE_MODE_SQL = _union_all_sql(
    f"""
    WITH train AS ({_parsed_corpus_sql("train_lines", mode)}), test AS ({_parsed_corpus_sql("test_lines", mode)})
    SELECT '{mode}' AS mode, n_train, n_test, n_features AS vocab_size, pr, auc FROM ({experiment_sql()})"""
    for mode in ("split", "csv")
)

AREAS_BY_FIELDS_SQL = _union_all_sql(
    f"""
    WITH train AS ({_corpus_from_fields_sql("train_reviews", fields)}), test AS ({_corpus_from_fields_sql("test_reviews", fields)})
    SELECT '{name}' AS fields, n_train, n_test, n_features AS vocab_size, pr, auc FROM ({experiment_sql()})"""
    for name, fields in {
        "text": "text",
        "title": "title",
        "title_and_text": "title, text",
    }.items()
)
