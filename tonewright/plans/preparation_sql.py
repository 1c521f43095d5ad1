"""DuckDB reference queries for the preparation jobs."""

from tonewright.plans.fragments_sql import (
    encode_label_sql,
    normalize_text_sql,
    slot,
    terms,
    tokenize_sql,
)

VALIDATED_LINES_SQL = f"""
    SELECT side, line_id, file_name, len(fields) AS n_fields,
           {encode_label_sql("fields[1]")} AS label, {normalize_text_sql("fields[3]")} AS text,
           CASE WHEN n_fields < 3 THEN 'short' WHEN label IN (0, 1) THEN 'ok' ELSE 'bad_label' END AS status
    FROM (
        SELECT 'train' AS side, *, string_split(line, ',') AS fields FROM train_lines
        UNION ALL
        SELECT 'test', *, string_split(line, ',') FROM test_lines)
"""

SPLIT_FIELDS_SQL = """
    SELECT line_id, len(fields)::INT AS n_fields, replace(fields[1], '"', '') AS label, fields[3] AS text
    FROM (SELECT line_id, string_split(line, ',') AS fields FROM train_lines)
"""

LABEL_SPELLINGS_SQL = """
    SELECT replace(label, '"', '') AS bare_label, count(*) AS n_rows,
           count(*) FILTER (contains(label, '"')) AS n_quoted
    FROM train_reviews GROUP BY bare_label
"""

ENCODED_LABELS_SQL = f"""
    SELECT *, coalesce(label IN (0, 1), false) AS valid
    FROM (
        SELECT review_id, replace(label, '"', '') AS bare_label, {encode_label_sql("label")} AS label
        FROM train_reviews)
"""

NORMALIZED_TEXTS_SQL = (
    f"SELECT review_id, label, {normalize_text_sql('text')} AS text FROM train_reviews"
)

WORDS_SQL = f"""
    SELECT review_id, coalesce(array_to_string(found, ' '), '') AS words, len(found)::INT AS n_words
    FROM (SELECT review_id, {tokenize_sql("text")} AS found FROM train_reviews WHERE text IS NOT NULL)
"""

FILTERED_WORDS_SQL = f"""
    SELECT review_id, coalesce(array_to_string(kept, ' '), '') AS filtered,
           len(kept)::INT AS n_kept, (len(found) - len(kept))::INT AS n_removed
    FROM (
        SELECT review_id, {tokenize_sql("text")} AS found, {terms("text")} AS kept
        FROM train_reviews WHERE text IS NOT NULL)
"""

PREPARED_LINES_SQL = f"SELECT side, line_id, label, text FROM ({VALIDATED_LINES_SQL}) WHERE status = 'ok'"

FIRST_PREPARED_LINES_SQL = f"""
    SELECT * FROM ({PREPARED_LINES_SQL}) QUALIFY row_number() OVER (PARTITION BY side ORDER BY line_id) <= 20
"""

LINE_COUNTS_BY_FILE_SQL = f"""
    SELECT side, file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'short') AS n_short,
           count(*) FILTER (status = 'bad_label') AS n_bad_label,
           count(*) FILTER (status = 'ok') AS n_usable,
           count(*) FILTER (status = 'ok' AND label = 1) AS n_good,
           count(*) FILTER (status = 'ok' AND n_fields > 3) AS n_cut
    FROM ({VALIDATED_LINES_SQL}) GROUP BY side, file_name
"""

KEYED_SPLIT_SQL = f"""
    SELECT review_id, {slot("review_id")} AS slot, if(slot < 7000, 'train', 'validation') AS side
    FROM train_reviews
"""
