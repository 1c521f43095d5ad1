"""DuckDB SQL fragments shared by the jobs' reference queries.

These implementations favor readability and are not designed to scale.
"""

from collections.abc import Collection
from typing import NamedTuple

from tonewright.functions.text import STOP_WORDS

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'


class ModelConfig(NamedTuple):
    """Naive Bayes hyperparameters. Features are TF-IDF if ``hashed`` is set, otherwise term counts."""

    hashed: bool = False
    width: int = 20_000
    min_doc_freq: int = 5
    smoothing: float = 1.0


_DEFAULT_MODEL_CONFIG = ModelConfig()


def encode_label_sql(raw_label: str) -> str:
    """Return SQL that parses a raw label as a number and subtracts 1, yielding null if parsing fails."""
    number = f"""regexp_extract(replace({raw_label}, '"', ''), '^[[:space:]]*({_NUMBER_PATTERN})[[:space:]]*$', 1)"""
    return f"(try_cast({number} AS DOUBLE) - 1)"


def normalize_text_sql(text: str) -> str:
    """Return SQL that lowercases text and replaces characters outside a-z with spaces.

    DuckDB drops the dot when lowercasing U+0130, so it is preserved explicitly.
    """
    return f"regexp_replace(lower(replace({text}, chr(304), 'i' || chr(775))), '[^a-z]', ' ', 'g')"


def tokenize_sql(text: str) -> str:
    """Return SQL that normalizes text and splits it into a list of tokens."""
    return f"regexp_extract_all({normalize_text_sql(text)}, '[a-z]+')"


def terms(text: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    """Return SQL that tokenizes text and removes stop words."""
    stop_word_literals = ", ".join(f"'{word}'" for word in ["", *sorted(stop_words)])
    return f"list_filter({tokenize_sql(text)}, lambda word: word NOT IN ({stop_word_literals}))"


def csv_field_sql(line: str, field_index: int) -> str:
    """Return SQL that extracts and unquotes a CSV field; null if it is missing or the line's quoting is malformed."""
    pattern = (
        "^"
        + f"{_CSV_FIELD_PATTERN}," * field_index
        + f"({_CSV_FIELD_PATTERN})(?:,{_CSV_FIELD_PATTERN})*$"
    )
    field = f"regexp_extract({line}, '{pattern}', 1)"
    return f"""
        CASE WHEN NOT regexp_matches({line}, '{pattern}') THEN NULL
             WHEN starts_with({field}, '"') THEN replace({field}[2:-2], '""', '"')
             ELSE {field} END"""


def slot(key: str) -> str:
    """Return SQL that hashes a key into one of 10,000 buckets for the key-based split."""
    return f"(('0x' || md5('2018:' || {key})[:8])::BIGINT % 10000)::INT"


def keyed_split_sql(table: str) -> str:
    """Return ``train`` and ``test`` CTEs that split ``table`` 70/30 by the hash of ``review_id``."""
    return f"""
        train AS (SELECT * FROM {table} WHERE {slot("review_id")} < 7000),
        test AS (SELECT * FROM {table} WHERE {slot("review_id")} >= 7000)"""


def corpus_sql(table: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    """Return SQL that selects ``review_id``, ``product_id``, ``label`` and ``terms`` for valid reviews."""
    label = encode_label_sql("label")
    return f"""
        SELECT review_id, product_id, {label} AS label, {terms("text", stop_words)} AS terms
        FROM {table} WHERE text IS NOT NULL AND {label} IN (0, 1)"""


def feed_sql() -> str:
    """Return SQL that deduplicates the review feed, drops rows with null text and adds ``terms``."""
    return f"SELECT *, {terms('text')} AS terms FROM (SELECT DISTINCT * FROM review_feed) WHERE text IS NOT NULL"


def term_counts_sql(table: str) -> str:
    """Return SQL that yields one row per input row and distinct ``term``, with its count ``n``."""
    return f"""
        SELECT *, count(*) AS n
        FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM {table}) GROUP BY ALL"""


def vocabulary(train: str, config: ModelConfig = _DEFAULT_MODEL_CONFIG) -> str:
    """Return SQL that builds the vocabulary, with columns ``idx``, ``term``, ``term_count`` and ``doc_freq``."""
    return f"""
        SELECT (row_number() OVER (ORDER BY sum(n) DESC, term) - 1)::INT AS idx,
               term, sum(n)::BIGINT AS term_count, count(*) AS doc_freq
        FROM ({term_counts_sql(train)}) GROUP BY term HAVING count(*) >= {config.min_doc_freq} QUALIFY idx < {config.width}"""


def hash_buckets_sql(table: str, width: int = 20_000) -> str:
    """Return SQL that maps each ``term`` to its hash bucket ``idx``.

    Uses signed MurmurHash3 x86-32 with seed 42, modulo ``width``.
    """

    def mul32(value: str, factor: int) -> str:
        return f"(({value})::UBIGINT * {factor}::UBIGINT & 4294967295)"

    def rotl32(value: str, bits: int) -> str:
        return f"(({value} << {bits} & 4294967295) | ({value} >> {32 - bits}))"

    block = " + ".join(
        f"ascii(substr(term, start + {byte}, 1))::UBIGINT * {256**byte}"
        for byte in range(4)
    )
    mixed_block = mul32(rotl32(mul32(block, 0xCC9E2D51), 15), 0x1B873593)
    next_state = f"(({mul32(rotl32('xor(state, block)', 13), 5)} + {0xE6546B64}) & 4294967295)::UBIGINT"
    return f"""
        WITH split AS (
            SELECT term, list_transform(range(1, length(term) + 2, 4), lambda start: {mixed_block}::UBIGINT) AS blocks
            FROM (SELECT DISTINCT unnest(terms) AS term FROM {table})),
        body AS (SELECT *, list_reduce([42::UBIGINT] || blocks[:-2], lambda state, block: {next_state}) AS h FROM split),
        tail AS (SELECT term, xor(xor(h, blocks[-1]), length(term)::UBIGINT) AS h FROM body),
        mixed_once AS (SELECT term, {mul32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM tail),
        mixed_twice AS (SELECT term, {mul32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed_once),
        unsigned AS (SELECT term, xor(h, h >> 16)::BIGINT AS h FROM mixed_twice)
        SELECT term, (((h - (h >> 31 << 32)) % {width} + {width}) % {width})::INT AS idx FROM unsigned"""


def hashed_term_counts_sql(table: str, width: int = 20_000) -> str:
    """Return SQL like :func:`term_counts_sql`, but aggregated by hash bucket ``idx`` instead of term."""
    return f"""
        SELECT * EXCLUDE (term, n), sum(n)::BIGINT AS n
        FROM ({term_counts_sql(table)}) JOIN ({hash_buckets_sql(table, width)}) USING (term) GROUP BY ALL"""


def idf(train: str, config: ModelConfig = _DEFAULT_MODEL_CONFIG) -> str:
    """Return SQL that computes ``doc_freq``, ``n_docs`` and ``idf`` for every hash bucket ``idx``."""
    return f"""
        SELECT idx::INT AS idx, count(n) AS doc_freq, any_value(n_docs) AS n_docs,
               if(count(n) >= {config.min_doc_freq}, ln((any_value(n_docs) + 1) / (count(n) + 1)), 0) AS idf
        FROM (SELECT range AS idx, (SELECT count(*) FROM {train}) AS n_docs FROM range({config.width}))
        LEFT JOIN ({hashed_term_counts_sql(train, config.width)}) USING (idx) GROUP BY ALL"""


def naive_bayes_sql(train: str, config: ModelConfig = _DEFAULT_MODEL_CONFIG) -> str:
    """Return SQL that fits naive Bayes, with one row per ``label`` and feature (``term``, or ``idx`` if hashed).

    ``unit`` is the weight of a single occurrence: the IDF if hashed, otherwise 1.
    """
    if config.hashed:
        key = "idx"
        counts = hashed_term_counts_sql(train, config.width)
        features = f"idf AS unit FROM ({idf(train, config)})"
    else:
        key = "term"
        counts = term_counts_sql(train)
        features = f"1 AS unit FROM ({vocabulary(train, config)})"
    smoothed_sum, class_count = (
        f"({expr} + {config.smoothing}::DOUBLE)" for expr in ("feature_sum", "count(*)")
    )
    return f"""
        SELECT *, ln({smoothed_sum} / sum({smoothed_sum}) OVER (PARTITION BY label)) AS log_likelihood
        FROM (
            SELECT label, {key}, unit, unit * coalesce(sum(n), 0) AS feature_sum
            FROM (SELECT unnest([0, 1]::DOUBLE[]) AS label, {key}, {features})
            LEFT JOIN ({counts}) USING (label, {key}) GROUP BY label, {key}, unit)
        JOIN (
            SELECT label, ln({class_count} / sum({class_count}) OVER ()) AS log_prior
            FROM {train} GROUP BY label) USING (label)"""


def naive_bayes_scores_sql(
    train: str, table: str, config: ModelConfig = _DEFAULT_MODEL_CONFIG
) -> str:
    """Return SQL that scores ``table``, adding ``log_odds`` and the positive-class probability ``score``."""
    key, counts = (
        ("idx", hashed_term_counts_sql(table, config.width))
        if config.hashed
        else ("term", term_counts_sql(table))
    )
    return f"""
        WITH ratios AS (
            SELECT {key}, sum((2 * label - 1) * log_likelihood) * any_value(unit) AS ratio,
                   sum((2 * label - 1) * log_prior) AS prior
            FROM ({naive_bayes_sql(train, config)}) GROUP BY {key}),
        evidence AS (
            SELECT review_id, sum(n * ratio ORDER BY {key}) AS total
            FROM ({counts}) JOIN ratios USING ({key}) GROUP BY review_id)
        SELECT * EXCLUDE (terms, total), 1 / (1 + exp(-log_odds)) AS score
        FROM (
            SELECT *, round(coalesce(total, 0) + (SELECT any_value(prior) FROM ratios), 12) AS log_odds
            FROM {table} LEFT JOIN evidence USING (review_id))"""


def curve_sql(scores: str, group_by: str) -> str:
    """Return SQL that computes ``tp``, ``fp``, ``n_good`` and ``n_bad`` per group and distinct ``score``."""
    return f"""
        SELECT {group_by}, score,
               (sum(count_if(label = 1)) OVER falling)::BIGINT AS tp,
               (sum(count_if(label = 0)) OVER falling)::BIGINT AS fp,
               (sum(count_if(label = 1)) OVER whole)::BIGINT AS n_good,
               (sum(count_if(label = 0)) OVER whole)::BIGINT AS n_bad
        FROM ({scores}) GROUP BY {group_by}, score
        WINDOW whole AS (PARTITION BY {group_by}), falling AS (PARTITION BY {group_by} ORDER BY score DESC)"""


def areas_sql(scores: str, group_by: str) -> str:
    """Return SQL that computes ``n_rows``, ``n_good``, ``pr`` and ``auc`` per group, using the trapezoidal rule."""
    return f"""
        SELECT {group_by}, n_good + n_bad AS n_rows, n_good,
               if(n_good = 0, 0, sum((tp - last_tp) * (tp / (tp + fp) + last_precision) / 2) / n_good) AS pr,
               CASE WHEN n_good = 0 THEN 0 WHEN n_bad = 0 THEN 1
                    ELSE sum((fp - last_fp) * (tp + last_tp) / 2) / n_good / n_bad END AS auc
        FROM (
            SELECT *, lag(tp, 1, 0) OVER falling AS last_tp, lag(fp, 1, 0) OVER falling AS last_fp,
                   coalesce(lag(tp / (tp + fp)) OVER falling, tp / (tp + fp)) AS last_precision
            FROM ({curve_sql(scores, group_by)}) WINDOW falling AS (PARTITION BY {group_by} ORDER BY score DESC))
        GROUP BY {group_by}, n_good, n_bad"""


def experiment_sql(
    config: ModelConfig = _DEFAULT_MODEL_CONFIG, score: str = "score"
) -> str:
    """Return SQL that fits a model on ``train`` and evaluates it on ``test``.

    The query yields one row. PR AUC and ROC AUC are null if the vocabulary is empty.
    """
    feature_type = "TFIDF" if config.hashed else "Term Frequencies"
    features = idf("train", config) if config.hashed else vocabulary("train", config)
    scores = f"""
        SELECT '{feature_type}' AS feature, label, {score} AS score
        FROM ({naive_bayes_scores_sql("train", "test", config)}) WHERE log_odds IS NOT NULL"""
    return f"""
        SELECT feature, (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
               (SELECT count(*) FROM ({features}) WHERE doc_freq >= {config.min_doc_freq})::INT AS n_features, pr, auc
        FROM (SELECT '{feature_type}' AS feature) LEFT JOIN ({areas_sql(scores, "feature")}) USING (feature)"""


CORPORA_CTES = f"""
    train AS ({corpus_sql("train_reviews")}),
    test AS ({corpus_sql("test_reviews")}),
    feed AS ({feed_sql()})"""
