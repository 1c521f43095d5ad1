"""Text normalisation and tokenisation."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

WORD_PATTERN = "[a-z]+"

# The 153 English stop words. Contractions are listed in tokenised form (don, t, ll).
STOP_WORDS = frozenset("""
    a about above after again against ain all am an and any are aren as at be because been before
    being below between both but by can couldn d did didn do does doesn doing don down during each
    few for from further had hadn has hasn have haven having he her here hers herself him himself
    his how i if in into is isn it its itself just ll m ma me mightn more most mustn my myself needn
    no nor not now o of off on once only or other our ours ourselves out over own re s same shan she
    should shouldn so some such t than that the their theirs them themselves then there these they
    this those through to too under until up ve very was wasn we were weren what when where which
    while who whom why will with won wouldn y you your yours yourself yourselves
    """.split())

# Stop words that negate the meaning of a sentence.
NEGATIONS = frozenset({"no", "nor", "not"})


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, regardless of the executor locale.

    Plain ``lower`` uses the JVM locale, and a Turkish locale maps ``I`` to a dotless i.
    """
    return lower(collate(text, "UNICODE")).cast("string")


def normalize_text(text: Column | str) -> Column:
    """Lowercase text, then replace each code point outside a-z with exactly one space."""
    return regexp_replace(lower_case(text), "[^a-z]", " ")


def tokenize(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from the lowercased text, preserving order and duplicates."""
    return regexp_extract_all(lower_case(text), lit(pattern), 0)


def remove_stopwords(
    tokens_column: str, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Remove stop words from an array column, preserving the order and duplicates of the remaining tokens."""
    if not stop_words:
        return col(tokens_column)
    # A SQL string sends the whole list to the JVM in one call; Column.isin makes several calls per word.
    escaped = (
        word.lower().replace("\\", "\\\\").replace("'", "\\'")
        for word in sorted(stop_words)
    )
    sql_literals = ", ".join(f"'{word}'" for word in escaped)
    return expr(f"filter(`{tokens_column}`, word -> word NOT IN ({sql_literals}))")
