"""Synthetic texts and DataFrames for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonewright.frames import frame_from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words\n",
    "\u00a0no\u00a0break\u2003spaces\x1c\x85 stay\u3000 inside\u2029 \n words",
    "ÉCOLE École İstanbul ΟΔΟΣ straße e\u0301te\u0301 \u0301alone",
    "日本語のテキスト 😀😀 \U0001f9ea\x00nul \ufeffmark",
    "it's  they'll\n\n 'd 12,345.67 a.b,c;d:e!f?g ... <|endoftext|>  <|startoftext|>x <|ENDOFTEXT|> a</w>b",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "a" * 5000,
    "ab " * 300,
]


def generate_words(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne"),
) -> list:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


# Exceeds the chunk size, which forces it to be processed on its own.
LONG_TEXT = generate_text(99, 120_000)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame_from_rows(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others that could collide with an operator's internal columns."""
    internal_names = (
        "id",
        "key",
        "row",
        "hashes",
        "bucket",
        "group",
        "order",
        "shard",
        "count",
        "start",
        "size",
        "a.b",
    )
    return df.withColumns({name: lit("theirs") for name in (*internal_names, *names)})
