"""Predefined jobs that each run one operator with default settings on a full table in a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline_outer,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from tonewright.llm.columns import let
from tonewright.llm.dedup.simhash import SimHash, near_duplicate_groups
from tonewright.llm.dedup.substrings import remove_repeated_passages
from tonewright.llm.filters.language import LanguageModel, identify_languages
from tonewright.llm.filters.quality import QualityModel, judge_quality
from tonewright.llm.filters.secrets import PATTERNS, RANDOM_TOKEN_PATTERN, scan_secrets
from tonewright.llm.filters.urls import ALLOW, BLOCK, UrlRule, judge_urls
from tonewright.llm.mixing.mixture import MixSettings, plan_mixture
from tonewright.llm.mixing.targets import repeating_weights
from tonewright.llm.search.neighbours import PermutationIndex
from tonewright.llm.tokens.bpe import encode_bpe
from tonewright.llm.tokens.pieces import tokenizer_path
from tonewright.llm.tokens.token_files import write_token_files
from tonewright.runtime import repartition_small_scan
from tonewright.sources.scratch import new_scratch_path

NEAR_DUPLICATES = SimHash(shingle_words=4, radius=4, seed=42)
MIX = MixSettings(volume=1.5, max_repeats=2)
MIX_WEIGHTS = (5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB SQL that returns the longest matching rule in URL_RULES for each page.
URL_RULE_MATCHES_SQL = """
WITH parsed AS (
    SELECT page_id,
           lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir), NEAR_DUPLICATES)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a 150% mixture, with source weights cycling through 5, 2, 1.

    Counts come from the blocks sampled by the shards. ``shards`` and ``places`` give each block's
    shard and its position within that shard after shuffling.
    """
    docs = read(spark, data_dir, "documents")
    usage = plan_mixture(
        docs, repeating_weights(*MIX_WEIGHTS), replace(MIX, split_documents=True)
    ).usage()
    return usage.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "shards",
        "places",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those matches, and all ``kind:start:end`` spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_matches(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def summarize_spans(spans: Column) -> Column:
        digest = sha2(
            format_spans(
                F.filter(spans, lambda span: span["kind"] != RANDOM_TOKEN_PATTERN.kind)
            ),
            256,
        )
        counts = (count_matches(spans, pattern.kind) for pattern in PATTERNS)
        return array(
            struct(
                *counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")
            )
        )

    scanned = scan_secrets(read(spark, data_dir, "documents"))
    return scanned.select("doc_id", inline_outer(let(col("secrets"), summarize_spans)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document as bit-packed token ids terminated by id 0, and return its offset, length and CRC-32."""
    output_dir = new_scratch_path(spark, "tokens")
    files = write_token_files(
        read(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = encode_bpe(
        _read_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER), decode=True
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` (of space-separated decimal ids) and ``decoded_sha256`` for encoded rows."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by the longest matching rule, falling back to character models fit on matched URLs."""
    classified = judge_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and a classifier fit on ``labels``."""
    model = QualityModel.fit(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = judge_quality(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training based on the CRC-32 of the id."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir, "lang")
    predicted = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    neighbours = PermutationIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_small_scan(
        read(spark, data_dir, "documents").select("doc_id", "text", *extra_columns)
    )
