"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction, source mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <data dir> <output dir>

The data directory must contain ``documents.parquet`` and ``labels.parquet``. Each stage is materialized as
Parquet and read back by the next, so losing an executor never triggers recomputation of an earlier stage.

Every stage processes texts of any length without truncation and returns an empty DataFrame for empty input.
All stages except the last preserve the input columns, regardless of their names.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tonewright import llm
from tonewright.llm import jobs
from tonewright.runtime import repartition_small_scan
from tonewright.sources.files import require_path_absent
from tonewright.sources.scratch import checkpoint_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the heuristic quality rules and a classifier trained on their labels.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together. Nulls in other columns are ignored.
    """
    model = llm.QualityModel.fit(docs, jobs.read(spark, sf_dir, "labels"))
    return llm.drop_low_quality(repartition_small_scan(docs), model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, exactly once even if that row is duplicated.

    Null ids sort last. All null and empty texts form a single group.
    """
    return llm.drop_near_duplicates(docs, jobs.NEAR_DUPLICATES)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row, preserving duplicates.

    ``n_chars`` is recomputed where the text changed. Null and empty texts are left unchanged.
    """
    return llm.redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to approximate the target source mix. Each appears at most twice and keeps its id.

    Null is treated as a separate source, duplicate rows count individually, and null or empty texts are never sampled.
    """
    return llm.mixed_documents(docs, llm.repeating_weights(*jobs.MIX_WEIGHTS), jobs.MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null and empty texts produce no token ids. Duplicate rows are preserved.
    """
    encoded = llm.encode_bpe(
        repartition_small_scan(docs),
        llm.tokenizer_path(jobs.WORD_TOKENIZER),
        decode=True,
    )
    return encoded.select("doc_id", *jobs.token_digests(), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Supports texts of any length, extra columns and empty input. The last stage's input stays in the checkpoint
    directory because the result is evaluated lazily; earlier intermediate tables are deleted.
    """
    *upstream_stages, (checkpoint_name, penultimate_stage), (_, final_stage) = STAGES
    docs = jobs.read(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            docs = stack.enter_context(stored(stage(spark, docs, sf_dir)))
        docs = checkpoint_table(penultimate_stage(spark, docs, sf_dir), checkpoint_name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder of documents into token ids for training."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the ids, as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    require_path_absent(spark, args.output)
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
