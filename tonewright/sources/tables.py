"""Readers for the Parquet tables in a data directory. Each ``<name>.parquet`` is a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tonewright.runtime import get_target_parallelism, repartition_small_scan

_LINES = "line_id bigint, file_name string, line string"
_REVIEWS = (
    "review_id bigint, product_id bigint, label string, title string, text string"
)

SCHEMAS = {
    "train_lines": _LINES,
    "test_lines": _LINES,
    "train_reviews": _REVIEWS,
    "test_reviews": _REVIEWS,
    "review_feed": (
        "review_id bigint, product_id bigint, title string, text string, "
        "posted_at timestamp, received_at timestamp"
    ),
    "label_feed": (
        "verdict_id bigint, review_id bigint, label string, "
        "labelled_at timestamp, received_at timestamp"
    ),
    "model_runs": (
        "run_id bigint, comparison_id bigint, model string, feature string, "
        "started_at timestamp, finished_at timestamp"
    ),
    "run_scores": "run_id bigint, example_id bigint, label double, score double",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning small inputs so that tokenization uses every core."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream.

    By default a micro-batch reads four files per parallel task, so a backlog is processed in batches
    that keep the cluster busy while limiting the work lost on failure.
    """
    files_per_batch = files_per_batch or 4 * get_target_parallelism(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
