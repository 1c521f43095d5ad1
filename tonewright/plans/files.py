"""End-to-end model comparison, from raw input files to a CSV report."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewright.frames import union_with_source
from tonewright.operators.corpus import add_row_id, labelled_corpus, prepare_corpus
from tonewright.operators.experiments.comparison import compare_models
from tonewright.runtime import repartition_small_scan
from tonewright.sources.files import require_path_absent
from tonewright.sources.reports import read_results, write_results
from tonewright.sources.scratch import scratch_folder
from tonewright.sources.text_files import read_lines

logger = logging.getLogger(__name__)

_SPLITS = ("train", "test")


@dataclass(frozen=True)
class FileComparisonResult:
    """The written report and the number of quarantined ``train`` and ``test`` lines."""

    report: DataFrame
    left_out: Mapping[str, int]


def compare_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    *,
    mode: str = "split",
    on_bad: str = "quarantine",
) -> FileComparisonResult:
    """Train and evaluate all classifiers on the input files and write the report to a single CSV file.

    Fails fast if ``output_path`` already exists. The files are decompressed and parsed once, then
    staged as Parquet in the shared scratch directory for the experiments to read.
    """
    require_path_absent(spark, output_path)
    lines = union_with_source(
        "side", train=read_lines(spark, train_path), test=read_lines(spark, test_path)
    )
    lines = add_row_id(lines.withColumnRenamed("value", "line"))
    with scratch_folder(spark, "corpus") as scratch_dir:
        staged = prepare_corpus(
            lines, f"{scratch_dir}/lines", mode, on_bad, partition_by=["side"]
        )
        quarantine_counts = dict.fromkeys(_SPLITS, 0)
        for split, reason, count in (
            staged.quarantine.groupBy("side", "reason").count().collect()
        ):
            logger.warning("Left out %d %s lines: %s", count, split, reason)
            quarantine_counts[split] += count
        train, test = (
            labelled_corpus(
                repartition_small_scan(staged.prepared.filter(col("side") == split)),
                "index",
                col("label"),
            )
            for split in _SPLITS
        )
        write_results(compare_models(train, test), output_path)
    return FileComparisonResult(read_results(spark, output_path), quarantine_counts)
