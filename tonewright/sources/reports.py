"""Read and write the comparison report as headerless CSV, with two rows per experiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

REPORT_SCHEMA = (
    "model string, feature string, metric string, values double, runtimes bigint"
)
REPORT_COLUMNS = ("model", "feature", "metric", "values", "runtimes")

# The areas under the precision-recall curve and under the ROC curve.
METRICS = ("pr", "auc")


def write_results(report: DataFrame, path: str) -> None:
    """Write a report to a directory as a single CSV file, preserving row order. Fails if ``path`` exists."""
    report.select(*REPORT_COLUMNS).coalesce(1).write.csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_results_by_comparison(report: DataFrame, path: str) -> None:
    """Write a report partitioned by ``comparison_id``, with one file per partition. Fails if ``path`` exists.

    Each file is ordered by run, with ``pr`` before ``auc``.
    """
    (
        report.repartition("comparison_id")
        .sortWithinPartitions("comparison_id", "run_id", desc("metric"))
        .select("comparison_id", *REPORT_COLUMNS)
        .write.partitionBy("comparison_id")
        .csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read a report from CSV."""
    return spark.read.csv(path, schema=REPORT_SCHEMA)
