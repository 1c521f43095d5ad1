"""Reports built from the log of past runs.

``runs`` has one row per ``run_id``; ``scores`` holds the runs' valid scores.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, rank, struct

from tonewright.functions.instants import seconds_between
from tonewright.operators.evaluation.curves import area_under_roc, curve_areas
from tonewright.sources.journal import Journal
from tonewright.sources.reports import METRICS, REPORT_COLUMNS


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Keep finished runs and add their duration in ``seconds``."""
    return runs.filter(isnotnull("finished_at")).withColumn(
        "seconds", seconds_between("started_at", "finished_at")
    )


def build_results_table(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Build one report row per finished run and metric; ``values`` is null if the run has no scores."""
    run_metrics = filter_finished_runs(runs).join(
        curve_areas(scores, ["run_id"]), "run_id", "left"
    )
    return _unpivot_metrics(run_metrics).select(
        "comparison_id", "run_id", *REPORT_COLUMNS
    )


def get_latest_results(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the latest result for each model, feature and metric among finished runs with scores.

    Ties on ``finished_at`` are broken by the highest ``run_id``.
    """
    finished_runs = filter_finished_runs(runs)
    areas = curve_areas(scores.join(finished_runs, "run_id", "left_semi"), ["run_id"])
    return _newest(_unpivot_metrics(finished_runs.join(areas, "run_id")))


def compute_pareto_frontier(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank each comparison's runs by ROC AUC and flag those on the Pareto frontier of AUC and runtime.

    AUCs equal to nine decimal places tie. A run is dominated if a better one is at least as fast, or
    an equally good one is faster. Two running minimums determine this without a pairwise comparison.
    """
    run_metrics = filter_finished_runs(runs).join(
        area_under_roc(scores, ["run_id"]), "run_id"
    )
    comparison_window = Window.partitionBy("comparison_id")
    ranked = run_metrics.select(
        "comparison_id",
        "run_id",
        "model",
        "feature",
        "auc",
        "seconds",
        rank()
        .over(comparison_window.orderBy(F.round("auc", 9).desc()))
        .alias("quality_rank"),
    )
    rank_window = comparison_window.orderBy("quality_rank")
    seconds = col("seconds")
    min_seconds_better = F.min(seconds).over(
        rank_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    min_seconds_better_or_tied = F.min(seconds).over(
        rank_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    is_dominated = coalesce(min_seconds_better <= seconds, lit(False)) | (
        min_seconds_better_or_tied < seconds
    )
    return ranked.withColumn("on_frontier", ~is_dominated)


class LatestResultsTable:
    """A persistent table of the latest result for each model, feature and metric."""

    _SCHEMA = (
        "model string, feature string, metric string, "
        "finished_at timestamp, run_id bigint, values double, runtimes bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._journal = Journal(spark, folder, results=self._SCHEMA)

    def upsert(self, runs: DataFrame, scores: DataFrame) -> None:
        """Upsert a batch of runs, inserting new keys and replacing results from older runs.

        The table holds the :func:`get_latest_results` output across all batches, so upserts are
        idempotent and independent of batch order.
        """
        candidates = self._journal.read("results").unionByName(
            get_latest_results(runs, scores)
        )
        self._journal.replace(results=_newest(candidates))

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._journal.read("results").drop("finished_at")


def _newest(results: DataFrame) -> DataFrame:
    key_columns = ["model", "feature", "metric"]
    latest = F.max(struct("finished_at", "run_id", "values", "runtimes")).alias(
        "newest"
    )
    return results.groupBy(key_columns).agg(latest).select(*key_columns, "newest.*")


def _unpivot_metrics(run_metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per run and metric, with the runtime in whole minutes."""
    wide_df = run_metrics.withColumn("runtimes", (col("seconds") / 60).cast("bigint"))
    return wide_df.unpivot(
        [name for name in wide_df.columns if name not in METRICS],
        METRICS,
        "metric",
        "values",
    )
