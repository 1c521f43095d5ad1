"""Resumable model comparison that skips completed experiments on restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tonewright.operators.experiments.comparison import (
    EXPERIMENTS,
    Experiment,
    report,
    run_experiments,
)
from tonewright.operators.experiments.trials import RunResult
from tonewright.sources.journal import Journal
from tonewright.sources.reports import REPORT_SCHEMA


def resume_comparison(
    train: DataFrame, test: DataFrame, folder: str, max_experiments: int | None = None
) -> DataFrame:
    """Run the experiments with no result in ``folder``, in order, and return the cumulative report.

    Each result is committed as soon as it is available; partial writes are ignored.
    ``attempt`` records which invocation computed a row. ``max_experiments`` limits how many pending
    experiments are run, so a comparison can be split across several shorter jobs.
    """
    spark = train.sparkSession
    journal = Journal(spark, folder, report=f"{REPORT_SCHEMA}, attempt int")
    pending = [
        experiment
        for experiment in EXPERIMENTS
        if not journal.has(_format_experiment_key(experiment))
    ]
    attempt = 1 + (journal.read("report").agg(F.max("attempt")).first()[0] or 0)

    def save_result(experiment: Experiment, result: RunResult) -> None:
        report_df = report(spark, {experiment: result}).withColumn(
            "attempt", lit(attempt)
        )
        journal.append(_format_experiment_key(experiment), report=report_df.coalesce(1))

    run_experiments(train, test, pending[:max_experiments], on_outcome=save_result)
    return journal.read("report")


def _format_experiment_key(experiment: Experiment) -> str:
    return f"{experiment.model} on {experiment.feature}"
