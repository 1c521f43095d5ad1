"""Command-line entry point: ``python -m tonewright TRAIN TEST OUTPUT``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonewright.operators.features.counts import UnusableCorpusError
from tonewright.plans.files import compare_files


def main(argv: Sequence[str] | None = None) -> None:
    """Compare the classifiers on the train and test files, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser(
        prog="tonewright",
        description="Compare four text classifiers on two kinds of features by quality and run time.",
    )
    parser.add_argument(
        "train", help="file, folder or pattern of label,title,text lines to train on"
    )
    parser.add_argument("test", help="lines in the same layout to test on")
    parser.add_argument("output", help="folder for the CSV report; it must not exist")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonewright").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tonewright").getOrCreate()
    try:
        comparison = compare_files(spark, args.train, args.test, args.output)
    except (FileExistsError, UnusableCorpusError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    comparison.report.show(truncate=False)
    print(
        "Lines left out: {train} for training, {test} for testing".format_map(
            comparison.left_out
        )
    )


if __name__ == "__main__":
    main()
