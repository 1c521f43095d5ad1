import bz2
import csv
from itertools import product

import pytest

from tests.support import made_up
from tests.support.results import run_sql
from tonewright.__main__ import main
from tonewright.functions.fields import parse_line
from tonewright.operators.corpus import labelled_corpus
from tonewright.operators.experiments.comparison import compare_models
from tonewright.operators.models.catalog import CLASSIFIERS, LOGISTIC, NAIVE_BAYES
from tonewright.plans.preparation_sql import VALIDATED_LINES_SQL
from tonewright.sources.tables import read_table

TABLES = ("train_lines", "test_lines")


def write_files(input_dir, table):
    """Write half of the table's lines to a plain CSV file and half to a bzip2-compressed one."""
    lines = [
        line.replace("\r", " ").replace("\n", " ") + "\n"
        for *_, line in made_up.TABLES[table]
    ]
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes("".join(lines[::2]).encode())
    (input_dir / "b.csv.bz2").write_bytes(bz2.compress("".join(lines[1::2]).encode()))
    return str(input_dir)


def test_writes_single_ordered_csv_report(spark, made_up_dir, tmp_path, capsys):
    input_dirs = [write_files(tmp_path / table, table) for table in TABLES]
    main([*input_dirs, str(tmp_path / "report")])

    (report_path,) = (tmp_path / "report").glob("*.csv")
    rows = list(csv.reader(report_path.read_text().splitlines()))
    models = ("Logistic Regression", "RandomForest", "LinearSVM", "Naive Bayes")
    assert [tuple(row[:3]) for row in rows] == list(
        product(models, ("Term Frequencies", "TFIDF"), ("pr", "auc"))
    )
    assert all(
        0.5 < float(value) <= 1 and minutes.isdigit() for *_, value, minutes in rows
    )

    # These two models each have a unique solution, so their results do not depend on row order.
    exact_models = {model: CLASSIFIERS[model] for model in (LOGISTIC, NAIVE_BAYES)}
    parsed_dfs = (
        read_table(spark, made_up_dir, table).select(
            "line_id", *parse_line("line", "split")
        )
        for table in TABLES
    )
    reported_metrics = {tuple(row[:3]): float(row[3]) for row in rows}
    for *key, value, _ in compare_models(
        *(labelled_corpus(df, "line_id") for df in parsed_dfs), exact_models
    ).collect():
        assert reported_metrics[tuple(key)] == pytest.approx(value)

    rejected = run_sql(
        f"SELECT side FROM ({VALIDATED_LINES_SQL}) WHERE status <> 'ok'", made_up_dir
    )["side"].to_pylist()
    assert (
        f"left out: {rejected.count('train')} for training, {rejected.count('test')} for testing"
        in capsys.readouterr().out
    )


def test_rejects_existing_output_before_reading_input(spark, tmp_path, capsys):
    (tmp_path / "old.csv").write_text("kept")
    with pytest.raises(SystemExit, match="1"):
        main(["no such file", "no such file", str(tmp_path)])
    assert "already exists" in capsys.readouterr().err
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]


@pytest.mark.parametrize(
    "arguments", [[], ["train", "test"], ["train", "test", "out", "more"]]
)
def test_wrong_argument_count_exits_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "usage:" in capsys.readouterr().err
