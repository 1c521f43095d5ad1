from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error

from tonewright.sources import files
from tonewright.sources import journal as journal_module
from tonewright.sources.journal import Journal


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path), left="id bigint", right="id bigint")


def make_two_outputs(df):
    return {"left": df, "right": df}


def ids(df):
    return sorted(row.id for row in df.collect())


def test_new_journal_has_empty_tables(journal):
    assert journal.is_empty()
    assert ids(journal.read("left")) == []


def test_append_accumulates_batches_and_ignores_duplicate_keys(spark, journal):
    journal.append("first - a/b", **make_two_outputs(spark.range(2)))
    journal.append("first - a/b", **make_two_outputs(spark.range(9)))
    journal.append(**make_two_outputs(spark.range(1)))
    journal.append(**make_two_outputs(spark.range(1)))
    assert ids(journal.read("left")) == [0, 0, 0, 1]
    assert (
        journal.has("first - a/b") and not journal.has("first") and not journal.has("")
    )


def test_replace_supersedes_old_rows_but_preserves_existing_snapshots(spark, journal):
    journal.append("old", **make_two_outputs(spark.range(2)))
    snapshot = journal.read_all()
    journal.replace(
        "new", **make_two_outputs(snapshot["left"].select((col("id") + 10).alias("id")))
    )
    journal.append("old", **make_two_outputs(spark.range(2)))
    journal.append("newer", **make_two_outputs(spark.range(1)))
    assert ids(journal.read("right")) == [0, 10, 11]
    assert ids(snapshot["right"]) == [0, 1]


def test_partially_written_batch_is_not_visible_and_can_be_retried(spark, journal):
    failing_df = spark.range(1).select(
        raise_error("made to fail").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="made to fail"):
        journal.append("batch", left=spark.range(5), right=failing_df)
    assert ids(journal.read("left")) == []

    journal.append("batch", **make_two_outputs(spark.range(2)))
    assert ids(journal.read("left")) == [0, 1]


def test_filesystem_calls_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    fs_spies = []
    original_hadoop_path = files.hadoop_path

    def spy_hadoop_path(session, path):
        fs, resolved_path = original_hadoop_path(session, path)
        fs_spies.append(Mock(wraps=fs))
        return fs_spies[-1], resolved_path

    def pop_recorded_calls():
        method_names = [name for fs in fs_spies for name, *_ in fs.method_calls]
        fs_spies.clear()
        return method_names

    monkeypatch.setattr(files, "hadoop_path", spy_hadoop_path)
    marker_only_journal = Journal(spark, str(tmp_path))
    for batch_id in range(270):
        marker_only_journal.append(f"batch {batch_id}")
        marker_only_journal.merge_small_batches(lambda _table, df: df)
        calls = pop_recorded_calls()
        assert len(calls) <= 16 and set(calls) <= {"exists", "create", "rename"}

    reopened = Journal(spark, str(tmp_path))
    assert (
        reopened.has("batch 269")
        and reopened.has("batch 0")
        and not reopened.has("batch 270")
    )
    assert len(pop_recorded_calls()) <= 40


def test_compaction_preserves_rows_and_removes_only_own_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal_module, "FOLDERS_PER_MERGE", 3)
    Journal(spark, str(tmp_path), rows="id bigint").append(rows=spark.range(1))
    journal = Journal(spark, str(tmp_path), rows="id bigint")
    snapshot_df = journal.read("rows")
    for batch_id in range(1, 11):
        journal.append(
            f"batch {batch_id}",
            rows=spark.range(batch_id, batch_id + 1, numPartitions=1),
        )
        journal.merge_small_batches(lambda _table, df: df)
    journal.remove_superseded(grace_seconds=3600)
    assert len(list((tmp_path / "batches").iterdir())) == 15

    journal.remove_superseded(grace_seconds=0)
    assert len(list((tmp_path / "batches").iterdir())) == 4
    assert ids(journal.read("rows")) == list(range(11)) and ids(snapshot_df) == [0]
