from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.results import collect_sorted_rows
from tonewright.sources.scratch import (
    checkpoint_table,
    scratch_folder,
    get_checkpoint_dir,
    stored,
)


def session_without_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_comes_from_session_config(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_folder(master))


def test_local_session_falls_back_to_temporary_checkpoint_dir():
    session = session_without_folder("local[4]")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_folder_removes_only_own_directory_on_error(spark):
    with scratch_folder(spark, "outer") as outer_dir:
        with pytest.raises(KeyError), scratch_folder(spark, "inner") as inner_dir:
            Path(inner_dir, "file").touch()
            raise KeyError
        assert not Path(inner_dir).exists()
        assert Path(outer_dir).exists()


def test_stored_table_is_read_from_checkpoint_dir(spark):
    with stored(spark.range(3)) as df:
        assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
        assert {get_checkpoint_dir(spark) in path for path in df.inputFiles()} == {True}


def test_checkpointed_table_is_computed_once(spark):
    df = checkpoint_table(
        spark.range(3).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS drawn"
        ),
        "draws",
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(df.select("*"))
