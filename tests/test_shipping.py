from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles

from tonewright.shipping import ship_library


def test_source_archive_is_added_once_per_application(spark):
    ship_library(spark)
    ship_library(spark)
    (archive_path,) = (
        path for path in spark.sparkContext.listFiles if path.endswith(".zip")
    )
    with ZipFile(SparkFiles.get(Path(archive_path).name)) as archive:
        assert {
            "tonewright/__init__.py",
            "tonewright/operators/features/profile.py",
        } <= set(archive.namelist())
