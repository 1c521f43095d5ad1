"""Distribute this library to the executors so Python workers can import it without installation."""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tonewright.sources.files import create_file
from tonewright.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped sources to executors once per SparkContext. Call before defining a task that uses them."""
    package_dir = Path(__file__).parent
    # If the library was imported from an archive, it was already distributed with the application.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
