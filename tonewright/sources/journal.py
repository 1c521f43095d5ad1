"""Parquet output with atomic batch commits."""

import json
import time
import uuid
from collections import Counter, deque
from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tonewright.frames import frame_from_rows
from tonewright.sources.files import (
    create_file,
    create_marker,
    exists,
    hadoop_path,
    read_file,
)

# Compaction merges this many batch directories at one level into one at the next level.
FOLDERS_PER_MERGE = 16


class _Version(NamedTuple):
    """Snapshot after ``number`` commits: the last commit's key and each active directory's compaction level."""

    number: int
    key: str
    levels: dict[str, int]


class Journal:
    """A single-writer store for the tables defined in ``schemas``.

    Each batch is written to its own directory and is committed once a numbered marker file lists it
    as active. Nothing is overwritten, so concurrent readers are unaffected and uncommitted data from an
    interrupted job is never read. A batch may have an idempotency ``key``; later batches with the same
    key are skipped.

    Only the latest commit marker is read and the marker directory is never listed, so write cost does
    not grow with the number of commits.
    """

    def __init__(self, spark: SparkSession, base_dir: str, **schemas: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._schemas = schemas
        self._known = _Version(0, "", {})
        self._own: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def is_empty(self) -> bool:
        """Return whether no batch has been committed yet."""
        return self._newest().number == 0

    def has(self, key: str) -> bool:
        """Return whether a batch with this key was committed, even if it has since been replaced."""
        return bool(key) and (
            key == self._newest().key or exists(self._spark, self._key_path(key))
        )

    def append(self, key: str = "", **tables: DataFrame) -> None:
        """Atomically append rows to all tables."""
        self._write(key, tables)

    def replace(self, key: str = "", **tables: DataFrame) -> None:
        """Atomically replace the contents of all tables. The new data may be derived from the old."""
        levels = self._newest().levels
        self._write(key, tables, replaced=levels, level=max(levels.values(), default=0))

    def merge_small_batches(
        self, merge_fn: Callable[[str, DataFrame], DataFrame]
    ) -> None:
        """Compact batches with ``merge_fn(table, df)`` once enough have accumulated at one level.

        Calling this after each write keeps both the number of directories scanned per read and the
        write amplification logarithmic in the number of batches.
        """
        levels = self._newest().levels
        for level, count in Counter(levels.values()).most_common(1):
            if count >= FOLDERS_PER_MERGE:
                batches = [batch for batch in levels if levels[batch] == level][
                    :FOLDERS_PER_MERGE
                ]
                tables = {
                    table: merge_fn(table, self._scan(table, batches))
                    for table in self._schemas
                }
                self._write("", tables, replaced=batches, level=level + 1)

    def remove_superseded(self, grace_seconds: float) -> None:
        """Delete batches that this instance wrote and replaced, after a grace period for active readers."""
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= grace_seconds
        ):
            fs, jvm_path = hadoop_path(
                self._spark, self._batch_path(self._superseded.popleft()[1])
            )
            fs.delete(jvm_path, True)

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of one table."""
        return self._scan(table, self._newest().levels)

    def read_all(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of all tables, even if another job is writing."""
        batches = self._newest().levels
        return {table: self._scan(table, batches) for table in self._schemas}

    def _write(
        self,
        key: str,
        tables: dict[str, DataFrame],
        replaced: Collection[str] = (),
        level: int = 0,
    ) -> None:
        if self.has(key):
            return
        previous = self._newest()
        new_batch = uuid.uuid4().hex
        for name in self._schemas:
            tables[name].write.parquet(f"{self._batch_path(new_batch)}/{name}")
        # The latest key is stored in its commit marker. Persist it to a key file before that marker is superseded.
        if previous.key and not exists(self._spark, self._key_path(previous.key)):
            create_file(self._spark, self._key_path(previous.key))
        levels = {
            batch: batch_level
            for batch, batch_level in previous.levels.items()
            if batch not in replaced
        }
        version = _Version(previous.number + 1, key, levels | {new_batch: level})
        create_marker(
            self._spark,
            self._marker_path(version.number),
            json.dumps(version._asdict()).encode(),
        )
        self._known = version
        self._superseded.extend(
            (time.monotonic(), batch) for batch in self._own if batch in replaced
        )
        self._own = self._own.difference(replaced) | {new_batch}

    def _newest(self) -> _Version:
        """Find the latest version by exponential search over commit markers, starting from the cached version."""
        version = self._known
        number, step = version.number, 1
        while step:
            if exists(self._spark, self._marker_path(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > version.number:
            version = self._known = _Version(
                **json.loads(read_file(self._spark, self._marker_path(number)))
            )
        return version

    def _scan(self, table: str, batches: Collection[str]) -> DataFrame:
        schema = self._schemas[table]
        if not batches:
            return frame_from_rows(self._spark, schema, [])
        return self._spark.read.schema(schema).parquet(
            *(f"{self._batch_path(batch)}/{table}" for batch in batches)
        )

    def _batch_path(self, batch: str) -> str:
        return f"{self._folder}/batches/{batch}"

    def _marker_path(self, number: int) -> str:
        return f"{self._folder}/versions/{number:010d}"

    def _key_path(self, key: str) -> str:
        return f"{self._folder}/keys/key-{quote(key, safe='')}"
