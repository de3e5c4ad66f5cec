"""Versioned commits for directories of immutable Parquet files.

Each write goes to a new subfolder and is committed when the next numbered *version* file references
it. A job that fails midway therefore leaves existing data readable, and a job can read the table it
is about to overwrite. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from panelcast.errors import ConcurrentWriteError
from panelcast.sources import filesystem


class Version(NamedTuple):
    """A manifest of each partition's subfolders, oldest first. Version 0 means no table yet."""

    number: int
    partitions: dict[str, list[str]]
    columns: dict[str, str]
    peaks: dict[str, int]

    def next_folder(self) -> str:
        """Return a unique subfolder name for the next write."""
        return f"write_no={self.number + 1}/write_id=w{uuid.uuid4().hex[:8]}"


class TableVersions:
    """The commit log of the table at ``path``. Never lists version files or old subfolders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._known = Version(0, {}, {}, {})

    def latest(self) -> Version:
        """Return the latest version, using exponential search from the cached one."""
        number, step = self._known.number, 1
        while step:
            exists = filesystem.is_file(self.spark, self._file(number + step))
            number, step = (number + step, 2 * step) if exists else (number, step // 2)
        if number > self._known.number:
            self._known = Version(
                *json.loads(filesystem.read_text(self.spark, self._file(number)))
            )
        return self._known

    def publish(self, version: Version) -> None:
        """Commit ``version``, failing if another writer has already committed that number."""
        if not filesystem.write_text_if_absent(
            self.spark, self._file(version.number), json.dumps(version)
        ):
            raise ConcurrentWriteError(
                f"another job wrote to {self.path} meanwhile; run again"
            )
        self._known = version

    def _file(self, number: int) -> str:
        return f"{self.path}/_versions/{number}.json"
