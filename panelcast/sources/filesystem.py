"""Path and small-file utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_FILE_UTIL = "org.apache.hadoop.fs.FileUtil"
_ARRAY_UTILS = "org.apache.commons.lang3.ArrayUtils"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob ``pattern``; a literal path matches itself."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = getattr(spark._jvm, _FILE_UTIL).stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    # Fetch all paths as one string because JVM calls are slow. Each path starts with a URI scheme.
    joined_paths = getattr(spark._jvm, _ARRAY_UTILS).toString(matches)[1:-1]
    return re.split(r",(?=[\w+.-]+:/)", joined_paths) if joined_paths else []


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, without expanding globs."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of ``path`` in bytes, including subdirectories."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its URI scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless it already exists, and return whether it was created.

    Writes to a temporary file and renames it, so readers never see partial content.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    return not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    return bool(glob(spark, pattern))


def escape(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
