"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size in bytes if ``path`` is a single file, otherwise ``None``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory rather than a file or glob pattern."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


class FolderListing(Sequence):
    """Sorted names of the directory entries that match a glob pattern; empty if the directory doesn't exist.

    Names are fetched lazily from the JVM, so accessing a few entries of a large listing is cheap.
    """

    def __init__(self, spark: SparkSession, folder: str, pattern: str = "*") -> None:
        fs, hadoop_path = resolve_path(spark, f"{folder}/{pattern}")
        self._entries = fs.globStatus(hadoop_path) or []

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, index: int) -> str:
        return self._entries[index].getPath().getName()


def create_folder_with_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create a new directory containing only an empty marker file."""
    require_absent(spark, folder)
    fs, hadoop_path = resolve_path(spark, f"{folder}/{marker}")
    fs.create(hadoop_path, False).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker, meaning that its write job finished."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` if the success marker is missing, e.g. the write failed or is still running."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(
            f"{folder} has no {SUCCESS_MARKER} marker: it is missing or only partly written"
        )


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def new_folder_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the output directory exists and writes a success marker on completion."""
    return rows.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_once(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Return the path of the completed write attempt under ``folder``, calling ``write(path)`` if there is none.

    Incomplete attempts are ignored and left in place.
    """
    for name in FolderListing(spark, folder):
        if is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    attempt_path = f"{folder}/attempt-{uuid.uuid4().hex}"
    write(attempt_path)
    return attempt_path
