"""Scratch space on shared storage for intermediate results that are reused or must survive executor loss.

Each application creates its own folder under ``spark.checkpoint.dir`` and deletes it on exit. This is
the only module that deletes anything, and it deletes only paths that it generated.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelflens.sources import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options that keep read and write buffers small when rows can be megabytes in size.
WIDE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Scratch folders created by this process, keyed by (application id, shared folder).
_app_scratch_folders: dict[tuple[str, str], str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder on storage that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_app_scratch_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_folder
    if cache_key not in _app_scratch_folders:
        _app_scratch_folders[cache_key] = (
            f"{shared_folder}/shelflens-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = folders.resolve_path(spark, _app_scratch_folders[cache_key])
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return _app_scratch_folders[cache_key]


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = folders.resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside this application's scratch folder."""
    return f"{_temporary_folder.get() or _get_app_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's scratch data to a temporary folder that is deleted when the block exits.

    Results built in the block must be consumed inside it. This stops long-running applications accumulating them.
    """
    path = scratch_path(spark, "block")
    token = _temporary_folder.set(path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        _delete_scratch_path(spark, path)


def _write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    spark = rows.sparkSession
    # Shuffle files aren't read again after the write, so clean them up without waiting for garbage collection.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**(options or {})).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def _write_and_observe(
    rows: DataFrame, metric: Column, path: str
) -> tuple[DataFrame, Any]:
    observation = Observation()
    return (
        _write_and_read(rows.observe(observation, metric.alias("measure")), path),
        observation.get["measure"],
    )


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table with ``options`` and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"), options)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch data it created."""
    path = scratch_path(spark, "rows")
    with temporary_scratch(spark):
        return _write_and_read(build(), path)


def materialize_and_observe(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate ``metric`` observed in the same pass."""
    return _write_and_observe(rows, metric, scratch_path(rows.sparkSession, "rows"))


class IterationState:
    """The materialized state of an iterative algorithm. Only the latest version is kept in scratch space."""

    def __init__(self) -> None:
        self._own_path: str | None = None

    def advance(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :func:`materialize_and_observe`, but also delete the previous version, making it unreadable."""
        previous_path, self._own_path = self._own_path, scratch_path(
            rows.sparkSession, "state"
        )
        result = _write_and_observe(rows, metric, self._own_path)
        if previous_path:
            _delete_scratch_path(rows.sparkSession, previous_path)
        return result
