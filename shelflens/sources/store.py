"""Parquet tables that support exactly-once batch writes and remain readable if a job fails mid-write.

Each write goes to a new ``commit=...`` directory and becomes visible once Spark writes its success marker.
Nothing is renamed, overwritten or deleted, so these guarantees also hold on object stores. Concurrent writers to
the same table are not supported.
"""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelflens.operators.joins import is_broadcastable, semi_join, anti_join
from shelflens.operators.ranking import first_per_key
from shelflens.sources import folders
from shelflens.workspace import scratch_path

# Up to this size, shuffling a whole commit is cheaper than scanning it twice to filter by key.
SMALL_COMMIT_BYTES = 64 * 1024 * 1024

_COMMIT = "commit"
_BATCH_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_FOLDER_NAME = re.compile(rf"{_COMMIT}=(\d+)_[0-9a-f]+_(.*)")
# A commit with an empty batch name is a full snapshot, so readers can skip all earlier commits.
_SNAPSHOT_BATCH_NAME = ""
# A compacted commit named ".since<N>" supersedes all earlier commits numbered N or higher.
_SINCE_SUFFIX = ".since"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table. Without a ``key``, all rows from all commits are kept.

    With a key, appending is an upsert: rows that share a key across commits are combined by ``merge``, which
    defaults to keeping the row from the latest commit. With ``bulk_merge``, all rows are merged if the updated keys
    are too large to broadcast, since filtering by those keys would shuffle the whole table anyway.
    """

    name: str
    schema: StructType | str
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    bulk_merge: bool = False


class _Commit(NamedTuple):
    number: int
    batch: str
    path: str


class StoredTable:
    """A table in a :class:`Store`."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = (
            StructType.fromDDL(spec.schema)
            if isinstance(spec.schema, str)
            else spec.schema
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state before a given batch so that retries of that batch are deterministic."""
        return self._columns(self._merged(self._live(before)))

    def read_unmerged(self) -> DataFrame:
        """Read all rows from all live commits, for queries whose results don't depend on merging."""
        return self._columns(self._scan(self._live()))

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by a batch."""
        commit = self._commit_of(batch)
        return self._columns(self._scan([commit] if commit else []))

    def has(self, batch: str) -> bool:
        """Return whether a batch has been committed."""
        return self._commit_of(batch) is not None

    def append(self, df: DataFrame, batch: str) -> None:
        """Write the table's columns from ``df`` unless the batch is already committed. Rows must be pre-merged."""
        if not self.has(batch):
            self._write(df, batch)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``. Readers see the old rows until the write completes."""
        self._write(df, _SNAPSHOT_BATCH_NAME)

    def compact(self, max_commits: int = 1) -> None:
        """Compact the latest commits into one if the table has more than ``max_commits`` live commits.

        An older commit is included only if it is at most twice the combined size of the newer ones. This avoids
        rewriting a large base commit and keeps write amplification logarithmic.
        """
        live_commits = self._live()
        if len(live_commits) <= max_commits:
            return
        sizes = [
            folders.folder_size(self.spark, commit.path) for commit in live_commits
        ]
        n_merged = len(live_commits) - max_commits // 2
        while n_merged < len(live_commits) and sizes[n_merged] <= 2 * sum(
            sizes[:n_merged]
        ):
            n_merged += 1
        batch = (
            f"{_SINCE_SUFFIX}{live_commits[n_merged].number + 1}"
            if n_merged < len(live_commits)
            else _SNAPSHOT_BATCH_NAME
        )
        self._write(self._merged(live_commits[:n_merged]), batch)

    def _attempts(
        self, batch_pattern: str = "*", below: Callable[[], float] = lambda: math.inf
    ) -> Iterator[_Commit]:
        """Yield complete and incomplete commits, newest first, skipping numbers at or above the current ``below()``."""
        names = folders.FolderListing(
            self.spark, self.path, f"{_COMMIT}=*_{batch_pattern}"
        )
        index = len(names)
        while index:
            index -= 1
            name_match = _FOLDER_NAME.fullmatch(names[index])
            if name_match and int(name_match[1]) >= below():
                index = bisect_left(names, f"{_COMMIT}={below():010d}", hi=index)
            elif name_match:
                yield _Commit(
                    int(name_match[1]), name_match[2], f"{self.path}/{name_match[0]}"
                )

    def _commit_of(self, batch: str) -> _Commit | None:
        if not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"A batch name consists of letters, digits, '_', '.' and '-', unlike {batch!r}"
            )
        attempts = (
            attempt for attempt in self._attempts(batch) if attempt.batch == batch
        )
        return next(
            (
                attempt
                for attempt in attempts
                if folders.is_complete(self.spark, attempt.path)
            ),
            None,
        )

    def _live(self, before: str | None = None) -> list[_Commit]:
        cutoff_commit = self._commit_of(before) if before else None
        live_commits, upper_bound = [], (
            cutoff_commit.number if cutoff_commit else math.inf
        )
        for attempt in self._attempts(below=lambda: upper_bound):
            if folders.is_complete(self.spark, attempt.path):
                live_commits.append(attempt)
                if attempt.batch == _SNAPSHOT_BATCH_NAME:
                    break
                if attempt.batch.startswith(_SINCE_SUFFIX):
                    upper_bound = int(attempt.batch.removeprefix(_SINCE_SUFFIX))
        return live_commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_COMMIT, StringType())])
        if not commits:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[commit.path for commit in commits])

    def _merged(self, commits: list[_Commit]) -> DataFrame:
        """Merge commits by key. For a large base commit, shuffle only the keys that later commits update."""
        key = self.spec.key
        if not key or len(commits) < 2:
            return self._scan(commits)
        merge = self.spec.merge or (
            lambda df: first_per_key(df, key, [F.desc(_COMMIT)])
        )
        if folders.folder_size(self.spark, commits[-1].path) <= SMALL_COMMIT_BYTES:
            return merge(self._scan(commits))
        updates, base = (
            self._scan(subset).withColumn("_key", F.xxhash64(*key))
            for subset in (commits[:-1], commits[-1:])
        )
        if self.spec.bulk_merge and not is_broadcastable(updates.select("_key")):
            return merge(self._scan(commits))
        affected_rows = semi_join(base, updates, "_key").unionByName(updates)
        return self._columns(anti_join(base, updates, "_key")).union(
            self._columns(merge(affected_rows))
        )

    def _columns(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(self, df: DataFrame, batch: str) -> None:
        commit_number = next((attempt.number for attempt in self._attempts()), 0) + 1
        path = (
            f"{self.path}/{_COMMIT}={commit_number:010d}_{uuid.uuid4().hex[:8]}_{batch}"
        )
        folders.new_folder_writer(self._columns(df)).parquet(
            path, partitionBy=list(self.spec.partition_by) or None
        )


@dataclass(frozen=True)
class Store:
    """A directory on shared storage containing tables and the checkpoints of the streams that write to them."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table defined by ``spec``. It is empty until the first write."""
        return StoredTable(self.spark, f"{self.root}/{spec.name}", spec)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store scoped to the Spark application's lifetime."""
    return Store(spark, scratch_path(spark, "store"))
