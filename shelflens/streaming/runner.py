"""Base class and shared helpers for streaming jobs.

Each job checkpoints to its store and tags writes with the micro-batch id, so replaying a batch after a restart
is idempotent. No job sets a watermark, so late data is never dropped. With a trigger ``interval`` such as
``"1 minute"`` a job keeps running; without one it processes the available data and stops.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelflens.sources.store import Store, StoredTable
from shelflens.sources.tables import read_tables, stream_table
from shelflens.workspace import temporary_scratch

# Compact a sink table once a read spans more than this many commits.
MAX_COMMITS = 32

BatchHandler = Callable[[DataFrame, str], None]


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in a store.

    ``streams`` names the tables passed to :meth:`start`, and ``static`` names those passed to the constructor.
    """

    streams: tuple[str, ...]
    static: tuple[str, ...] = ()

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries, resuming from the store's checkpoint if there is one."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result for all data processed so far."""


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch)`` per micro-batch. Aggregations emit only updated rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(store.spark):
            handler(batch_df, f"{name}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.checkpoint(name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def upsert(table: StoredTable, changed: DataFrame, batch: str) -> None:
    """Upsert the changed rows of a streaming aggregation into ``table``."""
    if table.has(batch):
        # Force evaluation of the replayed batch; otherwise Spark won't update the aggregation state.
        changed.write.format("noop").mode("append").save()
    table.append(changed, batch)
    table.compact(MAX_COMMITS)


def upsert_streaming_aggregate(
    aggregated: DataFrame, store: Store, table: StoredTable, interval: str | None
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation into a stored table."""
    return start(aggregated, store, table.spec.name, partial(upsert, table), interval)


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def run_stream_job(
    kind: type[StreamJob],
    store: Store,
    data_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Run a job of class ``kind`` on the tables in ``data_dir`` until it terminates, and return the job."""
    job = kind(store, *read_tables(store.spark, data_dir, *kind.static))
    streams = [
        stream_table(store.spark, data_dir, name, files_per_batch)
        for name in kind.streams
    ]
    await_queries(job.start(*streams, interval=interval))
    return job
