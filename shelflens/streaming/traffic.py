"""Streaming jobs that monitor site traffic from request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.analytics.traffic import extract_book_views, with_request_timestamp
from shelflens.functions.requests import is_server_error
from shelflens.jobs.tables import quarantine
from shelflens.operators.joins import semi_join
from shelflens.operators.ranking import top_k_per_group
from shelflens.sources.store import Store, TableSpec
from shelflens.streaming import runner
from shelflens.streaming.daily_tables import (
    daily_table_spec,
    to_epoch_day,
    build_day_partition_filter,
)

REQUEST_HEALTH = TableSpec(
    "request_health",
    "window_start timestamp, n_requests bigint, n_not_found bigint, n_server_errors bigint, error_share double",
    key=("window_start",),
)


class RequestHealth(runner.StreamJob):
    """Track request volume and server error rate per tumbling window."""

    streams = ("request_logs",)

    def __init__(self, store: Store, window: str = "5 minutes") -> None:
        super().__init__(store)
        self.window = window
        self.windows = store.table(REQUEST_HEALTH)

    def start(
        self, logs: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Upsert the windows updated by each batch, and quarantine rows with unparseable timestamps."""
        parsed_logs = with_request_timestamp(logs)
        response = F.col("response")
        window_stats = (
            parsed_logs.groupBy(
                F.window("requested_at", self.window)["start"].alias("window_start")
            )
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(response == "404").alias("n_not_found"),
                F.count_if(is_server_error(response)).alias("n_server_errors"),
            )
            .withColumn("error_share", F.col("n_server_errors") / F.col("n_requests"))
        )
        invalid_logs = parsed_logs.filter(F.col("requested_at").isNull()).withColumn(
            "status", F.lit("unreadable_time")
        )
        return [
            runner.upsert_streaming_aggregate(
                window_stats, self.store, self.windows, interval
            ),
            runner.start(
                invalid_logs, self.store, "unreadable_times", self._set_aside, interval
            ),
        ]

    def current(self) -> DataFrame:
        """Return one row per window with at least one request."""
        return self.windows.read()

    def _set_aside(self, invalid_logs: DataFrame, batch: str) -> None:
        quarantine(self.store, REQUEST_HEALTH.name, invalid_logs, "id", batch)


class TrendingBooks(runner.StreamJob):
    """Track the top ``k`` books by view count in each sliding window.

    View counts never decrease, so a window's top k is always a subset of its previous top k plus the top k of the
    updated counts. Counts are stored in a day-partitioned table instead of Spark's state store, which would have to
    retain every window indefinitely to accept late data.
    """

    streams = ("request_logs",)

    def __init__(
        self,
        store: Store,
        k: int = 5,
        window: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(store)
        self.k = k
        self.window = window
        self.slide = slide
        self.views = store.table(
            daily_table_spec(
                "trending_views",
                "window_start timestamp",
                "asin string",
                "n_views bigint",
            )
        )
        schema = "window_start timestamp, place int, asin string, n_views bigint"
        self.leaders = store.table(
            TableSpec("trending_books", schema, ("window_start",), self._merge)
        )

    def start(
        self, logs: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Store the top ``k`` books for the windows updated by each batch."""
        return [
            runner.start(
                extract_book_views(logs),
                self.store,
                self.leaders.spec.name,
                self._take,
                interval,
            )
        ]

    def current(self) -> DataFrame:
        """Return up to ``k`` rows per window with at least one view."""
        return self.leaders.read()

    def _take(self, views: DataFrame, batch: str) -> None:
        window_start = F.window("viewed_at", self.window, self.slide)["start"]
        key_columns = ["window_start", "asin"]
        counts = views.groupBy(window_start.alias("window_start"), "asin").agg(
            F.count("*").alias("n_views")
        )
        self.views.append(counts.select("*", to_epoch_day("window_start")), batch)
        batch_counts = self.views.read_batch(batch)
        affected_counts = semi_join(
            self.views.read().filter(
                build_day_partition_filter(batch_counts, "window_start")
            ),
            batch_counts,
            key_columns,
        )
        self.leaders.append(
            self._rank(
                affected_counts.groupBy(*key_columns).agg(
                    F.sum("n_views").alias("n_views")
                )
            ),
            batch,
        )
        for table in (self.views, self.leaders):
            table.compact(runner.MAX_COMMITS)

    def _rank(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts, "window_start", [F.desc("n_views"), "asin"], self.k
        )

    def _merge(self, candidates: DataFrame) -> DataFrame:
        return self._rank(
            candidates.groupBy("window_start", "asin").agg(
                F.max("n_views").alias("n_views")
            )
        )
