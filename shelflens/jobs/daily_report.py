"""Daily report of traffic and submissions, partitioned by day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.traffic import ACTIVITY_COUNTS, daily_activity
from shelflens.sources.store import Store, TableSpec

DAILY_ACTIVITY = TableSpec(
    "daily_activity",
    ", ".join(["activity_day date", *[f"{name} bigint" for name in ACTIVITY_COUNTS]]),
    key=("activity_day",),
    partition_by=("activity_day",),
)


def publish_daily_report(
    store: Store,
    logs: DataFrame,
    review_submissions: DataFrame,
    book_submissions: DataFrame,
    batch: str,
    days: Collection[date] | None = None,
) -> None:
    """Compute and upsert metrics for ``days`` (default: all days with activity), leaving other days unchanged."""
    activity = daily_activity(logs, review_submissions, book_submissions, days)
    if days:
        # Write zeros for requested days with no activity, to supersede values from an earlier run.
        requested_days = store.spark.range(1).select(
            F.explode(F.lit(sorted(set(days)))).alias("activity_day")
        )
        activity = requested_days.join(activity, "activity_day", "left").fillna(0)
    store.table(DAILY_ACTIVITY).append(activity, batch)


def current(store: Store) -> DataFrame:
    """Return the latest metrics for each day with activity."""
    return store.table(DAILY_ACTIVITY).read().filter(F.greatest(*ACTIVITY_COUNTS) > 0)
