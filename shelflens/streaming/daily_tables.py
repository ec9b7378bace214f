"""Stream history tables, partitioned by day so that each micro-batch reads only the partitions it needs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.times import SECONDS_PER_DAY, time_bucket_index
from shelflens.operators.joins import anti_join, find_existing_keys
from shelflens.sources.store import Store, TableSpec
from shelflens.streaming import runner
from shelflens.workspace import materialize


def to_epoch_day(time_col: str) -> Column:
    """Return the ``epoch_day`` partition column: the timestamp's UTC day, counted from the Unix epoch."""
    return time_bucket_index(time_col, SECONDS_PER_DAY).alias("epoch_day")


def build_day_partition_filter(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter for the day partitions within ``margin`` of a batch's timestamps.

    Only distinct days are collected to the driver, so their number is bounded by the date range.
    """
    margin_days = math.ceil(margin / timedelta(days=1))
    days = [
        day
        for (day,) in df.select(to_epoch_day(time_col)).dropna().distinct().collect()
    ]
    return F.col("epoch_day").isin(
        sorted(
            {
                day + offset
                for day in days
                for offset in range(-margin_days, margin_days + 1)
            }
        )
    )


def daily_table_spec(name: str, *columns: str) -> TableSpec:
    """Return a table spec with the given columns, partitioned by ``epoch_day`` (see :func:`to_epoch_day`)."""
    return TableSpec(
        name, ", ".join([*columns, "epoch_day bigint"]), partition_by=("epoch_day",)
    )


class IngestedSubmissions:
    """A deduplicated table of the submissions a job has ingested. ``more`` defines additional columns to store."""

    def __init__(self, store: Store, name: str, *more: str) -> None:
        self.table = store.table(
            daily_table_spec(
                name, "submission_id bigint", "received_at timestamp", *more
            )
        )
        self.columns = self.table.schema.fieldNames()[:-1]

    def admit(self, submissions: DataFrame, batch: str) -> DataFrame:
        """Store and return the submissions not seen in earlier batches. Retrying a batch returns the same rows."""
        if not self.table.has(batch):
            deduplicated = materialize(
                submissions.select(*self.columns).dropDuplicates(["submission_id"])
            )
            existing_keys = find_existing_keys(
                deduplicated,
                self.read(build_day_partition_filter(deduplicated, "received_at")),
                "submission_id",
            )
            self.table.append(
                anti_join(deduplicated, existing_keys, "submission_id").select(
                    "*", to_epoch_day("received_at")
                ),
                batch,
            )
        self.table.compact(runner.MAX_COMMITS)
        return self.table.read_batch(batch).select(*self.columns)

    def read(self, partition_filter: Column) -> DataFrame:
        """Read the submissions that match a filter from :func:`build_day_partition_filter`."""
        return self.table.read().filter(partition_filter).select(*self.columns)
