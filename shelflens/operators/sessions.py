"""Gap-based sessionization of time spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.times import MICROS_PER_SECOND, time_bucket_index


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's ``(started_at, ended_at)`` spans that are at most ``gap_seconds`` apart, summing ``sum_cols``.

    Spans that start in the same time bucket of ``gap_seconds`` always share a session, so they are pre-aggregated.
    The window then processes at most one row per bucket, however many spans a key has. Merging incrementally
    gives the same result as merging all spans at once.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    window = Window.partitionBy(key).orderBy("slot")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(prev_max_end)
    return (
        spans.groupBy(key, time_bucket_index("started_at", gap_seconds).alias("slot"))
        .agg(*agg_exprs)
        .withColumn("opens", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn(
            "session",
            F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
