"""As-of and time-range aggregations over events, without a range join.

Event and query timestamps are merged into one timeline of running totals per key. Each query is then an equi-join on
its timestamp, so the cost per key is the sum of its event and query counts rather than their product.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.aggregates import total
from shelflens.operators.joins import lookup_join
from shelflens.operators.ranking import running_totals
from shelflens.workspace import materialize

_TIMESTAMP = "_instant"


def _build_timeline(
    events: DataFrame, query_times: DataFrame, key: str, totals: Mapping[str, str]
) -> DataFrame:
    combined = events.unionByName(query_times, allowMissingColumns=True).dropna(
        subset=[key, _TIMESTAMP]
    )
    increments = combined.groupBy(key, _TIMESTAMP).agg(
        *[total(source).alias(source) for source in totals.values()]
    )
    return running_totals(increments, key, _TIMESTAMP, totals)


def totals_as_of(
    queries: DataFrame,
    query_time: Column,
    events: DataFrame,
    event_time: Column,
    key: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add to each query the ``sums`` over its key's events at or before ``query_time``, or 0 if there are none."""
    totals = {name: f"_{name}" for name in sums}
    amounts = [amount.alias(totals[name]) for name, amount in sums.items()]
    timestamped = queries.withColumn(_TIMESTAMP, F.unix_micros(query_time))
    timeline = _build_timeline(
        events.select(key, F.unix_micros(event_time).alias(_TIMESTAMP), *amounts),
        timestamped.select(key, _TIMESTAMP),
        key,
        totals,
    )
    joined = lookup_join(
        timestamped, timeline.select(key, _TIMESTAMP, *sums), [key, _TIMESTAMP], "left"
    )
    return joined.drop(_TIMESTAMP).fillna(0, list(sums))


def events_between(
    queries: DataFrame,
    start: Column,
    end: Column,
    events: DataFrame,
    event_time: Column,
    key: str,
) -> DataFrame:
    """Add ``n_events`` and ``first_event_at`` for each query's events from ``start`` to ``end`` inclusive."""
    ranges = queries.withColumns(
        {"_before": F.unix_micros(start) - 1, "_through": F.unix_micros(end)}
    )
    increments = events.select(
        key, F.unix_micros(event_time).alias(_TIMESTAMP), F.lit(1).alias("_here")
    )
    query_times = ranges.select(
        key, F.explode(F.array("_before", "_through")).alias(_TIMESTAMP)
    )
    timeline = materialize(
        _build_timeline(increments, query_times, key, {"_so_far": "_here"})
    )

    for bound in ("_before", "_through"):
        counts = timeline.select(
            key, F.col(_TIMESTAMP).alias(bound), F.col("_so_far").alias(f"_n{bound}")
        )
        ranges = lookup_join(ranges, counts, [key, bound], "left")
    # The first event in a range has the same number of preceding events as the start of the range.
    event_offsets = timeline.filter(F.col("_here") > 0).select(
        key, (F.col("_so_far") - F.col("_here")).alias("_n_before"), _TIMESTAMP
    )
    n_events = F.zeroifnull(F.col("_n_through") - F.col("_n_before"))
    return lookup_join(ranges, event_offsets, [key, "_n_before"], "left").select(
        *queries.columns,
        n_events.alias("n_events"),
        F.when(n_events > 0, F.timestamp_micros(_TIMESTAMP)).alias("first_event_at"),
    )
