"""Repeated joins against a large table that is shuffled only once, for iterative jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.hashing import bucket
from shelflens.operators.joins import lookup_join, get_shuffle_partitions
from shelflens.workspace import materialize

# For smaller tables, joining directly each time is faster than repartitioning and caching.
MIN_RESIDENT_ROWS = 1_000_000

JoinFn = Callable[[DataFrame], DataFrame]


@contextmanager
def resident_join(stored: DataFrame, key: str) -> Iterator[JoinFn]:
    """Yield a function that inner-joins ``stored``, whose rows must be distinct, to a table with one row per key.

    ``stored`` is cached in balanced partitions, so each call shuffles only the other table. A hot key, one with more
    than half a partition's rows, is salted into shards and its matching row is replicated to each. There are at most
    two hot keys per partition, which bounds their broadcast size. Partitions lost with an executor are recomputed
    from ``stored``. Neither table is broadcast, as that would send it through the driver on every call.
    """
    n_rows = stored.count()
    n_partitions = get_shuffle_partitions(stored)
    if n_rows <= MIN_RESIDENT_ROWS:
        yield lambda lookup_df: lookup_join(stored, lookup_df.hint("merge"), key)
        return

    n_shards = F.ceil(F.count("*") / math.ceil(n_rows / (2 * n_partitions))).alias(
        "_n_shards"
    )
    hot_keys = F.broadcast(
        materialize(stored.groupBy(key).agg(n_shards).filter(F.col("_n_shards") > 1))
    )
    shards_per_key = F.coalesce("_n_shards", F.lit(1))
    cached = (
        stored.join(hot_keys, key, "left")
        .select(
            *stored.columns, bucket(shards_per_key, *stored.columns).alias("_shard")
        )
        .repartition(n_partitions, key, "_shard")
        .sortWithinPartitions(key, "_shard")
        .persist()
    )

    def salted_join(lookup_df: DataFrame) -> DataFrame:
        shard_id = F.explode(F.sequence(F.lit(0), shards_per_key - 1)).alias("_shard")
        replicated = lookup_df.join(hot_keys, key, "left").select(
            *lookup_df.columns, shard_id
        )
        return cached.join(replicated.hint("merge"), [key, "_shard"]).drop("_shard")

    try:
        yield salted_join
    finally:
        cached.unpersist()
