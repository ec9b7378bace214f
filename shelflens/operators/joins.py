"""Joins between a large DataFrame and a lookup table with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.names import quote_identifier
from shelflens.workspace import materialize_and_observe

BROADCAST_BYTES = 32 * 1024 * 1024

_ROUTE = "_route"
_FIELD_BYTES = 12


def as_key_list(keys: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for shuffles whose partitions must not be coalesced."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within the auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def partition_by_block(rows: DataFrame, block: Column, n_blocks: int) -> DataFrame:
    """Add a ``block`` column, an ID below ``n_blocks``, and repartition to one partition per block.

    DataFrames with the same number of blocks can be joined and grouped without another shuffle if ``block`` is a key.
    """
    return rows.withColumn("block", block.cast("int")).repartitionById(
        n_blocks, "block"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``table``, tolerating key skew in ``rows``.

    Adaptive query execution broadcasts ``table`` if it is small at runtime, and otherwise splits skewed partitions
    across tasks. It can only do the latter if neither of the join's shuffles is shared, which fails for a plain join
    whenever an adjacent aggregation or join uses the same key. Adding a hash of the key to the join keys gives
    this join a partitioning that no other operator shares.
    """
    keys = as_key_list(on)
    key_hash = F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    joined = rows.withColumn(_ROUTE, key_hash).join(
        table.withColumn(_ROUTE, key_hash), [_ROUTE, *keys], how
    )
    return joined.select(
        *[
            quote_identifier(name)
            for name in dict.fromkeys(rows.columns + joined.columns)
            if name != _ROUTE
        ]
    )


def hot_cold_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    is_hot: Column,
    value: str | None = None,
) -> DataFrame:
    """Inner-join ``rows`` to ``table``, shuffling only rows with cold keys at the cost of scanning ``rows`` twice.

    The rows of ``table`` that match ``is_hot`` are broadcast, so the predicate must bound their size.
    When looking up a single column that is never null, pass it as ``value`` so both scans reuse one broadcast.
    """
    materialized, n_cold = materialize_and_observe(table, F.count_if(~is_hot))
    hot_table = F.broadcast(materialized.filter(is_hot))
    joined = rows.join(hot_table, key).select(
        *dict.fromkeys(rows.columns + table.columns)
    )
    if not n_cold:
        return joined
    # An anti join needs only the keys, so Spark builds a second, narrower broadcast for it.
    cold_rows = (
        rows.join(hot_table, key, "left").filter(F.col(value).isNull())
        if value
        else rows.join(hot_table, key, "left_anti")
    )
    return joined.unionByName(
        lookup_join(cold_rows.select(*rows.columns), materialized.filter(~is_hot), key)
    )


def last_cold_band(table: DataFrame) -> int:
    """Return the lowest ``band``, or -1, above which a materialized table's rows fit in about :data:`BROADCAST_BYTES`.

    Bands are small non-negative integers, such as log-scaled counts. One size per band is collected to the driver.
    """
    field_sizes = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + _FIELD_BYTES
        for name in table.columns
    ]
    remaining_bytes = BROADCAST_BYTES
    for band, n_bytes in sorted(
        table.groupBy("band").agg(F.sum(sum(field_sizes))).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - n_bytes) < 0:
            return band
    return -1


def semi_join(rows: DataFrame, known: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``known``, which may contain duplicate keys."""
    return lookup_join(rows, known.select(*as_key_list(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, known: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``known``."""
    return lookup_join(rows, known.select(*as_key_list(on)).distinct(), on, "left_anti")


def flag_matches(
    rows: DataFrame, known: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key exists in ``known``."""
    flagged_keys = (
        known.select(*as_key_list(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup_join(rows, flagged_keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def find_existing_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the batch keys that already exist in the much larger ``target``, which is not shuffled if the batch is small."""
    return semi_join(target.select(key), batch, key)
