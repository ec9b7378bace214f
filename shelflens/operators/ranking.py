"""Top-k, row numbering and running totals that avoid shuffling a whole table or group to a single task."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.operators.joins import as_key_list, lookup_join
from shelflens.workspace import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"
_SERIAL = "_serial"
_RANK = "_place"


def score_sort_key(score_col: str, decimals: int = 12) -> Column:
    """Return a rounded sort key for a computed score, so that floating-point error doesn't break ties."""
    return F.rint(F.col(score_col) * 10.0**decimals)


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with a leading ``place`` column. Only those rows are ranked."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``rank_col``.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit before the shuffle
    as well, so each task shuffles at most ``k`` rows of a hot key.
    """
    window = Window.partitionBy(*as_key_list(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def first_per_key(
    df: DataFrame, keys: str | Sequence[str], order_by: Order
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1, _RANK).drop(_RANK)


def number_rows(df: DataFrame, order_by: Order, output_col: str = "place") -> DataFrame:
    """Assign consecutive global row numbers starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary row per
    partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _SERIAL: F.monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(position_cols))
    partition_stats = sorted(
        partitioned.groupBy(_SLICE).agg(F.min(_SERIAL), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for (partition_id, min_row_id, _), start in zip(
        partition_stats, accumulate((size for _, _, size in partition_stats), initial=1)
    ):
        offsets[partition_id] = start - min_row_id
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col(_SLICE)]
    return partitioned.withColumn(output_col, F.col(_SERIAL) + offset).drop(
        _SLICE, _SERIAL
    )


def nearby_pairs(
    df: DataFrame, key: str, order_by: Order, value_col: str, max_distance: int
) -> DataFrame:
    """Return ``(first, second)`` value pairs for each row and the next ``max_distance`` rows with the same key.

    Self-joins on row numbers assigned by ``order_by``, which gives the same pairs as a window for groups of any size.
    """
    numbered = number_rows(df, [key, *order_by], _RANK)
    following_rank = F.explode(
        F.sequence(F.col(_RANK) + 1, F.col(_RANK) + max_distance)
    ).alias(_RANK)
    probes = numbered.select(key, following_rank, F.col(value_col).alias("first"))
    return probes.join(
        numbered.select(key, _RANK, F.col(value_col).alias("second")), [key, _RANK]
    ).drop(key, _RANK)


def rank_within(
    df: DataFrame, key: str, order_by: Order, output_col: str = "rank"
) -> DataFrame:
    """Rank rows from 1 within each non-null key, for groups of any size. ``order_by`` must have no ties."""
    numbered = number_rows(df, [key, *order_by], output_col)
    key_offsets = numbered.groupBy(key).agg((F.min(output_col) - 1).alias(_RANK))
    return (
        lookup_join(numbered, key_offsets, key)
        .withColumn(output_col, F.col(output_col) - F.col(_RANK))
        .drop(_RANK)
    )


def running_totals(
    df: DataFrame, key: str, order_col: str, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums per non-null key, including the current row.

    ``sum_cols`` maps each output column to the column it sums; ``order_col`` must be unique within a key. Range
    partitioning splits hot keys evenly. Each partition is summed locally, then offset by the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(key, order_col).withColumn(_SLICE, F.spark_partition_id())
    )
    partial_sums = partitioned.groupBy(key, _SLICE).agg(
        *[F.sum(source).alias(name) for name, source in sum_cols.items()]
    )
    key_window = Window.partitionBy(key).orderBy(_SLICE)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partial_sums.withColumn(_RANK, F.row_number().over(key_window))
        .withColumns({name: F.sum(name).over(preceding_window) for name in sum_cols})
        .filter(F.col(_RANK) > 1)
        .drop(_RANK)
    )
    cumulative_window = (
        Window.partitionBy(key, _SLICE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    return (
        partitioned.join(F.broadcast(offsets), [key, _SLICE], "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.sum(source).over(cumulative_window)
                for name, source in sum_cols.items()
            }
        )
        .drop(_SLICE)
    )


def value_ranks(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """For each key and distinct value, count the rows with an equal (``n_equal``) and a lower (``n_below``) value."""
    histogram = df.groupBy(key, value_col).agg(F.count("*").alias("n_equal"))
    ranked = running_totals(histogram, key, value_col, {"n_below": "n_equal"})
    return ranked.withColumn("n_below", F.col("n_below") - F.col("n_equal"))


def exact_medians(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of non-null values per key. Unlike ``median``, this never buffers a group in one task."""
    ranks = value_ranks(df.filter(F.col(value_col).isNotNull()), key, value_col)
    group_sizes = df.groupBy(key).agg(F.count(value_col).alias("n_values"))
    contains_midpoint = (F.col("n_values") / 2).between(
        F.col("n_below"), F.col("n_below") + F.col("n_equal")
    )
    return (
        lookup_join(ranks, group_sizes, key)
        .filter(contains_midpoint)
        .groupBy(key)
        .agg(F.avg(value_col).alias(output_col))
    )
