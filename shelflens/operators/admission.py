"""Deduplication of incoming batches for tables with a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.joins import lookup_join, find_existing_keys
from shelflens.workspace import materialize

DUPLICATE = "duplicate"


def assign_dedup_status(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    target: DataFrame,
    accepted: str,
    known: str = DUPLICATE,
) -> DataFrame:
    """Assign a deduplication status to rows whose ``status`` is null.

    The status is ``known`` if the key exists in ``target``, ``duplicate`` if another pending row with the same key
    sorts earlier by ``order_by``, and ``accepted`` otherwise. Null keys never conflict. Conflicts are detected from
    the key and ordering columns alone, so the wide rows are not shuffled as long as there are few conflicts.
    """
    batch = materialize(rows)
    pending_keys = (
        batch.filter(F.col("status").isNull())
        .select(key, F.struct(*order_by).alias("_first"))
        .dropna(subset=key)
    )
    existing_keys = find_existing_keys(pending_keys, target, key).withColumn(
        "_known", F.lit(True)
    )
    conflicts = (
        pending_keys.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.count("*").alias("_claims"),
            F.min("_first").alias("_first"),
            F.bool_or("_known").alias("_known"),
        )
        .filter(F.col("_claims") > 1)
    )
    dedup_status = (
        F.when(F.col("_known"), known)
        .when(F.struct(*order_by) > F.col("_first"), DUPLICATE)
        .otherwise(accepted)
    )
    with_status = lookup_join(batch, materialize(conflicts), key, "left").withColumn(
        "status", F.coalesce("status", dedup_status)
    )
    return with_status.select(*rows.columns)
