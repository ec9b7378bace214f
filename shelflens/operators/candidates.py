"""Candidate generation for similarity joins: pair items that share a selective signature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.hashing import bucket
from shelflens.operators.joins import lookup_join, get_shuffle_partitions

TILE_ITEMS = 512


def filter_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Filter distinct ``(signature, item)`` rows to signatures shared by multiple items, and add ``n_items``."""
    counts = signatures.groupBy("signature").agg(F.count("*").alias("n_items"))
    return lookup_join(signatures, counts.filter(F.col("n_items") > 1), "signature")


def generate_candidate_pairs(
    shared_signatures: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return one row per item pair and shared signature, with ``item_a < item_b``.

    Takes the output of :func:`filter_shared_signatures`. Extra columns are returned for both items, suffixed ``_a``
    and ``_b``. The items of a frequent signature are split into tiles that are joined in separate tasks, so hot
    signatures neither overload a task nor need to be dropped.
    """
    payload_cols = [
        name
        for name in shared_signatures.columns
        if name not in ("signature", "n_items")
    ]
    n_tiles = F.ceil(F.col("n_items") / tile_items)
    join_keys = ["signature", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        tiled = shared_signatures.select(
            "signature",
            bucket(n_tiles, "item").alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias(f"tile_{other_side}"),
            *[F.col(name).alias(f"{name}_{side}") for name in payload_cols],
        )
        # The join fans out, so its partitions must not be coalesced based on their small input size.
        return tiled.repartition(get_shuffle_partitions(shared_signatures), *join_keys)

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return pairs.filter(F.col("item_a") < F.col("item_b")).drop(*join_keys)
