"""Cosine similarity self-join of sparse vectors, using prefix filtering with norm bounds (Anastasiu and Karypis, 2014).

Features are grouped into *bands* by increasing document frequency. An item's *tail* is the longest suffix of bands
whose norm is below the threshold. Two items that share only tail features cannot reach the threshold, so tails, which
contain the most frequent features, are excluded from candidate generation. The rest of a candidate pair's dot product
is bounded by the residual norms, and is computed only for the few pairs that pass this bound. There are no false
negatives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.hashing import bucket
from shelflens.operators.candidates import (
    generate_candidate_pairs,
    filter_shared_signatures,
)
from shelflens.operators.joins import (
    partition_by_block,
    last_cold_band,
    lookup_join,
    get_shuffle_partitions,
)
from shelflens.workspace import materialize, materialize_and_observe

_BLOCK_ENTRIES = 500_000
_HOME_PAIRS = 2000
_BANDS_PER_DOUBLING = 4
# Prevents floating-point error from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9


def _band_profiles(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the residual norm (``beyond``) for each item and prefix band, along with item-level statistics.

    An item has at most a few hundred bands regardless of its feature count, which bounds the window partition size.
    """
    item_window = Window.partitionBy("item")
    suffix_window = item_window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_mass = F.sum("mass").over(item_window)
    suffix_mass = F.coalesce(F.sum("mass").over(suffix_window), F.lit(0.0))
    return (
        entries.groupBy("item", "band")
        .agg(
            F.sum(F.col("weight") * F.col("weight")).alias("mass"),
            F.count("*").alias("size"),
        )
        .select(
            "item",
            "band",
            F.sum("size").over(item_window).alias("size"),
            F.sqrt(total_mass).alias("norm"),
            F.sqrt(suffix_mass / total_mass).alias("beyond"),
            F.sqrt((suffix_mass + F.col("mass")) / total_mass).alias("onwards"),
        )
        .filter(F.col("onwards") >= threshold - _EPSILON)
        .withColumns(
            {
                "last_band": F.max("band").over(item_window),
                "tail": F.min("beyond").over(item_window),
            }
        )
        .drop("onwards")
    )


def _generate_candidates(shared_signatures: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that could reach the threshold, with their partial cosine up to ``last_band`` as ``seen``."""
    a_ends_first = F.col("last_band_a") <= F.col("last_band_b")
    residual_bound = F.when(
        a_ends_first, F.col("tail_a") * F.col("beyond_b")
    ).otherwise(F.col("tail_b") * F.col("beyond_a"))
    return (
        generate_candidate_pairs(shared_signatures)
        .groupBy("item_a", "item_b")
        .agg(
            F.sum(F.col("weight_a") * F.col("weight_b")).alias("seen"),
            F.min(F.least("last_band_a", "last_band_b")).alias("last_band"),
            F.min(residual_bound).alias("unseen"),
        )
        .filter(F.col("seen") + F.col("unseen") >= threshold - _EPSILON)
    )


def _prune_candidates(
    pairs: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Prune pairs using both residual norms after ``last_band``, and make the item with fewer features the ``probe``."""
    item_stats = profiles.groupBy("item").agg(
        F.max("size"), F.max("norm"), F.collect_list(F.struct("band", "beyond"))
    )
    residual_norm = F.array_min(
        F.filter("steps", lambda step: step["band"] <= F.col("last_band"))["beyond"]
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_stats.toDF(f"item_{side}", f"size_{side}", f"norm_{side}", "steps"),
            f"item_{side}",
        )
        pairs = pairs.withColumn(
            f"rest_{side}", F.coalesce(residual_norm, F.lit(1.0))
        ).drop("steps")
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    return pairs.filter(
        F.col("seen") + F.col("rest_a") * F.col("rest_b") >= threshold - _EPSILON
    ).select(
        F.when(a_is_smaller, F.col("item_a")).otherwise(F.col("item_b")).alias("probe"),
        F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
        (F.col("norm_a") * F.col("norm_b")).alias("norms"),
        "seen",
        "last_band",
    )


def _filter_prefix_entries(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the prefix entries. High-frequency bands have most entries but few profiles, so those profiles are broadcast."""
    join_keys = ["item", "band"]
    is_hot = F.col("band") > last_cold_band(profiles)
    hot_entries = entries.filter(is_hot).join(
        F.broadcast(profiles.filter(is_hot)), join_keys
    )
    return hot_entries.unionByName(
        lookup_join(entries.filter(~is_hot), profiles.filter(~is_hot), join_keys)
    )


def _assign_pair_blocks(pairs: DataFrame) -> DataFrame:
    """Assign each pair a partition key, ``home``, based on the smallest item among its probe and the probe's candidates.

    Similar items usually share a key, so they are shuffled once for all their pairs. Keys with too many pairs are salted.
    """
    endpoints = pairs.select(
        F.explode(F.array("probe", "item")).alias("end"),
        F.least("probe", "item").alias("first"),
    )
    pairs = lookup_join(
        pairs,
        endpoints.groupBy("end").agg(F.min("first")).toDF("probe", "first"),
        "probe",
    )
    n_salts = F.ceil(F.count("*") / _HOME_PAIRS).alias("n_homes")
    partition_key = F.xxhash64("first", bucket(F.col("n_homes"), "probe", "item"))
    return (
        lookup_join(pairs, pairs.groupBy("first").agg(n_salts), "first")
        .withColumn("home", partition_key)
        .drop("first", "n_homes")
    )


def _compute_exact_cosines(
    pairs: DataFrame,
    vectors: DataFrame,
    derived: dict[str, Column],
    profiles: DataFrame,
) -> DataFrame:
    """Compute exact cosines by joining the probe's remaining features to the other item's within the pair's block."""
    assignments = pairs.select(
        "home", F.explode(F.array("probe", "item")).alias("item")
    ).distinct()
    with_sizes = lookup_join(
        assignments, profiles.select("item", "size").distinct(), "item"
    )
    assignments, n_entries = materialize_and_observe(
        with_sizes, F.zeroifnull(F.sum("size"))
    )
    n_blocks = max(
        get_shuffle_partitions(vectors), math.ceil(n_entries / _BLOCK_ENTRIES)
    )
    block = bucket(n_blocks, "home").alias("block")
    replicated = lookup_join(
        vectors,
        assignments.select("item", block).distinct().hint("shuffle_hash"),
        "item",
    )
    entries = (
        partition_by_block(
            replicated.filter(F.col("doc_freq") > 1), F.col("block"), n_blocks
        )
        .withColumns(derived)
        .drop("doc_freq")
    )
    probes = entries.withColumnsRenamed({"item": "probe", "weight": "probe_weight"})
    suffix_matches = (
        probes.join(
            partition_by_block(pairs, block, n_blocks).hint("shuffle_hash"),
            ["block", "probe"],
        )
        .filter(F.col("band") > F.col("last_band"))
        .join(entries.hint("shuffle_hash"), ["block", "item", "feature", "band"])
    )
    return (
        suffix_matches.select(
            "probe",
            "item",
            (F.col("probe_weight") * F.col("weight") / F.col("norms")).alias("part"),
        )
        .union(pairs.select("probe", "item", "seen"))
        .groupBy(
            F.least("probe", "item").alias("item_a"),
            F.greatest("probe", "item").alias("item_b"),
        )
        .agg(F.least(F.sum("part"), F.lit(1.0)).alias("cosine"))
    )


def similar_pairs(
    vectors: DataFrame, threshold: float, scale: Column | float = 1.0
) -> DataFrame:
    """Return ``(item_a, item_b, cosine)`` for pairs whose exact cosine is at least ``threshold``, which must be positive.

    ``vectors`` has one row per ``(item, feature)`` with its ``weight`` and the feature's ``doc_freq``. Weights are
    multiplied by ``scale``, an expression over ``doc_freq``, only at the point of use, because raw counts are much
    cheaper to store and shuffle.
    """
    # A nullable band would add a null filter to one side of a self-join, preventing shuffle reuse between the sides.
    band = F.coalesce(F.floor(F.log2("doc_freq") * _BANDS_PER_DOUBLING), F.lit(0))
    derived = {"weight": F.col("weight") * scale, "band": band}
    raw_entries = materialize(
        vectors.filter(derived["weight"] != 0).select(
            "item", "feature", "weight", "doc_freq"
        )
    )
    entries = raw_entries.withColumns(derived)
    profiles = materialize(_band_profiles(entries, threshold))
    signatures = _filter_prefix_entries(
        entries.filter(F.col("band") > 0), profiles
    ).select(
        F.col("feature").alias("signature"),
        "item",
        (F.col("weight") / F.col("norm")).alias("weight"),
        "beyond",
        "last_band",
        "tail",
    )
    pairs = _generate_candidates(
        materialize(filter_shared_signatures(materialize(signatures))), threshold
    )
    pairs = materialize(
        _assign_pair_blocks(materialize(_prune_candidates(pairs, profiles, threshold)))
    )
    return _compute_exact_cosines(pairs, raw_entries, derived, profiles).filter(
        F.col("cosine") >= threshold
    )
