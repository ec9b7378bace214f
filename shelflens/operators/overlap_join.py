"""Exact set-overlap self-joins using prefix filtering (Chaudhuri et al., 2006)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.candidates import (
    generate_candidate_pairs,
    filter_shared_signatures,
)
from shelflens.operators.joins import lookup_join, semi_join
from shelflens.operators.ranking import rank_within, top_k_per_group
from shelflens.workspace import materialize


def overlapping_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return ``(item_a, item_b, n_shared)`` for item pairs with at least ``min_shared`` common members.

    ``memberships`` must contain distinct, non-null ``(item, member)`` rows. Each item's suffix, its ``min_shared - 1``
    most frequent members, is excluded from candidate generation. A qualifying pair still shares a rarer prefix
    member, while the globally most frequent members never generate candidates. Suffix members are then counted
    with lookup joins, so the overlap counts are exact.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2: one common member would pair all items of each member"
        )
    member_counts = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("n_items"))
        .filter(F.col("n_items") > 1)
    )
    shared_memberships = materialize(lookup_join(memberships, member_counts, "member"))
    suffixes = materialize(
        top_k_per_group(
            shared_memberships,
            "item",
            [F.desc("n_items"), F.desc("member")],
            min_shared - 1,
        )
        .groupBy("item")
        .agg(
            F.collect_list("member").alias("held"),
            F.min(F.struct("n_items", "member")).alias("cut"),
        )
    )
    prefixes = lookup_join(shared_memberships, suffixes, "item").filter(
        F.struct("n_items", "member") < F.col("cut")
    )
    candidates = generate_candidate_pairs(
        materialize(
            filter_shared_signatures(
                prefixes.select(F.col("member").alias("signature"), "item")
            )
        )
    )
    pairs = candidates.groupBy("item_a", "item_b").agg(F.count("*").alias("n_shared"))

    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            suffixes.toDF(f"item_{side}", f"held_{side}", f"cut_{side}"),
            f"item_{side}",
        )
    # Any common members not yet counted are in the suffix of the item with the lower cutoff.
    a_has_lower_cutoff = F.col("cut_a") <= F.col("cut_b")
    probes = pairs.select(
        "item_a",
        "item_b",
        "n_shared",
        F.when(a_has_lower_cutoff, F.col("item_b"))
        .otherwise(F.col("item_a"))
        .alias("item"),
        F.when(a_has_lower_cutoff, F.col("held_a"))
        .otherwise(F.col("held_b"))
        .alias("held"),
    )
    membership_lookup = shared_memberships.select(
        "item", "member", F.lit(1).alias("found")
    )
    for position in range(min_shared - 1):
        probes = (
            lookup_join(
                probes.withColumn("member", F.get("held", position)),
                membership_lookup,
                ["item", "member"],
                "left",
            )
            .withColumn("n_shared", F.col("n_shared") + F.zeroifnull("found"))
            .filter(F.col("n_shared") >= position + 2)
            .drop("found")
        )
    return probes.select("item_a", "item_b", "n_shared")


def high_overlap_pairs(
    memberships: DataFrame, min_shared: int, min_overlap_ratio: float
) -> DataFrame:
    """Return ``(item_a, item_b)`` pairs sharing at least ``min_shared`` members and ``min_overlap_ratio`` of each set.

    ``memberships`` must contain distinct, non-null ``(item, member)`` rows with the item's ``size``. Members are ranked
    by ascending frequency. The rarest common member of a qualifying pair must be followed by enough members in both
    items, so only those prefix members generate candidates. Candidates are then verified by counting the full overlap.
    """
    member_counts = memberships.groupBy("member").agg(F.count("*").alias("spread"))
    ranked = materialize(
        rank_within(
            materialize(lookup_join(memberships, member_counts, "member")),
            "item",
            ["spread", "member"],
        )
    )
    n_remaining = (F.col("size") - F.col("rank") + 1).alias("left")
    prefixes = ranked.filter(
        n_remaining >= F.greatest(F.lit(min_shared), min_overlap_ratio * F.col("size"))
    )
    signatures = prefixes.select(
        F.col("member").alias("signature"), "item", "size", n_remaining
    )
    candidates = generate_candidate_pairs(
        materialize(filter_shared_signatures(signatures))
    )
    required_overlap = F.greatest(
        F.lit(min_shared), min_overlap_ratio * F.greatest("size_a", "size_b")
    )
    pairs = candidates.filter(F.least("left_a", "left_b") >= required_overlap).select(
        "item_a", "item_b", required_overlap.alias("needed")
    )
    probes = lookup_join(
        ranked.select(F.col("item").alias("item_a"), "member"),
        pairs.distinct(),
        "item_a",
    )
    common_members = semi_join(
        probes, ranked.withColumnRenamed("item", "item_b"), ["item_b", "member"]
    )
    overlap_counts = common_members.groupBy("item_a", "item_b", "needed").count()
    return overlap_counts.filter(F.col("count") >= F.col("needed")).select(
        "item_a", "item_b"
    )
