"""Community detection by label propagation under a modularity constraint (Barber and Clark, 2009)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.aggregates import total
from shelflens.functions.hashing import hash_to_uniform
from shelflens.operators.graph import relabel, send_messages
from shelflens.operators.joins import lookup_join
from shelflens.operators.resident import JoinFn, resident_join
from shelflens.workspace import materialize_and_observe

# Fully synchronous updates would make neighbouring labels oscillate. In the first sweep a node may only
# join a larger community; in later sweeps only this fraction of the nodes may move.
_MOVE_FRACTION = 0.75
# Gains are rounded to half an edge, with ties going to the larger community. This halves the number of sweeps.
_GAIN_STEP = 0.5


def _move_nodes(
    join_edges: JoinFn, members: DataFrame, volume: int, sweep: int
) -> DataFrame:
    """Return the updated ``(node, degree, label)`` and ``fit``, each node's modularity contribution before the move."""
    candidates = (
        send_messages(join_edges, members.select("node", "label"))
        .select("node", "label", F.lit(1).alias("links"))
        .union(members.select("node", "label", F.lit(0)))
        .groupBy("node", "label")
        .agg(F.sum("links").alias("links"))
    )
    candidates = lookup_join(
        candidates,
        members.select("node", "degree", F.col("label").alias("own")),
        "node",
    )
    candidates = lookup_join(
        candidates,
        members.groupBy("label").agg(F.sum("degree").alias("volume")),
        "label",
    )

    is_current = F.col("label") == F.col("own")
    degree_fraction = F.col("degree") / volume
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.rint((F.col("links") - degree_fraction * volume_without_node) / _GAIN_STEP)
    best_label = F.max(F.struct(gain, "volume", "label"))["label"]
    contribution = (
        F.sum(F.when(is_current, F.col("links") - degree_fraction * F.col("volume")))
        / volume
    )
    if sweep == 0:
        can_move = F.struct("volume", "label") > F.struct(
            F.col("degree").alias("volume"), F.col("own").alias("label")
        )
    else:
        can_move = hash_to_uniform(F.lit(sweep), "node") < _MOVE_FRACTION
    return (
        candidates.filter(is_current | can_move)
        .groupBy("node", "degree")
        .agg(best_label.alias("label"), contribution.alias("fit"))
    )


def find_communities(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 0.02, max_sweeps: int = 200
) -> DataFrame:
    """Return ``(node, label)`` communities from materialized, symmetric edges. Isolated nodes form singletons.

    Iterates until the relative modularity gain of a sweep is within ``tolerance``. Raises ``RuntimeError`` if
    the algorithm has not converged after ``max_sweeps``.
    """
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("degree")
    )
    members, volume = materialize_and_observe(
        degrees.withColumn("label", F.col("node")), total("degree")
    )
    best_members, best_modularity = members, -1.0
    with resident_join(edges, "source") as join_edges:
        for sweep in count() if volume else ():
            if sweep == max_sweeps:
                raise RuntimeError(
                    f"The communities still change after {max_sweeps} sweeps"
                )
            updated, modularity = materialize_and_observe(
                _move_nodes(join_edges, members, volume, sweep), F.sum("fit")
            )
            improvement = modularity - best_modularity
            if improvement > 0:
                best_members, best_modularity = members, modularity
            if modularity >= 0 and improvement <= tolerance * modularity:
                break
            members = updated
    return relabel(nodes.select("node", F.col("node").alias("label")), best_members)
