"""Graph algorithms over ``nodes(node)`` and distinct ``edges(source, target)``.

Neighbours are accessed only through lookup joins and aggregations, so a hub's edges are never collected in one
task. Each iteration is materialized to shared storage, which truncates lineage and tolerates executor loss.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.aggregates import total
from shelflens.operators.joins import lookup_join, anti_join
from shelflens.operators.resident import JoinFn, resident_join
from shelflens.workspace import IterationState, materialize, materialize_and_observe

# Number of supersteps to run on the full graph before pruning finalized nodes.
FIRST_WAVES = 10

# Converts a superstep's incoming messages to ``(node, rank, value)`` candidates.
MessageFn = Callable[[DataFrame], DataFrame]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(F.inline(F.array(forward, backward)))
        .distinct()
    )


def send_messages(join_edges: JoinFn, values: DataFrame) -> DataFrame:
    """Send each node's ``values`` row along its edges. In the result, ``node`` is the receiver and ``source`` the sender."""
    return join_edges(values.withColumnRenamed("node", "source")).withColumnRenamed(
        "target", "node"
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank as ``(node, in_links, score)``. The scores of dangling nodes are redistributed uniformly."""
    edges = materialize(edges)
    endpoints = (
        nodes.select("node", F.lit(0).alias("out_links"), F.lit(0).alias("in_links"))
        .union(edges.select("source", F.lit(1), F.lit(0)))
        .union(edges.select("target", F.lit(0), F.lit(1)))
    )
    degree_sums = [F.sum(name).alias(name) for name in ("out_links", "in_links")]
    is_dangling = F.col("out_links") == 0
    degrees, (n_nodes, n_dangling) = materialize_and_observe(
        endpoints.groupBy("node").agg(*degree_sums),
        F.array(F.count("*"), F.count_if(is_dangling)),
    )
    n_nodes = max(n_nodes, 1)
    scores = degrees.withColumn("score", F.lit(1 / n_nodes))
    dangling_mass = n_dangling / n_nodes
    state = IterationState()
    with resident_join(edges, "source") as join_edges:
        for _ in range(n_iterations):
            contributions = send_messages(
                join_edges,
                scores.select(
                    "node", F.try_divide("score", "out_links").alias("share")
                ),
            )
            by_node = degrees.unionByName(
                contributions, allowMissingColumns=True
            ).groupBy("node")
            score = (1 - damping + damping * dangling_mass) / n_nodes + damping * total(
                "share"
            )
            scores, dangling_mass = state.advance(
                by_node.agg(*degree_sums, score.alias("score")),
                total(F.when(is_dangling, F.col("score"))),
            )
    return scores.drop("out_links")


def canonicalize_labels(members: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with its group's ``smallest`` node and ``size``."""
    groups = members.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup_join(members, groups, "label").drop("label")


def relabel(members: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Map the labels of ``(node, label)`` rows through ``parent_labels``, leaving unmatched labels unchanged."""
    label_mapping = parent_labels.select(
        F.col("node").alias("label"), F.col("label").alias("upper")
    )
    return lookup_join(members, label_mapping, "label", "left").select(
        "node", F.coalesce("upper", "label").alias("label")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` with one label per component, using randomised contraction (Bögeholz et al., 2020).

    Each iteration merges every node into the lowest-hash node of its neighbourhood. The graph shrinks by a constant
    factor each time, so even a long chain needs only a logarithmic number of progressively cheaper iterations.
    """
    levels = [nodes.select("node", F.col("node").alias("label"))]
    state = IterationState()
    edges, n_edges = state.advance(symmetrize_edges(edges), F.count("*"))
    while n_edges:
        endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(levels)), side).alias("draw"),
                F.col(side).alias("label"),
            )
            for side in ("source", "target")
        ]
        labels = edges.groupBy(F.col("source").alias("node")).agg(
            F.min(F.least(*endpoints))["label"].alias("label")
        )
        levels.append(materialize(labels))
        for side in ("source", "target"):
            edges = (
                lookup_join(edges, levels[-1].toDF(side, "label"), side)
                .drop(side)
                .withColumnRenamed("label", side)
            )
        contracted = edges.filter(F.col("source") != F.col("target")).distinct()
        edges, n_edges = state.advance(contracted, F.count("*"))

    labels = levels.pop()
    while levels:
        labels = relabel(levels.pop(), labels)
    return materialize(labels)


def _run_supersteps(
    edges: DataFrame, visited: DataFrame, message_fn: MessageFn, supersteps: range
) -> tuple[DataFrame, bool]:
    """Run the given supersteps and return the visited nodes and whether propagation converged."""
    state = IterationState()
    with resident_join(edges, "source") as join_edges:
        for superstep in supersteps:
            messages = send_messages(
                join_edges,
                visited.filter(F.col("wave") == superstep - 1).select("node", "value"),
            )
            updated = (
                visited.unionByName(
                    message_fn(messages).withColumn("wave", F.lit(superstep))
                )
                .groupBy("node")
                .agg(F.min(F.struct("wave", "rank", "value")).alias("best"))
                .select("node", "best.*")
            )
            visited, frontier_size = state.advance(
                updated, F.count_if(F.col("wave") == superstep)
            )
            if not frontier_size:
                return visited, True
    return visited, False


def _propagate(edges: DataFrame, seeds: DataFrame, message_fn: MessageFn) -> DataFrame:
    """Propagate ``(node, value)`` seeds breadth-first. Each node keeps the lowest ``(rank, value)`` from its first visit.

    The first supersteps reach most of the graph. Finalized nodes and their incoming edges are pruned periodically,
    so the many later supersteps along long chains operate on small tables.
    """
    edges = materialize(edges)
    supersteps = range(1, FIRST_WAVES + 1)
    finalized = []
    visited = materialize(
        seeds.select(
            "node",
            F.lit(0).alias("wave"),
            F.lit(0).cast("bigint").alias("rank"),
            "value",
        )
    )
    while True:
        visited, converged = _run_supersteps(edges, visited, message_fn, supersteps)
        if converged:
            return reduce(DataFrame.union, finalized, visited).drop("rank")
        edges = materialize(
            anti_join(edges, visited.withColumnRenamed("node", "target"), "target")
        )
        finalized.append(visited.filter(F.col("wave") < supersteps[-1]))
        visited = visited.filter(F.col("wave") == supersteps[-1])
        supersteps = range(supersteps.stop, 2 * supersteps.stop)


def shortest_paths_to(edges: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return ``(node, hops, next_node)`` for nodes that can reach a destination. Ties go to the smallest next node."""
    reversed_edges = edges.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    seeds = destinations.select(
        "node", F.lit(None).cast(destinations.schema["node"].dataType).alias("value")
    )

    def propose_next_hops(messages: DataFrame) -> DataFrame:
        return messages.select(
            "node", F.lit(0).alias("rank"), F.col("source").alias("value")
        )

    return _propagate(reversed_edges, seeds, propose_next_hops).toDF(
        "node", "hops", "next_node"
    )


def propagate_labels(edges: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Return ``(node, wave, label)``. Each superstep gives unlabelled nodes their most frequent incoming label (smallest on ties)."""

    def rank_labels(messages: DataFrame) -> DataFrame:
        return messages.groupBy("node", "value").agg((-F.count("*")).alias("rank"))

    return _propagate(
        edges, seed_labels.withColumnRenamed("label", "value"), rank_labels
    ).toDF("node", "wave", "label")


def bipartite_core(pairs: DataFrame, k: int) -> DataFrame:
    """Return the k-core: the largest subset of distinct two-column ``pairs`` where every value occurs at least ``k`` times."""
    state = IterationState()
    core, size = state.advance(pairs, F.count("*"))
    while True:
        pruned_core = core
        for side in pairs.columns:
            low_degree_nodes = (
                core.groupBy(side).count().filter(F.col("count") < k).select(side)
            )
            pruned_core = lookup_join(pruned_core, low_degree_nodes, side, "left_anti")
        core, new_size = state.advance(pruned_core, F.count("*"))
        if new_size in (size, 0):
            return core
        size = new_size
