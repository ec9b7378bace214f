"""Connected components for near-duplicate graphs, which are large and dense with mostly partition-local edges."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.graph import connected_components, relabel
from shelflens.workspace import materialize_and_observe

TASK_LINKS = 1_000_000


def _label_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its partition-local component, using hooking and pointer jumping."""
    if not (
        edges := [np.array([batch["source"], batch["target"]]) for batch in batches]
    ):
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each node in a bounded-degree graph of 64-bit ``(source, target)`` edges.

    Each task first computes local components over about :data:`TASK_LINKS` edges. The edges are not shuffled first,
    since the near-duplicate search already colocates each cluster's edges. Only nodes that appear in multiple
    partitions connect the local components, so the general iterative algorithm runs on a much smaller graph.
    """
    materialized, n_edges = materialize_and_observe(edges, F.count("*"))
    coalesced = materialized.coalesce(max(math.ceil(n_edges / TASK_LINKS), 1))
    labels_by_node = coalesced.mapInArrow(
        _label_partition_components, "node bigint, label bigint"
    ).groupBy("node")
    node_labels, n_boundary_nodes = materialize_and_observe(
        labels_by_node.agg(
            F.min("label").alias("label"), F.collect_list("label").alias("labels")
        ),
        F.count_if(F.size("labels") > 1),
    )
    if not n_boundary_nodes:
        return node_labels.drop("labels")
    label_edges = node_labels.select(
        F.col("label").alias("source"), F.explode("labels").alias("target")
    )
    return relabel(
        node_labels,
        connected_components(
            label_edges.select(F.col("target").alias("node")).distinct(), label_edges
        ),
    )
