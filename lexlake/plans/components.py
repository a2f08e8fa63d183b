"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from lexlake.plans.joins import lookup
from lexlake.plans.scratch import materialize
from lexlake.plans.tasks import stream_batches

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for an undirected graph of bigint ``(node, neighbour)`` edges.

    Each iteration splits the edges into partitions of bounded size, maps every node to a leader (the lowest-hash node
    reachable within any single partition), and contracts the graph to those leaders. The expected number of iterations
    is at most logarithmic in the size of the largest component, regardless of its shape. Each component is labelled
    with one of its node IDs. Nodes that have only self-loops are excluded.
    """
    return _contract_graph(edges, seed=0)


def _contract_graph(raw_edges: DataFrame, seed: int) -> DataFrame:
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    edges = materialize(
        raw_edges.filter("node != neighbour").select(*endpoints).distinct()
    )
    num_partitions = edges.count() // LINKS_PER_TASK + 1
    hashed = edges.repartition(num_partitions).selectExpr(
        "*", f"xxhash64({seed}, node)", f"xxhash64({seed}, neighbour)"
    )
    local_leaders = stream_batches(
        hashed, _find_local_leaders, "node bigint, leader bigint, priority bigint"
    )
    if num_partitions == 1:
        return local_leaders.selectExpr("node", "leader AS component")

    leaders = materialize(
        local_leaders.groupBy("node").agg(min_by("leader", "priority").alias("leader"))
    )
    labels = _contract_graph(
        _relabel_and_reverse_edges(_relabel_and_reverse_edges(edges, leaders), leaders),
        seed + 1,
    )
    resolved = lookup(leaders, labels.withColumnRenamed("node", "leader"), ["leader"])
    return resolved.select("node", coalesce("component", "leader").alias("component"))


def _find_local_leaders(
    batches: Iterator[list[pa.Array]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a partition's nodes, the lowest-hash node reachable from each within the partition, and that hash."""
    columns = [np.concatenate(chunks) for chunks in zip(*batches)]
    if not columns:
        return
    nodes, first_indices, endpoints = np.unique(
        np.concatenate(columns[:2]), return_index=True, return_inverse=True
    )
    priorities = np.concatenate(columns[2:])[first_indices]
    order = np.argsort(priorities)
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield nodes[order], nodes[order][roots], priorities[order][roots]


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = lookup(edges, leaders, ["node"])
    return relabelled.select(
        col("neighbour").alias("node"), col("leader").alias("neighbour")
    )
