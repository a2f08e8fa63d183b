"""Click graph analysis on fetch logs: query clustering by shared documents, and document PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from lexlake.operators.search_log import normalize_requests
from lexlake.plans.components import connected_components
from lexlake.plans.joins import lookup, union_all
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY, HIT_KEY, QUERY_KEY

_CHECKPOINT_INTERVAL = 4


def cluster_queries(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each index's distinct queries with ``group_query`` (the first in sort order) and ``group_size``.

    Groups are the connected components of queries that led to the same document. Each document links its
    queries to a single hub query, so the edge count is linear in the number of fetches rather than quadratic.
    """
    normalized = normalize_requests(requests)
    queries = materialize(
        normalized.groupBy("index_id", "query").agg(F.min("query_id").alias("node"))
    )
    request_nodes = (
        lookup(normalized, queries, ["index_id", "query"], "inner")
        .select(*QUERY_KEY, "node")
        .distinct()
    )
    clicks = lookup(
        fetches.select(*HIT_KEY).dropna(), request_nodes, QUERY_KEY, "inner"
    )
    clicks = clicks.select(*DOCUMENT_KEY, "node").distinct()
    hubs = clicks.groupBy(*DOCUMENT_KEY).agg(F.min("node").alias("neighbour"))
    components = connected_components(
        lookup(clicks, hubs, DOCUMENT_KEY, "inner").select("node", "neighbour")
    )

    clustered = materialize(
        queries.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = clustered.groupBy("component").agg(
        F.min("query").alias("group_query"), count("*").alias("group_size")
    )
    return lookup(clustered, groups, ["component"]).select(
        "index_id", "query", "group_query", "group_size"
    )


def compute_document_pagerank(
    fetches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each fetched document's PageRank over the transitions between consecutive fetches of a search.

    Each iteration gives every document in an index the same base value, plus the contributions of its incoming
    edges. The result is therefore a sum over path lengths: the total weight of the paths ending at a document, times
    the base value of the iteration in which they started. Only the path weights need a join per iteration, over a
    shrinking frontier. The base values are then derived from the constraint that an index's ranks always sum to 1.
    """
    valid_fetches = fetches.dropna(subset=DOCUMENT_KEY)
    edges = _build_transition_edges(valid_fetches, damping)
    frontier = (
        valid_fetches.select(*DOCUMENT_KEY)
        .distinct()
        .withColumns({"length": lit(0), "weight": lit(1.0)})
    )
    target = col("target").alias("doc_id")
    next_hop_aggs = (F.max("length") + 1).alias("length"), F.sum(
        col("weight") * col("share")
    ).alias("weight")
    checkpoints, pending = [], [frontier]
    for path_length in range(1, iterations + 1):
        frontier = (
            lookup(edges, frontier, DOCUMENT_KEY, "inner")
            .groupBy("index_id", target)
            .agg(*next_hop_aggs)
        )
        pending.append(frontier)
        if path_length % _CHECKPOINT_INTERVAL == 0 or path_length == iterations:
            checkpoints.append(materialize(union_all(pending)))
            frontier = checkpoints[-1].filter(col("length") == path_length)
            pending = []

    paths = union_all(checkpoints + pending)
    weight_totals = (
        paths.groupBy("index_id", "length")
        .agg(F.sum("weight").alias("total"))
        .groupBy("index_id")
        .agg(
            sort_array(collect_list(struct("length", "total")))["total"].alias("totals")
        )
    )
    base_values = weight_totals.select(
        "index_id", _compute_base_values(col("totals"), iterations).alias("bases")
    )
    authority = F.sum(col("weight") * get("bases", col("length")))
    return (
        lookup(paths, base_values, ["index_id"])
        .groupBy(*DOCUMENT_KEY)
        .agg(authority.alias("authority"))
    )


def _build_transition_edges(fetches: DataFrame, damping: float) -> DataFrame:
    """Build edges from ``doc_id`` to ``target``, where ``share`` is the damped transition probability."""
    order_by = ["fetched_at", "fetch_id"]
    clicks = (
        fetches.filter(col("query_id").isNotNull())
        .select(*HIT_KEY, *order_by)
        .distinct()
    )
    transitions = (
        with_running_aggregates(
            clicks,
            QUERY_KEY,
            order_by,
            previous=RunningAggregate("max", struct(*order_by, "doc_id"), "before"),
        )
        .select("index_id", "previous.doc_id", col("doc_id").alias("target"))
        .filter(col("doc_id") != col("target"))
        .groupBy(*DOCUMENT_KEY, "target")
        .count()
    )
    out_degrees = transitions.groupBy(*DOCUMENT_KEY).agg(
        F.sum("count").alias("n_departures")
    )
    share = damping * col("count") / col("n_departures")
    return materialize(
        lookup(transitions, out_degrees, DOCUMENT_KEY).select(
            *DOCUMENT_KEY, "target", share.alias("share")
        )
    )


def _compute_base_values(totals: Column, iterations: int) -> Column:
    """Compute each iteration's base value, latest first, from an index's total path weight per path length."""

    def add_iteration(bases: Column, _: Column) -> Column:
        contributions = transform(
            bases, lambda base, i: base * coalesce(get(totals, i + 1), lit(0.0))
        )
        return array_prepend(
            bases,
            (1 - aggregate(contributions, lit(0.0), lambda acc, x: acc + x))
            / totals[0],
        )

    return aggregate(
        sequence(lit(0), lit(iterations)), array().cast("array<double>"), add_iteration
    )
