"""Connected components of a similarity graph, computed from candidate buckets without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, explode, expr, struct

from lexlake.plans.components import connected_components
from lexlake.plans.joins import lookup
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.sources.tables import empty_table

_INITIAL_PIVOT_COUNTS = (1, 64)
_MAX_PIVOTS = 256
_PIVOT_ORDER = ["n_joined", "tightness", "node"]


class PairPrefilter(NamedTuple):
    """A cheap check before verification: a compact signature (``outline``) per ``node``, and a SQL pair predicate."""

    outlines: DataFrame
    may_link: Callable[[str, str], str]


def find_bucket_components(
    members: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    prefilter: PairPrefilter | None = None,
) -> DataFrame:
    """Return ``node, component`` for the linked nodes, equivalent to testing every pair within every bucket.

    ``members`` has ``bucket, node, size, largest_partner``; two members can only be linked if neither's ``size``
    exceeds the other's ``largest_partner``. ``verify_pairs`` filters distinct ``node, neighbour`` pairs to true edges.

    Each iteration pairs a few pivots per bucket with its other members, using a splittable join, then removes the
    pivots from the bucket. Already connected pairs are skipped, and a bucket is resolved once its members share one
    component. Pivots come from the smallest components, so a large near-duplicate cluster with a few outliers takes
    two iterations.

    No pair is verified twice, and pairs that fail ``prefilter`` are never verified. In iterations with multiple
    pivots the prefilter is applied during pair generation, so rejected pairs never become rows.
    """
    labels = empty_table(
        members.sparkSession, "node bigint, component bigint, n_joined bigint"
    )
    members = _with_component_labels(members, labels)
    tested_pairs = empty_table(members.sparkSession, "low bigint, high bigint")
    for n_pivots in chain(_INITIAL_PIVOT_COUNTS, repeat(_MAX_PIVOTS)):
        paired = materialize(
            _pair_with_pivots(members, n_pivots, prefilter if n_pivots > 1 else None)
        )
        pairs = _untested_pairs(paired, tested_pairs)
        pairs = materialize(
            _apply_prefilter(pairs, prefilter) if prefilter and n_pivots == 1 else pairs
        )
        tested_pairs = tested_pairs.union(pairs.select("low", "high"))
        with scratch_scope() as keep:
            edges = materialize(verify_pairs(pairs.select("node", "neighbour")))
            if not edges.isEmpty():
                components = materialize(
                    connected_components(
                        edges.union(labels.select("node", "component"))
                    )
                )
                component_sizes = components.groupBy("component").agg(
                    count("*").alias("n_joined")
                )
                labels = keep(lookup(components, component_sizes, ["component"]))
        members = materialize(
            _filter_unresolved_members(
                _with_component_labels(paired.filter("NOT is_pivot"), labels)
            )
        )
        if members.isEmpty():
            break
    return labels.select("node", "component")


def _untested_pairs(paired: DataFrame, tested_pairs: DataFrame) -> DataFrame:
    pairs = paired.select("node", explode("partners").alias("neighbour")).distinct()
    canonical_pairs = pairs.selectExpr(
        "*", "least(node, neighbour) AS low", "greatest(node, neighbour) AS high"
    )
    return canonical_pairs.join(tested_pairs, ["low", "high"], "left_anti")


def _apply_prefilter(pairs: DataFrame, prefilter: PairPrefilter) -> DataFrame:
    joined = pairs
    for endpoint in ("node", "neighbour"):
        joined = lookup(
            joined,
            prefilter.outlines.toDF(endpoint, f"{endpoint}_outline"),
            [endpoint],
            "inner",
        )
    return joined.filter(
        prefilter.may_link("node_outline", "neighbour_outline")
    ).select(pairs.columns)


def _with_component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(members, labels, ["node"]).selectExpr(
        "bucket",
        "node",
        "size",
        "largest_partner",
        "coalesce(component, node) AS component",
        "coalesce(n_joined, 1) AS n_joined",
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members that could still match a node from another component in their bucket."""
    bucket_stats = members.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed"),
        expr("min(size) AS smallest"),
        expr("max(largest_partner) AS largest"),
    )
    joined = lookup(
        members,
        bucket_stats.filter("mixed AND smallest <= largest"),
        ["bucket"],
        "inner",
    )
    return joined.filter("smallest <= largest_partner AND size <= largest").select(
        members.columns
    )


def _pair_with_pivots(
    members: DataFrame, n_pivots: int, prefilter: PairPrefilter | None
) -> DataFrame:
    pivot_columns = ["turn", "node", "size", "largest_partner", "component"]
    predicate = "true"
    if prefilter:
        members = lookup(members, prefilter.outlines, ["node"], "inner")
        pivot_columns = [*pivot_columns, "outline"]
        predicate = prefilter.may_link("outline", "other.outline")
    members = members.withColumn("tightness", expr("size - largest_partner"))
    ranked = members.withColumn("turn", struct(*_PIVOT_ORDER))
    pivot_rows = top_k(ranked, ["bucket"], _PIVOT_ORDER, n_pivots)
    pivots = pivot_rows.groupBy("bucket").agg(
        collect_list(struct(*pivot_columns)).alias("pivots")
    )
    return lookup(ranked, pivots, ["bucket"], "inner").selectExpr(
        "bucket",
        "node",
        "size",
        "largest_partner",
        "array_contains(pivots.node, node) AS is_pivot",
        f"""filter(pivots, other -> other.turn < turn AND other.component != component
                   AND other.size <= largest_partner AND size <= other.largest_partner AND {predicate}).node partners""",
    )
