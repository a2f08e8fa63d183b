"""Tiled scoring for batches whose query-posting pairs are too numerous to shuffle or hold in memory.

The pair count grows with the product of an index's documents and queries, so a large index is split into tiles, each
holding one document shard and one query group. A task can then compute a document's full score for a query locally.
It processes queries in small batches and emits only the top-k documents per query.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, count

from lexlake.functions.bm25 import SCORE_DECIMALS
from lexlake.plans.joins import union_all
from lexlake.plans.scratch import materialize
from lexlake.plans.sparse import (
    matches,
    factorize_rows,
    stretches,
    sum_by_key,
    expand_ranges,
)
from lexlake.plans.tasks import ship_package
from lexlake.schema import POSTING_LIST_KEY, QUERY_KEY

# Approximate maximum number of postings per tile. The same limit applies to clauses.
TILE_ROWS = 1_000_000

_OF_POSTINGS = {"tf": "bigint", "dl": "bigint", "since": "bigint", "until": "bigint"}
_OF_CLAUSES = {
    "scale": "double",
    "base": "double",
    "slope": "double",
    "point": "bigint",
}


@dataclass(frozen=True)
class WeightFactors:
    """Factors of the weight ``scale * tf / (tf + base + slope * dl)``, applied where ``since <= point < until``.

    Each field is a SQL expression. ``tf``, ``dl``, ``since`` and ``until`` are evaluated on postings, and the
    others on clauses.
    """

    scale: str
    base: str = "0"
    slope: str = "0"
    tf: str = "1"
    dl: str = "0"
    since: str = "0"
    point: str = "0"
    until: str = "1"

    @classmethod
    def of_bm25(cls, k1: float, b: float, **interval_exprs: str) -> WeightFactors:
        k1, b = f"double({k1})", f"double({b})"
        return cls(
            f"rarity * ({k1} + 1)",
            f"{k1} * (1 - {b})",
            f"{k1} * {b} / avgdl",
            "tf",
            "dl",
            **interval_exprs,
        )


def best_of_tiles(
    postings: DataFrame,
    clauses: DataFrame,
    factors: WeightFactors,
    version_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Return ``index_id, query_id, doc_id, score`` for the top ``k`` documents per query and tile.

    ``clauses`` must be the materialized clauses from ``defer_long_lists``. ``query_id`` and ``doc_id`` must be bigint.
    """

    def select_factors(
        df: DataFrame, factor_types: dict[str, str], *extra_cols: str
    ) -> DataFrame:
        factor_exprs = (
            f"{dtype}({getattr(factors, name)}) AS `{name}`"
            for name, dtype in factor_types.items()
        )
        return df.filter("index_id IS NOT NULL").selectExpr(
            *POSTING_LIST_KEY, *extra_cols, *factor_exprs
        )

    spark = postings.sparkSession
    doc_key = ["doc_id", *version_cols]
    postings = select_factors(postings, _OF_POSTINGS, *doc_key)
    clauses = select_factors(clauses, _OF_CLAUSES, "query_id", "deferred", "needed")
    index_sizes = materialize(
        union_all(
            [
                postings.selectExpr("index_id", "1 AS posting"),
                clauses.selectExpr("index_id", "1 AS clause"),
            ]
        )
        .groupBy("index_id")
        .agg(count("posting").alias("n_postings"), count("clause").alias("n_clauses"))
        .selectExpr(
            "*",
            f"n_postings div {TILE_ROWS} + 1 AS n_shards",
            f"n_clauses div {TILE_ROWS} + 1 AS n_groups",
        )
    )
    totals = index_sizes.selectExpr(
        "sum(n_postings * n_groups + n_clauses * n_shards)", "max(n_shards * n_groups)"
    )
    n_rows, max_tiles = (total or 0 for total in totals.first())
    # An index's tiles are assigned to consecutive tasks, and no task may receive two tiles of the same index.
    n_tasks = max(
        n_rows // TILE_ROWS + 1, max_tiles, spark.sparkContext.defaultParallelism
    )
    tile_counts = broadcast(
        index_sizes.filter("n_shards * n_groups > 1").select(
            "index_id", "n_shards", "n_groups"
        )
    )

    def group_by_task(df: DataFrame, shard_expr: str, group_expr: str) -> GroupedData:
        joined = df.join(tile_counts, "index_id", "left").fillna(
            1, ["n_shards", "n_groups"]
        )
        task_expr = f"int(pmod(hash(index_id) + _shard * n_groups + _group, {n_tasks})) AS _task"
        assigned = joined.selectExpr(
            "*", f"{shard_expr} AS _shard", f"{group_expr} AS _group"
        ).selectExpr(task_expr, *df.columns)
        return assigned.repartitionById(n_tasks, "_task").groupBy("_task")

    def score_task(task_postings: pa.Table, task_clauses: pa.Table) -> pa.Table:
        empty_batch = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        batches = (
            _find_top_k_pairs(task_postings, task_clauses, doc_key, k)
            if len(task_postings) and len(task_clauses)
            else ()
        )
        clause_idx, posting_idx, scores = map(
            np.concatenate, zip(empty_batch, *batches)
        )
        query_cols = {name: task_clauses[name].take(clause_idx) for name in QUERY_KEY}
        return pa.table(
            {
                **query_cols,
                "doc_id": task_postings["doc_id"].take(posting_idx),
                "score": scores,
            }
        )

    ship_package(spark)
    grouped_postings = group_by_task(
        postings,
        f"pmod(xxhash64({', '.join(doc_key)}), n_shards)",
        "explode(sequence(0, n_groups - 1))",
    )
    grouped_clauses = group_by_task(
        clauses,
        "explode(sequence(0, n_shards - 1))",
        "pmod(xxhash64(query_id), n_groups)",
    )
    return grouped_postings.cogroup(grouped_clauses).applyInArrow(
        score_task, "index_id string, query_id bigint, doc_id bigint, score double"
    )


def _find_top_k_pairs(
    postings: pa.Table, clauses: pa.Table, doc_key: list[str], k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top ``k`` hits per query within one task as arrays of clause indices, posting indices and scores.

    The clause row identifies the query, and the posting row identifies the document.
    """
    list_codes = factorize_rows(
        *(
            pa.chunked_array(postings[name].chunks + clauses[name].chunks)
            for name in POSTING_LIST_KEY
        )
    )
    # Encode documents in doc_id order so that ties are broken by doc_id.
    doc_order = np.argsort(
        postings["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    )
    doc_codes = factorize_rows(*postings.select(doc_key).take(doc_order).columns)
    n_docs = doc_codes.max() + 1
    doc_to_posting = np.empty(n_docs, np.int64)
    doc_to_posting[doc_codes] = doc_order
    keys = list_codes[doc_order] * n_docs + doc_codes
    key_order = np.argsort(keys)
    keys = keys[key_order]
    doc_codes = doc_codes[key_order]
    tf, dl, since, until = (
        postings[name].to_numpy()[doc_order[key_order]] for name in _OF_POSTINGS
    )

    query_codes = factorize_rows(*clauses.select(QUERY_KEY).columns)
    deferred = clauses["deferred"].to_numpy()
    clause_order = np.lexsort((deferred, query_codes))
    query_codes = query_codes[clause_order]
    deferred = deferred[clause_order]
    first_keys = list_codes[len(postings) + clause_order] * n_docs
    scale, base, slope, point, min_scores = (
        clauses[name].to_numpy()[clause_order] for name in (*_OF_CLAUSES, "needed")
    )
    starts = np.searchsorted(keys, first_keys)
    n_joined = np.where(
        deferred, 0, np.searchsorted(keys, first_keys + n_docs) - starts
    )
    query_offsets = np.searchsorted(query_codes, np.arange(query_codes[-1] + 2))
    n_deferred = np.add.reduceat(deferred.astype(np.int64), query_offsets[:-1])

    def compute_weights(clause_idx: np.ndarray, posting_idx: np.ndarray) -> np.ndarray:
        return (
            scale[clause_idx]
            * tf[posting_idx]
            / (tf[posting_idx] + base[clause_idx] + slope[clause_idx] * dl[posting_idx])
        )

    for query_batch in stretches(
        np.add.reduceat(n_joined, query_offsets[:-1]) * (1 + n_deferred)
    ):
        clause_slice = slice(
            query_offsets[query_batch.start], query_offsets[query_batch.stop]
        )
        clause_idx, posting_idx = expand_ranges(
            starts[clause_slice], n_joined[clause_slice]
        )
        clause_idx += clause_slice.start
        in_interval = (since[posting_idx] <= point[clause_idx]) & (
            point[clause_idx] < until[posting_idx]
        )
        clause_idx, posting_idx = clause_idx[in_interval], posting_idx[in_interval]
        hit_keys, scores = sum_by_key(
            query_codes[clause_idx] * n_docs + doc_codes[posting_idx],
            compute_weights(clause_idx, posting_idx),
        )
        is_candidate = scores >= min_scores[query_offsets[hit_keys // n_docs]]
        (hit_queries, hit_docs), scores = (
            np.divmod(hit_keys[is_candidate], n_docs),
            scores[is_candidate],
        )

        hit_idx, clause_idx = expand_ranges(
            query_offsets[hit_queries + 1] - n_deferred[hit_queries],
            n_deferred[hit_queries],
        )
        probe_idx, posting_idx = matches(
            keys, first_keys[clause_idx] + hit_docs[hit_idx]
        )
        scores += np.bincount(
            hit_idx[probe_idx],
            compute_weights(clause_idx[probe_idx], posting_idx),
            len(scores),
        )

        is_top_k = np.ones(len(hit_queries), bool)
        is_top_k[k:] = hit_queries[k:] != hit_queries[:-k]
        top_k_idx = np.lexsort(
            (-np.floor(scores * 10**SCORE_DECIMALS + 0.5), hit_queries)
        )[is_top_k]
        yield clause_order[query_offsets[hit_queries[top_k_idx]]], doc_to_posting[
            hit_docs[top_k_idx]
        ], scores[top_k_idx]
