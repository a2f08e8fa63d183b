"""Point-in-time search: evaluate each query against its own snapshot in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from lexlake.functions.bm25 import IDF_SQL, Bm25
from lexlake.functions.times import epoch_micros
from lexlake.operators.indexing import EVERY_DOCUMENT, build_postings_for_terms
from lexlake.plans.joins import union_all
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.plans.scratch import frees_scratch, materialize
from lexlake.schema import POSTING_LIST_KEY, QUERY_KEY, IndexSchema
from lexlake.search.queries import DeduplicatedQueries, analyze_queries, explode_clauses
from lexlake.search.scoring import Weighting, best_documents, with_bm25_bounds
from lexlake.search.tiles import WeightFactors

_VISIBILITY_COLUMNS = ["visible_from", "visible_to"]
_MAX_TIMESTAMP = 2**63 - 1

# Time buckets span 2**shift microseconds (about a minute, an hour and three days), plus one unbounded bucket. Each
# version is assigned to one or two buckets of the smallest size that covers its visibility interval, and each query
# probes the bucket containing its as_of at every size. This bounds the number of versions joined per document,
# instead of joining the full history.
_TIME_BUCKET_SHIFTS = (26, 32, 38)
_TIME_BUCKET_CASES_SQL = " ".join(
    f"""WHEN visible_to <= visible_from + {2**shift} THEN array_distinct(array(
        shiftright(visible_from, {shift}) * 64 + {shift}, shiftright(visible_to - 1, {shift}) * 64 + {shift}))"""
    for shift in _TIME_BUCKET_SHIFTS
)
TIME_BUCKETS_SQL = (
    f"CASE {_TIME_BUCKET_CASES_SQL} ELSE array(0L) END",
    f"array({', '.join(f'shiftright(as_of, {shift}) * 64 + {shift}' for shift in _TIME_BUCKET_SHIFTS)}, 0L)",
)


@frees_scratch
def snapshot_search(
    versions: DataFrame,
    schema: IndexSchema,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top ``k`` hits for each query among the documents visible at its ``as_of`` timestamp.

    ``versions`` holds document versions with the half-open interval ``[visible_from, visible_to)``. Statistics are
    computed as of the same timestamp, so later commits affect neither hits nor scores. Snapshots are never
    materialized: each version is tokenized once, however many snapshots it belongs to, and identical queries
    against the same commit are evaluated once.
    """
    versions = versions.withColumns(
        {
            name: coalesce(epoch_micros(col(name)), lit(_MAX_TIMESTAMP))
            for name in _VISIBILITY_COLUMNS
        }
    )
    timed_queries = queries.filter(col("as_of").isNotNull()).withColumn(
        "as_of", epoch_micros(col("as_of"))
    )
    deduplicated = DeduplicatedQueries(
        materialize(
            align_to_last_change(
                analyze_queries(timed_queries, schema, keep=["as_of"]), versions
            )
        )
    )
    clauses = materialize(
        explode_clauses(
            deduplicated.distinct().withColumn(
                "terms", array_append("terms", EVERY_DOCUMENT)
            )
        )
    )
    postings_with_markers = materialize(
        build_postings_for_terms(
            versions, schema, clauses, _VISIBILITY_COLUMNS, mark_documents=True
        )
    )
    postings = postings_with_markers.filter(col("term") != EVERY_DOCUMENT)
    bounded_clauses = with_bm25_bounds(
        _with_point_in_time_stats(clauses, postings_with_markers, k), bm25.k1, bm25.b
    )
    is_visible = "visible_from <= as_of AND as_of < visible_to"
    factors = WeightFactors.of_bm25(
        bm25.k1, bm25.b, since="visible_from", point="as_of", until="visible_to"
    )
    weighting = Weighting(
        bm25.weight(), is_visible, ["visible_from"], TIME_BUCKETS_SQL, factors
    )
    return deduplicated.share(best_documents(postings, bounded_clauses, weighting, k))


def align_to_last_change(queries: DataFrame, versions: DataFrame) -> DataFrame:
    """Round each ``as_of`` down to its index's most recent change, dropping queries that predate the first change."""
    changes = versions.select(
        "index_id", explode(array(*_VISIBILITY_COLUMNS)).alias("as_of")
    ).distinct()
    last_changed_at = RunningAggregate("max", when(isnull("query_id"), col("as_of")))
    timeline = with_running_aggregates(
        union_all([changes, queries.distinct()]),
        ["index_id"],
        ["as_of", "query_id"],
        moved=last_changed_at,
    )
    aligned_queries = timeline.filter(
        "query_id IS NOT NULL AND moved IS NOT NULL"
    ).withColumn("as_of", col("moved"))
    return aligned_queries.select(queries.columns)


def _with_point_in_time_stats(
    clauses: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Add the ``compute_posting_list_stats`` columns to each clause, using running totals of posting list deltas."""
    visibility_events = array(
        struct(col("visible_from").alias("as_of"), lit(1).alias("sign")),
        struct(col("visible_to").alias("as_of"), lit(-1).alias("sign")),
    )
    deltas = (
        postings.select(*POSTING_LIST_KEY, "dl", inline(visibility_events))
        .groupBy(*POSTING_LIST_KEY, "as_of")
        .agg(
            F.sum("sign").alias("more_docs"),
            F.sum(col("sign") * col("dl")).alias("more_tokens"),
        )
    )
    # Delta rows have a null query_id, so they sort before clauses with the same timestamp.
    running_totals = with_running_aggregates(
        union_all([deltas, clauses]),
        POSTING_LIST_KEY,
        ["as_of", "query_id"],
        df=RunningAggregate("sum", col("more_docs")),
        n_tokens=RunningAggregate("sum", col("more_tokens")),
    ).filter(col("query_id").isNotNull() & (col("df") > 0))

    is_marker = col("term") == EVERY_DOCUMENT
    field_window = Window.partitionBy(*QUERY_KEY, "field")
    with_field_stats = running_totals.select(
        "query_id",
        *POSTING_LIST_KEY,
        "as_of",
        "df",
        # Upper bound: the k-th smallest field length cannot exceed the mean of the lengths from rank k onward.
        expr(f"if(df >= {k}, n_tokens / (df - {k} + 1), NULL) AS kth_length"),
        F.max(when(is_marker, col("df"))).over(field_window).alias("n_docs"),
        F.max(when(is_marker, col("n_tokens") / col("df")))
        .over(field_window)
        .alias("avgdl"),
    )
    return (
        with_field_stats.filter(~is_marker)
        .withColumn("rarity", expr(IDF_SQL))
        .drop("n_docs")
    )
