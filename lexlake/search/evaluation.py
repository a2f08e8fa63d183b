"""Search quality evaluation: ranking metrics from human relevance judgments, and zero-hit query detection.

``labels`` has ``query_id``, ``doc_id`` and ``grade``. If a pair is graded more than once, the highest grade is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    split,
    struct,
    try_divide,
)

from lexlake.functions.bm25 import Bm25, tf_saturation_sql
from lexlake.functions.text import normalize_query
from lexlake.plans.joins import anti_join, semi_join
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import materialize
from lexlake.schema import QUERY_KEY, TERM_KEY
from lexlake.search.index import SearchIndex
from lexlake.search.queries import DeduplicatedQueries, analyze_queries, explode_clauses
from lexlake.search.ranked import batch_search
from lexlake.search.scoring import (
    Weighting,
    best_documents,
    with_bm25_bounds,
    with_posting_list_stats,
)

LABEL_KEY = ["query_id", "doc_id"]


def get_max_grades(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("grade").isNotNull())
        .groupBy(*LABEL_KEY)
        .agg(F.max("grade").alias("grade"))
    )


def evaluate_ranking(
    index: SearchIndex, queries: DataFrame, labels: DataFrame, k: int = 10
) -> DataFrame:
    """Compute ``ndcg`` and ``reciprocal_rank`` over the top ``k`` hits of each query that has a positive grade."""
    grades = get_max_grades(labels.filter(col("grade") > 0))
    judged_queries = materialize(semi_join(queries, grades, ["query_id"]))
    dcg = F.sum(col("grade") / log2(col("rank") + 1))
    ideal_dcg = (
        top_k(grades, ["query_id"], [desc("grade")], k)
        .groupBy("query_id")
        .agg(dcg.alias("ideal_gain"))
    )
    actual_metrics = (
        batch_search(index, judged_queries, k)
        .join(grades, LABEL_KEY)
        .groupBy("query_id")
        .agg(dcg.alias("gain"), (1 / F.min("rank")).alias("reciprocal_rank"))
    )
    metrics = (
        semi_join(ideal_dcg, queries, ["query_id"])
        .join(actual_metrics, "query_id", "left")
        .fillna(0.0)
    )
    return metrics.select(
        "query_id", (col("gain") / col("ideal_gain")).alias("ndcg"), "reciprocal_rank"
    )


def tune_bm25(
    index: SearchIndex,
    queries: DataFrame,
    labels: DataFrame,
    settings: Sequence[Bm25],
    min_grade: int = 2,
    k: int = 10,
) -> DataFrame:
    """Return ``k1, b, n_queries, mrr`` for each BM25 setting, treating grades of at least ``min_grade`` as relevant.

    Each (query, setting) pair is a separate trial, and all trials run as one search over the same postings.
    """
    relevant_labels = labels.filter(col("grade") >= min_grade)
    judged_queries = materialize(
        semi_join(queries, relevant_labels, ["query_id"]).distinct()
    )
    deduplicated = DeduplicatedQueries(analyze_queries(judged_queries, index.schema))
    param_grid = sorted({(float(setting.k1), float(setting.b)) for setting in settings})
    exploded_params = inline(
        array(*(struct(lit(k1).alias("k1"), lit(b).alias("b")) for k1, b in param_grid))
    )
    trials = deduplicated.distinct().select("*", exploded_params)
    trials = materialize(trials.withColumn("trial", monotonically_increasing_id()))

    hits = _get_top_hits_per_trial(index, trials, k).join(
        trials.select("trial", *QUERY_KEY, "k1", "b"), "trial"
    )
    reciprocal_rank_sums = (
        semi_join(deduplicated.share(hits), relevant_labels, LABEL_KEY)
        .groupBy("query_id", "k1", "b")
        .agg(F.min("rank").alias("rank"))
        .groupBy("k1", "b")
        .agg(F.sum(1 / col("rank")).alias("total"))
    )
    grid_df = judged_queries.agg(count("*").alias("n_queries")).select(
        exploded_params, "n_queries"
    )
    mrr = try_divide(coalesce("total", lit(0.0)), "n_queries")
    return grid_df.join(reciprocal_rank_sums, ["k1", "b"], "left").select(
        "k1", "b", "n_queries", mrr.alias("mrr")
    )


def _get_top_hits_per_trial(index: SearchIndex, trials: DataFrame, k: int) -> DataFrame:
    clauses = explode_clauses(
        trials.drop("query_id").withColumnRenamed("trial", "query_id")
    )
    postings, statistics = index.covering(trials).scoring_tables(clauses)
    clauses_with_bounds = with_bm25_bounds(
        with_posting_list_stats(clauses, postings, statistics, k), "k1", "b"
    )
    hits = best_documents(
        postings,
        clauses_with_bounds,
        Weighting(f"rarity * {tf_saturation_sql('k1', 'b')}"),
        k,
    )
    return hits.select(col("query_id").alias("trial"), "doc_id", "rank")


def find_zero_hit_queries(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Return each normalized ``query`` that has no hits in its index, with ``n_requests, n_users, last_day``."""
    query_stats = (
        requests.filter(col("index_id").isNotNull())
        .select(
            *QUERY_KEY,
            "user_id",
            "requested_at",
            normalize_query("query_text").alias("query"),
        )
        .distinct()
        .groupBy("index_id", "query")
        .agg(
            F.min("query_id").alias("query_id"),
            count("*").alias("n_requests"),
            count_distinct("user_id").alias("n_users"),
            F.max("requested_at").cast("date").alias("last_day"),
        )
    )
    query_stats = materialize(query_stats.filter(col("query") != ""))
    terms = materialize(
        query_stats.select(*QUERY_KEY, explode(split("query", " ")).alias("term"))
    )
    matched_terms = semi_join(terms, index.covering(terms).postings_of(terms), TERM_KEY)
    return anti_join(query_stats, matched_terms, ["query_id"]).drop("query_id")
