"""Jobs that analyze user search behaviour and evaluate search quality."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from lexlake.functions.bm25 import Bm25
from lexlake.jobs.inputs import build_feed_index
from lexlake.operators import click_graph, search_log
from lexlake.plans.scratch import frees_scratch
from lexlake.search import evaluation
from lexlake.sources.tables import read_table, read_tables


@frees_scratch
def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that return no hits, with their request and distinct user counts."""
    return evaluation.find_zero_hit_queries(
        build_feed_index(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
    )


@frees_scratch
def query_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user query reformulations: a query with no fetches followed by a different one that led to a fetch."""
    return search_log.find_query_rewrites(
        *read_tables(spark, data_dir, "search_requests", "doc_fetches")
    )


@frees_scratch
def search_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search, user and fetch counts and fetch rates per index and day."""
    return search_log.compute_search_engagement(
        *read_tables(spark, data_dir, "search_requests", "doc_fetches")
    )


@frees_scratch
def approx_popular_queries(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find queries that account for at least ``share`` of their index's requests, with sketch-based counts."""
    return search_log.approx_popular_queries(
        read_table(spark, data_dir, "search_requests"), share, share / 10
    )


@frees_scratch
def query_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster queries into connected components of the query-document click graph."""
    return click_graph.cluster_queries(
        *read_tables(spark, data_dir, "search_requests", "doc_fetches")
    )


@frees_scratch
def document_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over user transitions between fetched hits, as a query-independent ranking signal."""
    return click_graph.compute_document_pagerank(
        read_table(spark, data_dir, "doc_fetches")
    )


@frees_scratch
def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG and reciprocal rank for each judged query against its human relevance labels."""
    requests_df, labels_df = read_tables(
        spark, data_dir, "search_requests", "relevance_labels"
    )
    return evaluation.evaluate_ranking(
        build_feed_index(spark, data_dir), requests_df, labels_df
    )


@frees_scratch
def score_tuning(
    spark: SparkSession,
    data_dir: str,
    k1: Sequence[float] = (0.6, 1.2, 2.0),
    b: Sequence[float] = (0.3, 0.75, 1.0),
) -> DataFrame:
    """Grid search the BM25 parameters, returning the mean reciprocal rank of judged queries for each combination."""
    requests_df, labels_df = read_tables(
        spark, data_dir, "search_requests", "relevance_labels"
    )
    param_grid = [Bm25(*params) for params in product(k1, b)]
    return evaluation.tune_bm25(
        build_feed_index(spark, data_dir), requests_df, labels_df, param_grid
    )
