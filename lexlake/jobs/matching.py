"""Search jobs without relevance ranking, and reports over their hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from lexlake.jobs.inputs import (
    FILTER_FIELDS,
    read_current_documents,
    build_feed_index,
    restore_search_id,
    read_saved_queries,
    matches_search_filters,
)
from lexlake.plans.scratch import frees_scratch, new_scratch_path
from lexlake.schema import TITLE_AND_BODY
from lexlake.search import estimates, matching, reports, terms
from lexlake.sources.tables import read_table


@frees_scratch
def match_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that match any term of each saved term query in the query's fields."""
    queries = read_saved_queries(spark, data_dir, "terms", "default_fields")
    return restore_search_id(
        matching.match_any(build_feed_index(spark, data_dir), queries),
        "doc_id",
        "index_id",
    )


@frees_scratch
def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of each saved phrase query, with terms in order and within the query's slop."""
    hits = matching.phrase_search(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "phrase", "slop"),
    )
    return restore_search_id(hits, "doc_id", "field", "n_starts", "first_position")


@frees_scratch
def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of each saved boolean query with required, excluded, optional and field-scoped clauses."""
    hits = matching.boolean_search(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "boolean"),
    )
    return restore_search_id(hits, "doc_id", "optional_met")


@frees_scratch
def expression_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the hits of each saved AND/OR/NOT expression, and write malformed expressions to ``output_dir``."""
    base_dir = output_dir or new_scratch_path(spark, "expressions")
    index = build_feed_index(spark, data_dir)
    queries = read_saved_queries(spark, data_dir, "expression")
    malformed_queries = matching.find_malformed_expressions(queries, index.schema)
    restore_search_id(malformed_queries, "query_text", "reason").write.parquet(
        f"{base_dir}/malformed"
    )
    return restore_search_id(matching.expression_search(index, queries), "doc_id")


@frees_scratch
def wildcard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents containing a term that matches each saved wildcard pattern."""
    hits = terms.wildcard_search(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "wildcard"),
    )
    return restore_search_id(hits, "doc_id", "n_terms", "n_occurrences")


@frees_scratch
def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that match each saved fuzzy query within the allowed edit distance."""
    hits = terms.fuzzy_search(
        build_feed_index(spark, data_dir), read_saved_queries(spark, data_dir, "fuzzy")
    )
    return restore_search_id(hits, "doc_id", "matched_tokens", "total_distance")


@frees_scratch
def term_completion(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k completions for the last token of each saved prefix query, ranked by document frequency."""
    completions = terms.complete_terms(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "prefix"),
        k,
    )
    return restore_search_id(completions, "rank", "term", "n_docs")


@frees_scratch
def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each query term that is missing from its index's vocabulary."""
    requests = read_table(spark, data_dir, "search_requests")
    return terms.suggest_spellings(
        build_feed_index(spark, data_dir), requests
    ).withColumnRenamed("word", "term")


@frees_scratch
def filtered_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k most recent hits of each saved query that match its category and date range filters."""
    index = build_feed_index(spark, data_dir, **FILTER_FIELDS)
    queries = read_saved_queries(spark, data_dir, "filtered", "limits")
    hits = reports.filtered_search(
        index, queries, matches_search_filters(), desc_nulls_last("published_at"), k
    )
    return restore_search_id(
        hits, "rank", "doc_id", "published_at", "title", "total_hits"
    )


@frees_scratch
def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits of each report query at every level of the category hierarchy."""
    index = build_feed_index(spark, data_dir, category="string")
    queries = read_saved_queries(spark, data_dir, "report")
    return restore_search_id(
        reports.count_facets(index, queries, "category"), "facet", "depth", "n_hits"
    )


@frees_scratch
def hit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits of each report query by publication month, filling gaps with zero counts."""
    index = build_feed_index(spark, data_dir, published_at="timestamp_ntz")
    histogram = reports.build_hit_histogram(
        index, read_saved_queries(spark, data_dir, "report"), "published_at"
    )
    return restore_search_id(histogram, "month_start", "n_hits", "running_hits")


@frees_scratch
def hit_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of every hit of each report query, with the query terms highlighted in bold."""
    highlights = reports.highlight_hits(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "report"),
        "title",
    )
    return restore_search_id(
        highlights, "doc_id", col("marked_text").alias("marked_title"), "n_marks"
    )


@frees_scratch
def significant_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k terms overrepresented in each report query's hits, as suggested query refinements."""
    top_terms = reports.find_significant_terms(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "report"),
        k,
    )
    return restore_search_id(
        top_terms, "rank", "term", "hit_docs", "index_docs", "score"
    )


@frees_scratch
def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of documents that match each logged request."""
    return estimates.approx_hit_counts(
        build_feed_index(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
    )


@frees_scratch
def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in each index, per field and across both fields."""
    return estimates.approx_vocabulary_size(
        read_current_documents(spark, data_dir), TITLE_AND_BODY, "both"
    )
