"""Search jobs ranked by relevance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from lexlake.jobs.inputs import (
    read_current_documents,
    build_feed_index,
    restore_search_id,
    read_saved_queries,
)
from lexlake.operators.documents import fetch_documents
from lexlake.operators.history import visible_versions
from lexlake.operators.stemming import index_languages, stem_by_settings, stem_columns
from lexlake.plans.scratch import frees_scratch, materialize, new_scratch_path
from lexlake.plans.sizing import repartition_to_all_cores
from lexlake.schema import DOCUMENT_KEY, QUERY_KEY, TITLE_AND_BODY
from lexlake.search import ranked, related, time_travel
from lexlake.search.index import CorpusIndex
from lexlake.sources.identity import require_same_input
from lexlake.sources.tables import read_table, read_tables
from lexlake.storage.index_writer import IndexWriter
from lexlake.storage.table_store import publish_tables


@frees_scratch
def single_query_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "license anti",
    fields: Sequence[str] = ("title", "body"),
    k: int = 10,
    language: str = "en",
) -> DataFrame:
    """Run one query over the plain-text documents in one language, using each document's first line as its title."""
    documents = read_table(spark, data_dir, "documents").filter(col("lang") == language)
    text_parts = split("text", "\n", 2)
    corpus = repartition_to_all_cores(
        documents.select(col("lang").alias("index_id"), "doc_id", "text"), DOCUMENT_KEY
    ).select(
        *DOCUMENT_KEY,
        get(text_parts, 0).alias("title"),
        get(text_parts, 1).alias("body"),
    )
    return ranked.search_topk(CorpusIndex(corpus), language, text, fields, k)


@frees_scratch
def relevance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BM25 score for every hit of each saved term query."""
    queries = read_saved_queries(spark, data_dir, "terms", "default_fields")
    return restore_search_id(
        ranked.relevance_score(build_feed_index(spark, data_dir), queries),
        "doc_id",
        "index_id",
        "score",
    )


@frees_scratch
def search_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k hits for each saved term query, searching the query's fields."""
    queries = read_saved_queries(spark, data_dir, "terms", "default_fields")
    hits = ranked.batch_search(build_feed_index(spark, data_dir), queries, k)
    return restore_search_id(hits, "rank", *DOCUMENT_KEY, "score")


@frees_scratch
def batch_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k hits and the exact hit count for each logged request."""
    requests = read_table(spark, data_dir, "search_requests")
    hits = ranked.batch_search(
        build_feed_index(spark, data_dir), requests, k, total_hits=True
    )
    return hits.select("query_id", "rank", *DOCUMENT_KEY, "score", "total_hits")


@frees_scratch
def approx_search_topk(
    spark: SparkSession, data_dir: str, k: int = 10, slack: float = 2.0
) -> DataFrame:
    """Return approximate top-k hits for each logged request, pruning common terms' posting lists more aggressively."""
    requests = read_table(spark, data_dir, "search_requests")
    hits = ranked.batch_search(
        build_feed_index(spark, data_dir), requests, k, slack=slack
    )
    return hits.select("query_id", "rank", "doc_id", "score")


@frees_scratch
def snapshot_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k hits for each logged request as of the commit its reader had loaded."""
    feed, commit_log, requests = read_tables(
        spark, data_dir, "doc_feed", "commit_log", "search_requests"
    )
    versions = visible_versions(feed, commit_log, TITLE_AND_BODY.searchable)
    queries = requests.withColumnRenamed("reader_loaded_at", "as_of")
    hits = time_travel.snapshot_search(versions, TITLE_AND_BODY, queries, k)
    return hits.select("query_id", "rank", "doc_id", "score")


@frees_scratch
def federated_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k hits across all indexes for each saved global query."""
    hits = ranked.federated_search(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "global"),
        k,
    )
    return restore_search_id(hits, "rank", *DOCUMENT_KEY, "score")


@frees_scratch
def feedback_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k hits for each report query after two rounds of pseudo-relevance feedback on title terms."""
    hits = ranked.feedback_search(
        build_feed_index(spark, data_dir),
        read_saved_queries(spark, data_dir, "report"),
        "title",
        k=k,
    )
    return restore_search_id(hits, "rank", "doc_id", "score")


@frees_scratch
def more_like_this(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k similar documents for each document that users have fetched."""
    return related.more_like_this(
        build_feed_index(spark, data_dir),
        read_table(spark, data_dir, "doc_fetches"),
        k=k,
    )


@frees_scratch
def stemmed_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Reindex the documents with stemming and stop word removal, then run the saved term queries on the new index."""
    base_dir = output_dir or new_scratch_path(spark, "stemmed")
    require_same_input(base_dir, "feed", read_table(spark, data_dir, "doc_feed"))
    schema = TITLE_AND_BODY.with_stored(written_title="string")
    documents = read_current_documents(spark, data_dir).withColumn(
        "written_title", col("title")
    )
    detected_languages = index_languages(documents, schema.searchable)
    languages = publish_tables(
        f"{base_dir}/analysis", "detected", languages=detected_languages
    )["languages"]
    stemmed_docs = materialize(stem_columns(documents, schema.searchable, languages))
    snapshot = IndexWriter(spark, f"{base_dir}/indexes", schema).append(
        stemmed_docs, "stems"
    )
    queries = stem_columns(
        read_saved_queries(spark, data_dir, "terms", "default_fields"),
        ["query_text"],
        languages,
    )
    hits = fetch_documents(
        ranked.batch_search(snapshot, materialize(queries), k), snapshot.documents
    )
    return restore_search_id(
        hits, "rank", *DOCUMENT_KEY, "score", col("written_title").alias("title")
    )


@frees_scratch
def article_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k articles for each logged search, using per-index stop words and per-language stemming rules."""
    articles, searches, *analyzer_tables = read_tables(
        spark, data_dir, "articles", "article_searches", "index_languages", "stem_rules"
    )
    corpus = stem_by_settings(
        repartition_to_all_cores(articles, DOCUMENT_KEY),
        TITLE_AND_BODY.searchable,
        *analyzer_tables,
    )
    queries = materialize(
        stem_by_settings(
            searches.select(*QUERY_KEY, "query_text"), ["query_text"], *analyzer_tables
        )
    )
    return ranked.batch_search(CorpusIndex(corpus), queries, k).select(
        "query_id", "rank", "doc_id", "score"
    )
