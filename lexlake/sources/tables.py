"""Schemas and readers for the search service's input tables.

Logs contain late and duplicate records; rows with the same id are identical. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "doc_feed": """
        seq bigint, index_id string, doc_id bigint, commit_id bigint, op string, sent_at timestamp_ntz,
        title string, body string, category string, published_at timestamp_ntz, attrs string""",
    "commit_log": """
        commit_id bigint, index_id string, writer_id bigint,
        started_at timestamp_ntz, committed_at timestamp_ntz""",
    "search_requests": """
        query_id bigint, index_id string, user_id bigint, query_text string,
        requested_at timestamp_ntz, reader_loaded_at timestamp_ntz, logged_at timestamp_ntz""",
    "saved_searches": """
        search_id bigint, index_id string, kind string, query_text string,
        default_fields array<string>, slop int,
        limits struct<category: string, published_from: timestamp_ntz, published_to: timestamp_ntz>""",
    "doc_fetches": "fetch_id bigint, query_id bigint, index_id string, doc_id bigint, fetched_at timestamp_ntz",
    "relevance_labels": "label_id bigint, query_id bigint, doc_id bigint, grade int",
    "index_directories": "index_id string",
    "index_files": "index_id string, path string, deleted boolean",
    "index_metadata": "index_id string, path string, content binary",
    "catalog_calls": """
        seq bigint, op string, index_id string, path string, content binary, called_at timestamp_ntz""",
    "store_objects": """
        object_key string, is_file boolean, content_length bigint, modified_at timestamp_ntz, content binary""",
    "read_requests": """
        request_id bigint, op string, index_id string, path string,
        range_start bigint, range_end bigint, requested_at timestamp_ntz""",
    "articles": "doc_id bigint, index_id string, title string, body string",
    "article_searches": """
        query_id bigint, index_id string, query_text string,
        previous_text string, fetched_doc_id bigint, requested_at timestamp_ntz""",
    "index_languages": "index_id string, language string, stop_words array<string>",
    "stem_rules": "language string, step int, suffix string, replacement string, min_stem int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0")
