"""Input readers and output formatting helpers shared across jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from lexlake.operators.catalog import Catalog
from lexlake.operators.documents import current_documents
from lexlake.operators.history import with_publication_time
from lexlake.plans.scratch import is_local_mode
from lexlake.schema import TITLE_AND_BODY
from lexlake.search.index import CorpusIndex
from lexlake.sources.database import CatalogDatabase
from lexlake.sources.tables import read_table, read_tables

DATABASE_URL_SETTING = "spark.lexlake.catalog.url"
FILTER_FIELDS = {"category": "string", "published_at": "timestamp_ntz"}


def read_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_documents(read_table(spark, data_dir, "doc_feed"))


def build_feed_index(spark: SparkSession, data_dir: str, **stored: str) -> CorpusIndex:
    """Index the title and body of the feed's current documents, with optional extra ``stored`` fields."""
    return CorpusIndex(
        read_current_documents(spark, data_dir), TITLE_AND_BODY.with_stored(**stored)
    )


def read_changes_with_publication_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_publication_time(
        *read_tables(spark, data_dir, "doc_feed", "commit_log")
    )


def read_exported_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(
        *read_tables(
            spark, data_dir, "index_directories", "index_files", "index_metadata"
        )
    )


def get_catalog_database(
    spark: SparkSession, url: str | None, table_prefix: str
) -> CatalogDatabase:
    """Return the database at ``url`` or the session's configured URL, falling back to in-memory Derby in local mode."""
    url = url or spark.conf.get(DATABASE_URL_SETTING, None)
    if not url and not is_local_mode(spark):
        raise ValueError(
            f"pass url or set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    return CatalogDatabase(
        spark,
        url or f"jdbc:derby:memory:catalog_{uuid.uuid4().hex};create=true",
        table_prefix,
    )


def read_saved_queries(
    spark: SparkSession, data_dir: str, kind: str, *columns: str
) -> DataFrame:
    """Read the saved searches of the given ``kind`` as a query table, including any kind-specific ``columns``."""
    searches = read_table(spark, data_dir, "saved_searches").filter(col("kind") == kind)
    return searches.select(
        col("search_id").alias("query_id"), "index_id", "query_text", *columns
    )


def matches_search_filters() -> Column:
    """Build a predicate that checks ``FILTER_FIELDS`` against a saved search's ``limits``. Null limits are ignored."""
    published_at = col("published_at")
    category_filter, published_from, published_to = (
        col("limits")[name] for name in ("category", "published_from", "published_to")
    )
    in_category = concat("category", lit("/")).startswith(
        concat(category_filter, lit("/"))
    )
    return (
        (category_filter.isNull() | in_category)
        & (published_from.isNull() | (published_at >= published_from))
        & (published_to.isNull() | (published_at < published_to))
    )


def restore_search_id(results: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and rename ``query_id`` back to ``search_id``, undoing the alias in ``read_saved_queries``."""
    return results.select(col("query_id").alias("search_id"), *columns)


def load_read_requests(
    spark: SparkSession, data_dir: str, op: str, *columns: str
) -> DataFrame:
    """Load the deduplicated read requests for ``op``, with their file key and any extra ``columns``."""
    requests = read_table(spark, data_dir, "read_requests").filter(col("op") == op)
    return requests.select("request_id", "index_id", "path", *columns).distinct()


def hex_encode_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a binary column with its uppercase hex encoding, named ``<column>_hex``, preserving column order."""
    return df.withColumn(column, F.hex(column)).withColumnRenamed(
        column, f"{column}_hex"
    )
