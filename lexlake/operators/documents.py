"""Derive the current documents from a change feed.

Changes are ordered by ``seq``. An ``op`` of ``add`` upserts the whole
document, and any other ``op`` deletes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from lexlake.plans.joins import lookup, prefilter
from lexlake.plans.ranking import latest
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY, IndexSchema


def is_add() -> Column:
    return col("op") == "add"


def get_accepted_changes(feed: DataFrame) -> DataFrame:
    """Return the changes with a non-null document key."""
    return feed.filter("index_id IS NOT NULL AND doc_id IS NOT NULL")


def change_rejection_reason() -> Column:
    """Return the reason a change's document key is invalid, or null if it is valid."""
    return when(isnull("index_id"), "null_index_id").when(
        isnull("doc_id"), "null_doc_id"
    )


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return the changes with a null key column, deduplicated by ``seq``, with a ``reason``."""
    rejected = feed.filter("index_id IS NULL OR doc_id IS NULL")
    return rejected.dropDuplicates(["seq"]).withColumn(
        "reason", change_rejection_reason()
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each document, including deletes."""
    return latest(get_accepted_changes(feed), DOCUMENT_KEY)


def current_documents(feed: DataFrame) -> DataFrame:
    """Return one row per document whose latest change is an ``add``."""
    return get_latest_changes(feed).filter(is_add())


def stored_fields(documents: DataFrame, schema: IndexSchema) -> DataFrame:
    """Select the fetchable columns: the document key, the ``seq`` version if present, and the stored fields."""
    version_cols = ["seq"] if "seq" in documents.columns else []
    return documents.select(*DOCUMENT_KEY, *version_cols, *schema.stored)


def fetch_documents(hits: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Join the stored fields to each hit and add ``found``, which is false if the document no longer exists.

    The hits are materialized first, so the document store is only scanned and just the matching rows are shuffled.
    """
    hits = materialize(hits)
    candidate_docs = prefilter(stored_docs.drop("seq"), hits, DOCUMENT_KEY)
    joined = lookup(hits, candidate_docs.withColumn("found", lit(True)), DOCUMENT_KEY)
    return joined.withColumn("found", col("found").isNotNull())


def count_documents_per_index(
    documents: DataFrame, output_col: str = "n_docs"
) -> DataFrame:
    return documents.groupBy("index_id").agg(count("*").alias(output_col))
