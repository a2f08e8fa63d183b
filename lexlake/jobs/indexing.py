"""Jobs that build index tables from the feed's current documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lexlake.jobs.inputs import read_current_documents, build_feed_index
from lexlake.operators import documents, indexing
from lexlake.operators.attributes import typed_fields
from lexlake.plans.scratch import frees_scratch, materialize, new_scratch_path
from lexlake.plans.sizing import repartition_by_range
from lexlake.schema import DOCUMENT_KEY, TITLE_AND_BODY
from lexlake.sources import index_tables
from lexlake.sources.identity import require_same_input
from lexlake.sources.tables import read_table
from lexlake.storage.document_store import DocumentStore

ATTRIBUTE_TYPES = {"tier": "string", "pages": "bigint", "tags": "array<string>"}


@frees_scratch
def stored_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fields of each current document. The title is stored; the body is not."""
    return build_feed_index(spark, data_dir).documents


@frees_scratch
def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title and body, returning one row per token with its position."""
    return indexing.tokenize_fields(
        read_current_documents(spark, data_dir), TITLE_AND_BODY
    )


@frees_scratch
def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index for each tenant."""
    return build_feed_index(spark, data_dir).postings


@frees_scratch
def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each index's term dictionary with document and collection frequencies."""
    return indexing.term_stats(build_feed_index(spark, data_dir).postings)


@frees_scratch
def field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document count, total tokens and average length per index and field."""
    return indexing.with_average_length(build_feed_index(spark, data_dir).statistics)


@frees_scratch
def fetch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored title for each logged fetch, setting ``found`` to false if the document does not exist."""
    fetches = (
        read_table(spark, data_dir, "doc_fetches")
        .select("fetch_id", *DOCUMENT_KEY)
        .distinct()
    )
    results = documents.fetch_documents(
        fetches, build_feed_index(spark, data_dir).documents
    )
    return results.select("fetch_id", *DOCUMENT_KEY, "found", "title")


@frees_scratch
def document_store_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the logged fetches from a bucketed document store, built in ``output_dir`` on the first run."""
    output_path = output_dir or new_scratch_path(spark, "documents")
    stored_docs = build_feed_index(spark, data_dir).documents
    if output_dir:
        require_same_input(output_path, "set of documents", stored_docs)
    fetches = (
        read_table(spark, data_dir, "doc_fetches")
        .select("fetch_id", *DOCUMENT_KEY)
        .distinct()
    )
    results = DocumentStore.publish(output_path, stored_docs, "feed").fetch(fetches)
    return results.select("fetch_id", *DOCUMENT_KEY, "found", "title")


@frees_scratch
def index_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the document store with one prefix per index, then read the whole table back."""
    output_path = output_dir or new_scratch_path(spark, "stored-fields")
    index_tables.write_index_table(
        build_feed_index(spark, data_dir).documents, output_path, ["doc_id"]
    )
    return index_tables.read_index_table(
        spark, output_path, "index_id string, doc_id bigint, seq bigint, title string"
    )


@frees_scratch
def index_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_id: str | None = None,
) -> DataFrame:
    """Write all postings and read back a single index (the largest by default) without scanning the others."""
    output_path = output_dir or new_scratch_path(spark, "postings")
    current_docs = read_current_documents(spark, data_dir)
    _write_postings(current_docs, output_path)
    indexes_by_size = documents.count_documents_per_index(current_docs).orderBy(
        desc("n_docs"), "index_id"
    )
    index_ids = (
        [row.index_id for row in indexes_by_size.take(1)]
        if index_id is None
        else [index_id]
    )
    return index_tables.read_index_table(
        spark, output_path, indexing.POSTINGS_SCHEMA, index_ids
    )


@frees_scratch
def active_index_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all postings and read back the indexes that have logged fetches, without scanning the others."""
    output_path = output_dir or new_scratch_path(spark, "postings")
    _write_postings(read_current_documents(spark, data_dir), output_path)
    return index_tables.read_index_table(
        spark,
        output_path,
        indexing.POSTINGS_SCHEMA,
        read_table(spark, data_dir, "doc_fetches"),
    )


@frees_scratch
def typed_field_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's JSON attributes as typed columns and quarantine those that do not match the schema."""
    output_path = output_dir or new_scratch_path(spark, "typed-fields")
    parsed = materialize(
        typed_fields(read_current_documents(spark, data_dir), "attrs", ATTRIBUTE_TYPES)
    )
    rejected = parsed.filter(col("rejected_text").isNotNull()).drop(*ATTRIBUTE_TYPES)
    rejected.write.parquet(f"{output_path}/rejected")
    fields = parsed.drop("rejected_text")
    index_tables.write_index_table(fields, f"{output_path}/fields", ["doc_id"])
    return index_tables.read_index_table(
        spark, f"{output_path}/fields", fields.schema.toDDL()
    )


def _write_postings(current: DataFrame, folder: str) -> None:
    sorted_docs = repartition_by_range(current, *DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    postings = indexing.build_postings(sorted_docs, TITLE_AND_BODY)
    index_tables.write_clustered(postings, folder, ["term", "doc_id"])
