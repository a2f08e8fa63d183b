"""Index lifecycle jobs: build, append, publish, reload, recover, compact, rebuild, delete and reshard.

Rerunning a job in the same ``output_dir`` is idempotent. If the input differs, it fails before publishing anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from lexlake.functions.times import timestamp_ntz_literal
from lexlake.jobs.inputs import (
    FILTER_FIELDS,
    get_catalog_database,
    read_exported_catalog,
    restore_search_id,
    read_saved_queries,
    read_changes_with_publication_time,
    matches_search_filters,
)
from lexlake.operators.catalog import get_index_ids_for_op
from lexlake.operators.documents import (
    get_accepted_changes,
    count_documents_per_index,
    fetch_documents,
)
from lexlake.operators.history import is_published
from lexlake.operators.manifests import MANIFEST_PATH, summarize_manifests
from lexlake.plans.joins import flag_matches, semi_join, union_all, with_counts
from lexlake.plans.scratch import (
    frees_scratch,
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from lexlake.schema import DOCUMENT_KEY, FILE_KEY, TITLE_AND_BODY
from lexlake.search.matching import match_any
from lexlake.search.ranked import batch_search
from lexlake.search.reports import compare_hits, filter_hits
from lexlake.sources.identity import require_same_input
from lexlake.sources.tables import read_table, read_tables
from lexlake.storage.document_store import DocumentStore
from lexlake.storage.index_reader import IndexReader, Snapshot
from lexlake.storage.index_writer import IndexWriter
from lexlake.storage.table_store import TableStore, publish_tables
from lexlake.storage.term_totals import compute_term_totals
from lexlake.upkeep.deleting import deletion_list, removals
from lexlake.upkeep.publishing import IndexCatalog
from lexlake.upkeep.resharding import plan_shards, shard_id, write_shards
from lexlake.upkeep.serving import CatalogReader, publish_manifests

WEEK_STARTS = (datetime(2025, 3, 8), datetime(2025, 3, 15), datetime(2025, 3, 22))

# Schema for indexes that track which writer batch each document version came from.
_WITH_COMMIT_ID = TITLE_AND_BODY.with_stored(commit_id="bigint")
_STAGE_HITS = (
    "stage int, query_id bigint, rank int, doc_id bigint, score double, title string"
)


@frees_scratch
def index_and_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Run end to end: create the indexes, commit the feed, reload, run every search request and fetch titles."""
    base_dir = output_dir or new_scratch_path(spark, "service")
    feed, requests, directories = read_tables(
        spark, data_dir, "doc_feed", "search_requests", "index_directories"
    )
    catalog = IndexCatalog(spark, f"{base_dir}/catalog", directories=directories)
    writer = IndexWriter(spark, f"{base_dir}/indexes")
    reader = writer.reader()
    # Running the whole request log reads most posting lists anyway, so a term dictionary is not worth the write cost.
    built_snapshot = writer.build(feed, "feed", with_dictionary=False)
    snapshot = reader.reload()
    _, hits = run_concurrently(
        spark,
        lambda: catalog.publish(built_snapshot, feed),
        lambda: fetch_documents(
            batch_search(snapshot, requests, k), snapshot.documents
        ),
    )
    return hits.select("query_id", "rank", *DOCUMENT_KEY, "score", "title")


@frees_scratch
def index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register, build and publish one index per tenant in the feed, and return per-index statistics."""
    base_dir = output_dir or new_scratch_path(spark, "build")
    feed, directories = read_tables(spark, data_dir, "doc_feed", "index_directories")
    catalog = IndexCatalog(spark, f"{base_dir}/catalog", directories=directories)
    snapshot = IndexWriter(spark, f"{base_dir}/indexes").build(feed, "feed")
    tenants = flag_matches(
        catalog.publish(snapshot, feed).metadata,
        directories,
        ["index_id"],
        "was_registered",
    )
    return with_counts(
        tenants.selectExpr("index_id", "NOT was_registered AS newly_registered"),
        "index_id",
        count_documents_per_index(snapshot.rejected, "n_rejected"),
        snapshot.summary().drop("n_tokens"),
    )


@frees_scratch
def index_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = WEEK_STARTS,
) -> DataFrame:
    """Apply the feed as one commit per period delimited by ``cuts``, and return index statistics after each commit."""
    base_dir = output_dir or new_scratch_path(spark, "appends")
    writer = IndexWriter(spark, f"{base_dir}/indexes")
    catalog = IndexCatalog(spark, f"{base_dir}/catalog")
    batches = _split_by_period(read_table(spark, data_dir, "doc_feed"), "sent_at", cuts)
    writer.stage_all(batches)
    snapshots = writer.commit_all(
        batches,
        lambda snapshot: catalog.publish(
            snapshot, get_accepted_changes(batches[snapshot.commit.label])
        ),
    )
    summaries = (
        snapshot.summary(term_totals).withColumn(
            "commit_no", lit(snapshot.commit.number)
        )
        for snapshot, term_totals in zip(snapshots, compute_term_totals(snapshots))
    )
    return union_all(summaries).select(
        "commit_no", "index_id", "n_docs", "n_tokens", "n_terms", "n_postings"
    )


@frees_scratch
def incremental_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = WEEK_STARTS[1:],
    k: int = 10,
) -> DataFrame:
    """Commit the feed one period at a time, incrementally updating the term dictionary and the document store.

    The saved term queries are then planned using that dictionary, and hit titles are fetched from that store.
    """
    base_dir = output_dir or new_scratch_path(spark, "incremental")
    writer = IndexWriter(spark, f"{base_dir}/indexes", keeps_dictionary=True)
    batches = _split_by_period(read_table(spark, data_dir, "doc_feed"), "sent_at", cuts)
    writer.stage_all(batches)
    *_, latest = writer.commit_all(
        batches,
        lambda snapshot: DocumentStore.follow(f"{base_dir}/documents", snapshot),
    )
    store = DocumentStore(spark, f"{base_dir}/documents", latest.commit.label)
    hits = batch_search(
        latest, read_saved_queries(spark, data_dir, "terms", "default_fields"), k
    )
    return restore_search_id(store.fetch(hits), "rank", *DOCUMENT_KEY, "score", "title")


@frees_scratch
def index_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = WEEK_STARTS[-1:],
) -> DataFrame:
    """Commit the feed one period at a time, and return the manifests that each commit upserts into the catalog."""
    base_dir = output_dir or new_scratch_path(spark, "published")
    before = read_exported_catalog(spark, data_dir).without_repeats().without_orphans()
    catalog = IndexCatalog(
        spark,
        f"{base_dir}/catalog",
        directories=before.directories,
        metadata=before.metadata,
    )
    writer = IndexWriter(spark, f"{base_dir}/indexes")
    batches = _split_by_period(
        get_accepted_changes(read_table(spark, data_dir, "doc_feed")), "sent_at", cuts
    )
    writer.stage_all(batches, packed=False)
    reports = []
    for commit_no, (label, batch) in enumerate(batches.items(), start=1):
        after = catalog.publish(writer.commit(label), batch)
        manifests = semi_join(
            after.metadata.filter(col("path") == MANIFEST_PATH), batch, ["index_id"]
        )
        reports.append(
            flag_matches(manifests, before.metadata, FILE_KEY, "existed")
            .join(
                summarize_manifests(manifests.select("index_id"), manifests), "index_id"
            )
            .withColumn("commit_no", lit(commit_no))
        )
        before = after
    return union_all(reports).selectExpr(
        "commit_no",
        "index_id",
        "if(existed, 'replaced', 'inserted') AS outcome",
        "string(content) AS manifest",
        "max_docs - deleted_docs AS live_docs",
    )


@frees_scratch
def reader_reload_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opened_at: datetime = datetime(2025, 3, 15),
) -> DataFrame:
    """Compare the hits of each report query before and after reloading a reader opened at ``opened_at``."""
    base_dir = output_dir or new_scratch_path(spark, "indexes")
    changes = read_changes_with_publication_time(spark, data_dir)
    queries = read_saved_queries(spark, data_dir, "report")
    writer = IndexWriter(spark, base_dir)
    visible_at_open = is_published(opened_at)
    writer.stage_all(
        {
            "earlier": changes.filter(visible_at_open),
            "later": changes.filter(is_published() & ~visible_at_open),
        }
    )
    reader = IndexReader(spark, base_dir, writer.commit("earlier").commit.number)
    writer.commit("later")
    hits_before = match_any(reader.snapshot, queries)
    hits_after = match_any(reader.reload(), queries)
    return restore_search_id(
        compare_hits(queries, hits_before, hits_after),
        "hits_before",
        "hits_after",
        "gained",
        "lost",
    )


@frees_scratch
def commit_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate the index state left by interrupted writers, run recovery, and report what it published.

    Pending batches are written to a single segment, with each row tagged by its ``commit_id``, so that one restart
    publishes any number of them in one pass. The recovered batches are recorded in the ``batches`` table under
    ``recovery``.
    """
    base_dir = output_dir or new_scratch_path(spark, "indexes")
    changes = read_changes_with_publication_time(spark, data_dir)
    interrupted_writer = IndexWriter(spark, base_dir, _WITH_COMMIT_ID)
    run_concurrently(
        spark,
        lambda: interrupted_writer.stage(changes.filter(is_published()), "published"),
        lambda: interrupted_writer.stage(
            changes.filter(~is_published()), "interrupted", keep_versions=True
        ),
    )
    before = interrupted_writer.commit("published")
    catalog = IndexCatalog(spark, f"{base_dir}/catalog")
    catalog.publish(before, before.written_versions)
    after = IndexWriter(spark, base_dir, _WITH_COMMIT_ID).recover()

    recovered_versions = after.written_versions.filter(
        ~col("segment").isin(before.segments)
    )
    catalog.publish(after, recovered_versions)
    batches = recovered_versions.groupBy("index_id", "commit_id", "segment").agg(
        count("*").alias("n_rows")
    )
    batches = publish_tables(
        f"{base_dir}/recovery", after.commit.label, batches=batches
    )["batches"]
    docs_before, docs_after = (
        snapshot.documents.select(*DOCUMENT_KEY, "seq") for snapshot in (before, after)
    )
    changed_versions = (
        docs_before.union(docs_after)
        .groupBy(*DOCUMENT_KEY, "seq")
        .count()
        .filter(col("count") == 1)
    )
    return with_counts(
        after.written_versions.select("index_id").distinct(),
        "index_id",
        batches.groupBy("index_id").agg(
            F.sum("n_rows").alias("pending_rows"),
            count_distinct("commit_id").alias("pending_commits"),
        ),
        count_documents_per_index(docs_before, "docs_before"),
        count_documents_per_index(docs_after, "docs_after"),
        count_documents_per_index(
            changed_versions.select(*DOCUMENT_KEY).distinct(), "docs_changed"
        ),
    )


@frees_scratch
def index_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = WEEK_STARTS,
) -> DataFrame:
    """Write all published versions to one segment per period, compact them, and report the sizes before and after."""
    base_dir = output_dir or new_scratch_path(spark, "indexes")
    writer = IndexWriter(spark, base_dir, _WITH_COMMIT_ID)
    batches = _split_by_period(
        read_changes_with_publication_time(spark, data_dir).filter(is_published()),
        "committed_at",
        cuts,
    )
    writer.stage_all(batches, keep_versions=True)
    *_, before = map(writer.commit, batches)
    after = writer.compact()
    IndexCatalog(spark, f"{base_dir}/catalog").publish(after, before.written_versions)
    return with_counts(
        before.written_versions.groupBy("index_id").agg(
            count_distinct("commit_id").alias("commits_before"),
            count_if("live").alias("versions_before"),
        ),
        "index_id",
        count_documents_per_index(before.written_postings, "postings_before"),
        count_documents_per_index(after.documents, "docs_after"),
        count_documents_per_index(after.written_postings, "postings_after"),
    )


@frees_scratch
def index_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = "rebuild",
) -> DataFrame:
    """Rebuild the purged indexes from scratch, then publish a catalog in which each has only its new manifest.

    A later rebuild in the same directory with different indexes or documents requires a new ``label``.
    """
    base_dir = output_dir or new_scratch_path(spark, "rebuild")
    feed, catalog_calls = read_tables(spark, data_dir, "doc_feed", "catalog_calls")
    exported_catalog = read_exported_catalog(spark, data_dir).without_repeats()
    catalog = IndexCatalog(spark, f"{base_dir}/catalog", **exported_catalog.tables())
    purged_ids = get_index_ids_for_op(catalog_calls, "purge")
    target_indexes = materialize(
        flag_matches(
            purged_ids, exported_catalog.directories, ["index_id"], "was_registered"
        )
    )
    snapshot = IndexWriter(spark, f"{base_dir}/indexes").rebuild(
        target_indexes, feed, label
    )
    catalog.publish(snapshot, target_indexes, purge=True)
    return with_counts(
        target_indexes,
        "index_id",
        count_documents_per_index(exported_catalog.metadata, "purged_paths"),
        count_documents_per_index(snapshot.documents),
        count_documents_per_index(snapshot.postings, "n_postings"),
    )


@frees_scratch
def delete_by_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = "takedowns",
) -> DataFrame:
    """Delete the hits of all saved filtered queries in one commit, and return the resulting per-index statistics.

    The ``deletions`` table under ``report`` lists the deleted documents and the queries that matched them.
    """
    base_dir = output_dir or new_scratch_path(spark, "deletions")
    queries = read_saved_queries(spark, data_dir, "filtered", "limits")
    require_same_input(base_dir, f"set of searches for {label}", queries)
    writer = IndexWriter(
        spark, f"{base_dir}/indexes", TITLE_AND_BODY.with_stored(**FILTER_FIELDS)
    )
    feed = read_table(spark, data_dir, "doc_feed")
    catalog = IndexCatalog(spark, f"{base_dir}/catalog")
    built_snapshot = writer.build(feed, "feed", with_dictionary=False)
    current_snapshot = writer.snapshot()
    # Run concurrently: publishing is a series of small jobs that leaves most cores idle, and nothing here reads the catalog.
    _, hits = run_concurrently(
        spark,
        lambda: catalog.publish(built_snapshot, feed),
        lambda: materialize(
            filter_hits(current_snapshot, queries, matches_search_filters())
        ),
    )
    deletions = publish_tables(
        f"{base_dir}/report", label, deletions=deletion_list(current_snapshot, hits)
    )["deletions"]
    after = writer.append(removals(current_snapshot, deletions), label)
    _, stats = run_concurrently(
        spark,
        lambda: catalog.publish(after, deletions),
        lambda: materialize(after.summary()),
    )
    stats = stats.select("index_id", "n_docs", "n_tokens", "n_terms", "n_postings")
    return (
        count_documents_per_index(deletions, "docs_deleted")
        .join(stats, "index_id", "full")
        .fillna(0)
    )


@frees_scratch
def index_reshard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, parts: int = 25
) -> DataFrame:
    """Split each index with over ``1 / parts`` of all documents into balanced shards, and return per-shard statistics.

    The new shards are stored as indexes under ``shards``, with their own catalog. The ``shards`` table under
    ``routing`` is published last.
    """
    base_dir = output_dir or new_scratch_path(spark, "resharded")
    feed = read_table(spark, data_dir, "doc_feed")
    source_snapshot = IndexWriter(spark, f"{base_dir}/indexes").build(feed, "feed")

    def reshard() -> tuple[DataFrame, Snapshot]:
        shard_plan = materialize(plan_shards(source_snapshot, parts))
        sharded_snapshot = write_shards(
            source_snapshot,
            shard_plan,
            IndexWriter(spark, f"{base_dir}/shards"),
            "split",
        )
        IndexCatalog(spark, f"{base_dir}/shards/catalog").publish(
            sharded_snapshot, sharded_snapshot.written_versions
        )
        return shard_plan, sharded_snapshot

    def join_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
        return df.join(stats.withColumnRenamed("index_id", "stored_as"), "stored_as")

    # Resharding does not modify the source indexes, so they can be published and summarized concurrently on idle cores.
    _, source_stats, (shard_plan, sharded_snapshot) = run_concurrently(
        spark,
        lambda: IndexCatalog(spark, f"{base_dir}/catalog").publish(
            source_snapshot, feed
        ),
        lambda: materialize(source_snapshot.summary()),
        reshard,
    )
    shards = publish_tables(f"{base_dir}/routing", "split", shards=shard_plan)["shards"]
    unsharded_stats = join_stats(
        shards.filter("n_shards = 1").withColumn("stored_as", col("index_id")),
        source_stats,
    )
    sharded_stats = join_stats(
        shards.filter("n_shards > 1").withColumn("stored_as", shard_id()),
        sharded_snapshot.summary(),
    )
    return unsharded_stats.union(sharded_stats).select(
        "index_id",
        "shard",
        "first_doc_id",
        "last_doc_id",
        "n_docs",
        "n_tokens",
        "n_terms",
        "n_postings",
    )


@frees_scratch
def catalog_reader_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
    table_prefix: str = "served_",
    keep_from: datetime = datetime(2023, 6, 1),
    k: int = 10,
) -> DataFrame:
    """Run all search requests through the SQL catalog after each stage: build, recovery, deletion and compaction.

    The third stage deletes documents published before ``keep_from``. Each stage's hits are stored under ``answers``,
    and a rerun resumes after the last completed stage so that it never republishes older manifests.
    """
    base_dir = output_dir or new_scratch_path(spark, "served")
    database = get_catalog_database(spark, url, table_prefix)
    changes = read_changes_with_publication_time(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests")
    require_same_input(
        base_dir,
        "set of requests",
        requests.withColumns({"k": lit(k), "kept": timestamp_ntz_literal(keep_from)}),
    )
    writer = IndexWriter(
        spark,
        f"{base_dir}/indexes",
        TITLE_AND_BODY.with_stored(published_at="timestamp_ntz"),
    )
    batches = {
        "published": changes.filter(is_published()),
        "interrupted": changes.filter(~is_published()),
    }
    writer.stage_all(batches, packed=False)

    def delete_expired() -> Snapshot:
        recovered_snapshot = writer.commit("interrupted")
        expired_docs = recovered_snapshot.documents.filter(
            col("published_at") < timestamp_ntz_literal(keep_from)
        )
        return writer.append(
            removals(recovered_snapshot, expired_docs), "retention", packed=False
        )

    result_store = TableStore(spark, f"{base_dir}/answers", {"hits": _STAGE_HITS})
    reader = CatalogReader(database, f"{base_dir}/indexes")
    for stage, run_stage in enumerate(
        [
            lambda: writer.commit("published"),
            writer.recover,
            delete_expired,
            writer.compact,
        ],
        1,
    ):
        if not result_store.is_published(f"stage-{stage}"):
            publish_manifests(database, run_stage())
            with scratch_scope():
                snapshot = reader.reload()
                hits = fetch_documents(
                    batch_search(snapshot, requests, k), snapshot.documents
                )
                result_store.commit(
                    f"stage-{stage}",
                    append={"hits": hits.withColumn("stage", lit(stage))},
                )
    return result_store.read("hits")


def _split_by_period(
    changes: DataFrame, timestamp_col: str, cuts: Sequence[datetime]
) -> dict[str, DataFrame]:
    """Split changes at ``cuts`` into batches keyed by period label. A change on a boundary goes to the later period."""
    batches = {}
    for period_no, (start, end) in enumerate(
        pairwise([None, *sorted(cuts), None]), start=1
    ):
        batch = (
            changes
            if start is None
            else changes.filter(col(timestamp_col) >= timestamp_ntz_literal(start))
        )
        batches[f"period-{period_no}"] = (
            batch
            if end is None
            else batch.filter(col(timestamp_col) < timestamp_ntz_literal(end))
        )
    return batches
