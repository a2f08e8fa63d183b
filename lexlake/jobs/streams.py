"""Streaming jobs that replay stored logs.

Each log is replayed in ``deliveries`` batches. After each batch the job resumes from its checkpoint, processes the
available data and stops, as it would under a scheduler. The output is compacted at the end. Rerunning a job in the
same directory processes only new log records. For a live source, use the ``lexlake.streaming`` classes directly.
"""

from __future__ import annotations

from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexlake.functions.times import timestamp_ntz_literal
from lexlake.jobs.inputs import restore_search_id, read_saved_queries, hex_encode_column
from lexlake.operators.documents import count_documents_per_index
from lexlake.plans.joins import with_counts
from lexlake.plans.scratch import frees_scratch, new_scratch_path
from lexlake.session import streaming_session
from lexlake.sources.replay import LogReplay
from lexlake.sources.tables import read_table
from lexlake.storage.index_writer import IndexWriter
from lexlake.streaming.base import StreamJob
from lexlake.streaming.documents import AlertsJob, IndexIngest, TermStatisticsJob
from lexlake.streaming.metadata import MetadataUpsertJob
from lexlake.streaming.requests import (
    FetchAttributionJob,
    SearchJob,
    SessionizationJob,
    HourlyTrafficJob,
)


@frees_scratch
def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
    max_segments: int = 16,
) -> DataFrame:
    """Index the feed with one commit per micro-batch and return the final postings.

    The indexes are compacted only if they have more than ``max_segments`` segments.
    """
    job = IndexIngest(spark, output_dir or new_scratch_path(spark, "ingest"))
    _replay_stream(job, data_dir, deliveries, ["doc_feed"], compact=False)
    if len(job.writer.snapshot().segments) > max_segments:
        job.compact()
    return job.writer.snapshot().postings


@frees_scratch
def stream_takeover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_until: datetime = datetime(2025, 3, 15),
    deliveries: int = 2,
) -> DataFrame:
    """Backfill the indexes from the changes sent before ``built_until``, then switch to streaming ingestion.

    The stream reads the whole feed and skips changes covered by the backfill. For each index, the result has the
    number of backfilled documents, how many of those the stream replaced or deleted, and the final index statistics.
    """
    index_dir = output_dir or new_scratch_path(spark, "takeover")
    feed = read_table(spark, data_dir, "doc_feed")
    backlog = feed.filter(col("sent_at") < timestamp_ntz_literal(built_until))
    backfill = IndexWriter(spark, index_dir).build(
        backlog, "backlog", with_dictionary=False
    )
    job = IndexIngest(spark, index_dir, takeover="live")
    _replay_stream(job, data_dir, deliveries, ["doc_feed"], compact=False)
    snapshot = job.writer.snapshot()
    return with_counts(
        snapshot.written_versions.select("index_id").distinct(),
        "index_id",
        count_documents_per_index(backfill.documents, "docs_built"),
        count_documents_per_index(
            snapshot.retired.filter(
                col("live") & col("segment").isin(backfill.segments)
            ),
            "docs_retired",
        ),
        snapshot.summary().select(
            "index_id", "n_docs", "n_tokens", "n_terms", "n_postings"
        ),
    )


@frees_scratch
def stream_term_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Update term statistics incrementally as documents are added, replaced and deleted."""
    job = TermStatisticsJob(spark, output_dir or new_scratch_path(spark, "term-stats"))
    _replay_stream(job, data_dir, deliveries, ["doc_feed"])
    return job.table("term_stats")


@frees_scratch
def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Emit one alert per saved search and document as matching versions arrive."""
    job = AlertsJob(
        spark,
        output_dir or new_scratch_path(spark, "alerts"),
        read_saved_queries(spark, data_dir, "alert"),
    )
    _replay_stream(job, data_dir, deliveries, ["doc_feed"])
    return restore_search_id(
        job.table("alerts"), "doc_id", "first_seq", "title", "n_versions"
    )


@frees_scratch
def stream_metadata_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert metadata from a stream that may contain late or duplicate writes."""
    initial_metadata = read_table(spark, data_dir, "index_metadata")
    job = MetadataUpsertJob(
        spark, output_dir or new_scratch_path(spark, "metadata"), initial_metadata
    )
    _replay_stream(job, data_dir, deliveries, ["catalog_calls"])
    return hex_encode_column(job.table("metadata"), "content")


@frees_scratch
def stream_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Index the feed, then run each incoming search request once against that snapshot."""
    base_dir = output_dir or new_scratch_path(spark, "search")
    feed = read_table(spark, data_dir, "doc_feed")
    snapshot = IndexWriter(spark, f"{base_dir}/indexes").append(
        feed, "feed", with_dictionary=True
    )
    job = SearchJob(spark, f"{base_dir}/search", snapshot)
    _replay_stream(job, data_dir, deliveries, ["search_requests"])
    return job.table("answers")


@frees_scratch
def stream_search_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Count requests, users and late-arriving log records per index and hour."""
    job = HourlyTrafficJob(spark, output_dir or new_scratch_path(spark, "traffic"))
    _replay_stream(job, data_dir, deliveries, ["search_requests"])
    return job.table("hourly")


@frees_scratch
def stream_search_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Sessionize searches per user and index with a 30-minute inactivity gap."""
    job = SessionizationJob(spark, output_dir or new_scratch_path(spark, "sessions"))
    _replay_stream(job, data_dir, deliveries, ["search_requests"])
    return job.table("sessions")


@frees_scratch
def stream_fetch_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Join each fetch to its originating search within a 10-minute attribution window."""
    job = FetchAttributionJob(
        spark, output_dir or new_scratch_path(spark, "attribution")
    )
    _replay_stream(job, data_dir, deliveries, ["search_requests", "doc_fetches"])
    return job.table("pairs")


def _replay_stream(
    job: StreamJob,
    data_dir: str,
    deliveries: int,
    tables: list[str],
    compact: bool = True,
) -> None:
    session = streaming_session(job.spark)
    replays = [
        LogReplay(session, data_dir, name, f"{job.folder}/inbox/{name}", deliveries)
        for name in tables
    ]

    def process_available() -> None:
        job.start(*(replay.stream() for replay in replays)).awaitTermination()

    if all(replay.has_delivered() for replay in replays):
        process_available()
    for _ in zip_longest(*(replay.deliver() for replay in replays)):
        process_available()
    if compact:
        job.compact()
