"""Jobs that analyze document history and reader and writer activity from the commit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lexlake.jobs.inputs import read_changes_with_publication_time
from lexlake.operators import commit_audits, history
from lexlake.plans.scratch import frees_scratch
from lexlake.schema import TITLE_AND_BODY
from lexlake.sources.tables import read_table, read_tables


@frees_scratch
def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2025, 3, 15),
    new: datetime = datetime(2025, 3, 22),
) -> DataFrame:
    """Return the documents a replica must add, remove or update to move from the ``old`` snapshot to the ``new``."""
    return history.snapshot_diff(
        read_changes_with_publication_time(spark, data_dir),
        old,
        new,
        TITLE_AND_BODY.searchable,
    )


@frees_scratch
def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval during which each document version was searchable."""
    return history.visibility_periods(
        read_changes_with_publication_time(spark, data_dir)
    )


@frees_scratch
def index_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each index's searchable documents at the end of each day, along with daily additions and removals."""
    return history.index_growth(read_changes_with_publication_time(spark, data_dir))


@frees_scratch
def publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency per index between sending a change and the commit that makes it searchable."""
    return history.publish_delay(read_changes_with_publication_time(spark, data_dir))


@frees_scratch
def reader_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit visible to each search and the staleness of its reader."""
    return commit_audits.compute_reader_staleness(
        *read_tables(spark, data_dir, "search_requests", "commit_log")
    )


@frees_scratch
def writer_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent writes to the same index by different writers."""
    return commit_audits.find_writer_overlaps(read_table(spark, data_dir, "commit_log"))
