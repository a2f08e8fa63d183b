"""Tests that stages building postings scale their task count with input size without changing results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexlake import CorpusIndex, IndexWriter
from lexlake.jobs import indexing
from lexlake.plans import sizing
from lexlake.plans.scratch import materialize
from lexlake.sources.index_tables import read_index_table
from lexlake.sources.tables import read_table
from lexlake.storage import index_reader
from tests.support import (
    assert_same_rows,
    measured_work,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)


def mock_large_table_size(df, monkeypatch):
    """Lower ``BYTES_PER_TASK`` so that ``df`` needs at least ``max(cores + 2, 10)`` tasks."""
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism + 2, 10)
    monkeypatch.setattr(
        sizing, "BYTES_PER_TASK", sizing.get_source_bytes(df) // n_tasks
    )


def max_task_row_fraction(files):
    """Return the largest fraction of the rows in ``files`` written by a single task."""
    rows_by_task = Counter()
    for file in files:
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values()) / rows_by_task.total()


@pytest.fixture
def feed(large, monkeypatch):
    body_expr = "array_join(transform(sequence(1, 40), n -> 'w' || pmod(hash(id, n), 500)), ' ') AS body"
    columns = (
        "id AS seq",
        "'add' AS op",
        "string(id % 2) AS index_id",
        "id AS doc_id",
        "'sea' AS title",
        body_expr,
    )
    df = materialize(large.range(0, 1000, 1, 1).selectExpr(*columns))
    mock_large_table_size(df, monkeypatch)
    return df


def test_partition_estimate_counts_each_source_once_and_ignores_unknown_sizes(
    large, feed
):
    assert (
        sizing.estimate_num_partitions(feed)
        == sizing.estimate_num_partitions(feed.union(feed))
        >= 10
    )
    assert (
        sizing.estimate_num_partitions(
            large.createDataFrame(large.sparkContext.emptyRDD(), "id bigint")
        )
        is None
    )


def test_partition_estimate_rounds_up_to_multiple_of_core_count(
    large, feed, monkeypatch
):
    n_cores = large.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "BYTES_PER_TASK", sizing.get_source_bytes(feed) // n_cores
    )
    assert sizing.estimate_num_partitions(feed) == 2 * n_cores


@pytest.mark.parametrize("options", [{}, {"keep_versions": True}, {"packed": False}])
def test_large_batch_sort_is_distributed_across_tasks(large, feed, root, options):
    snapshot = IndexWriter(large, root).append(feed, "all", **options)
    assert (
        max_task_row_fraction(
            Path(root).glob("segments/*/data/table=postings/**/*.parquet")
        )
        < 0.2
    )
    assert collect_sorted_rows(snapshot.postings) == collect_sorted_rows(
        CorpusIndex(feed).postings
    )


def test_large_dictionary_aggregation_is_distributed_across_tasks(large, feed, root):
    snapshot = IndexWriter(large, root).append(feed, "all", with_dictionary=True)
    assert max_task_row_fraction(Path(root).glob("dictionaries/*/*.parquet")) < 0.2
    assert collect_sorted_rows(snapshot.term_stats()) == collect_sorted_rows(
        CorpusIndex(feed).term_stats()
    )


@pytest.mark.parametrize("job", [indexing.active_index_scan, indexing.index_scan])
def test_large_postings_export_sort_is_distributed_across_tasks(
    large, sample_dir, root, monkeypatch, job
):
    mock_large_table_size(read_table(large, sample_dir, "doc_feed"), monkeypatch)
    assert_same_rows(
        job(large, sample_dir, root).collect(),
        run_sql(get_reference_sql(job), sample_dir)[1],
    )
    assert max_task_row_fraction(Path(root).glob("*/*.parquet")) < 0.2


def test_vocabulary_aggregation_of_single_large_file_is_distributed_across_tasks(
    large, feed, monkeypatch
):
    with measured_work(large) as metrics:
        vocabulary_rows = collect_sorted_rows(CorpusIndex(feed).vocabulary())
    # Each task shuffles the terms of its own documents, which cover nearly the whole vocabulary of their index.
    assert metrics["rows_shuffled"] > 4 * len(vocabulary_rows)
    monkeypatch.undo()
    assert vocabulary_rows == collect_sorted_rows(CorpusIndex(feed).vocabulary())


@pytest.mark.parametrize("allowance", [0, 1 << 20])
def test_filtering_retired_versions_does_not_shuffle_live_postings(
    large, feed, root, monkeypatch, allowance
):
    monkeypatch.setattr(index_reader, "MAX_RETIRED_BYTES", allowance)
    writer = IndexWriter(large, root)
    writer.append(feed, "all")
    deletes_df = feed.filter("doc_id < 20").selectExpr(
        "* EXCEPT (seq, op)", "seq + 1000 AS seq", "'delete' AS op"
    )
    snapshot = writer.append(deletes_df, "fewer")
    with measured_work(large) as metrics:
        postings = collect_sorted_rows(snapshot.postings)
    assert metrics["rows_shuffled"] < len(postings) / 10
    assert (
        postings
        == collect_sorted_rows(CorpusIndex(feed.filter("doc_id >= 20")).postings)
        == collect_sorted_rows(writer.compact().postings)
    )


def test_partition_discovery_limits_tasks_without_changing_session_config(spark, root):
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    jvm_context = spark.sparkContext._jsc.sc()
    for i in range(n_tasks + 100):
        Path(root, f"prefix=idx-{i}").mkdir(parents=True)
        pq.write_table(
            pa.table({"doc_id": [i]}), Path(root, f"prefix=idx-{i}", "part.parquet")
        )
    job_id = jvm_context.dagScheduler().numTotalJobs()
    assert (
        len(
            read_index_table(spark, root, "index_id string, doc_id bigint").inputFiles()
        )
        == n_tasks + 100
    )
    jvm_context.listenerBus().waitUntilEmpty()
    assert jvm_context.statusStore().job(job_id).numTasks() == n_tasks
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )
