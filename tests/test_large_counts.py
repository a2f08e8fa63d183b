"""Tests that counts over large stored indexes need few postings scans and match the reference results."""

from __future__ import annotations

from threading import Event

import pytest

from lexlake import CorpusIndex, IndexWriter
from lexlake.operators.dictionary import (
    posting_block_id,
    build_dictionary,
    aggregate_posting_runs,
    merge_blocks,
)
from lexlake.operators.documents import current_documents
from lexlake.plans.scratch import materialize
from tests.support import measured_work, collect_sorted_rows, settings
from tests.test_derived_tables import versions
from tests.test_task_sizes import mock_large_table_size


@pytest.fixture
def feed(large, monkeypatch):
    df = materialize(
        versions(large, range(3000), 0).union(
            versions(large, range(50), 4000, index_id="b")
        )
    )
    mock_large_table_size(df, monkeypatch)
    return df


def test_posting_runs_aggregate_in_any_order_and_across_arrow_batches(large):
    postings = CorpusIndex(versions(large, range(200), 0)).postings.withColumn(
        "block", posting_block_id()
    )
    expected = build_dictionary(postings.selectExpr("*", "1 AS sign"))
    with settings(large, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for df in (postings, postings.sort("term", "block")):
            assert collect_sorted_rows(
                merge_blocks(aggregate_posting_runs(df)), *expected.columns
            ) == collect_sorted_rows(expected)


def test_dictionary_update_scans_large_segments_once_for_superseded_postings(
    large, feed, root
):
    writer = IndexWriter(large, root, keeps_dictionary=True)
    n_postings = writer.append(feed, "all").postings.count()
    # Some updates replace a document; others arrive late and are already superseded.
    updates = materialize(
        versions(large, range(0, 3000, 60), 10_000).union(
            versions(large, range(1, 3000, 60), -9000)
        )
    )
    writer.stage(updates, "later")
    with measured_work(large) as metrics:
        snapshot = writer.commit("later")
    assert metrics["rows_read"] < 2 * n_postings
    assert collect_sorted_rows(snapshot.term_stats()) == collect_sorted_rows(
        CorpusIndex(current_documents(feed.union(updates))).term_stats()
    )


def test_commit_callbacks_run_in_order_and_concurrently_with_next_commit(
    spark, root, monkeypatch
):
    writer = IndexWriter(spark, root)
    callback_started = Event()
    callback_calls = []
    writer.stage_all(
        {
            label: versions(spark, range(5), first_seq)
            for label, first_seq in (("one", 0), ("two", 10))
        }
    )
    original_commit = writer.commit
    monkeypatch.setattr(
        writer,
        "commit",
        lambda label: (label == "one" or callback_started.wait(20))
        and original_commit(label),
    )

    def on_commit(snapshot):
        callback_started.set()
        callback_calls.append((snapshot.commit.label, "two" in writer.labels()))

    assert [
        snapshot.commit.number
        for snapshot in writer.commit_all(["one", "two"], on_commit)
    ] == [1, 2]
    assert callback_calls == [("one", False), ("two", True)]
