"""Tests that term totals computed for several commits at once match those computed per commit."""

from __future__ import annotations

import pytest

from lexlake import IndexWriter
from lexlake.storage import index_reader
from lexlake.storage.term_totals import compute_term_totals
from tests.support import changes, measured_work, collect_sorted_rows
from tests.test_derived_tables import versions


@pytest.fixture(scope="module")
def history(large, tmp_path_factory):
    """Return snapshots covering updates, stale events and reinserts. Index b ends up empty, and c has no text."""
    batches = [
        versions(large, range(2000), 100).union(
            changes(large, (5, "add", "b", 1, "lone", "sea"))
        ),
        changes(
            large, (9000, "add", "a", 1, "new", None), (1, "add", "a", 2, "late", None)
        ),
        changes(
            large,
            (9001, "delete", "a", 1, None, None),
            (6, "delete", "b", 1, None, None),
        ),
        changes(
            large, (9002, "add", "a", 1, "new", "again"), (7, "add", "c", 1, None, None)
        ),
    ]
    writer = IndexWriter(large, str(tmp_path_factory.mktemp("totals")))
    return [writer.append(batch, f"batch-{i}") for i, batch in enumerate(batches)]


@pytest.mark.parametrize("allowance, n_scans", [(0, 2), (1 << 20, 1)])
def test_postings_are_not_rescanned_per_commit(
    large, history, monkeypatch, allowance, n_scans
):
    monkeypatch.setattr(index_reader, "MAX_RETIRED_BYTES", allowance)
    with measured_work(large) as metrics:
        summaries = [
            collect_sorted_rows(snapshot.summary(totals))
            for snapshot, totals in zip(history, compute_term_totals(history))
        ]
    assert metrics["rows_read"] < (n_scans + 0.1) * history[-1].written_postings.count()
    assert summaries == [
        collect_sorted_rows(snapshot.summary()) for snapshot in history
    ]


def test_rejects_out_of_order_snapshots(history):
    with pytest.raises(ValueError, match="in order"):
        compute_term_totals(history[::-1])
