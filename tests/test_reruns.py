"""Jobs that are run again in their output folder: after a crash, on the same input, on more input, on other input."""

from __future__ import annotations

import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lexlake import ChangedInputError, StreamTable, open_snapshot, read_published
from lexlake.jobs import collect_jobs, lifecycle, ranking, streams
from lexlake.streaming.base import TableJob
from lexlake.streaming.documents import IndexIngest
from tests.support import (
    assert_same_rows,
    get_commit_labels,
    copy_with_truncated_logs,
    read_files_recursively,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

# Each stream with the logs that it follows, and the table that it keeps.
STREAMING_JOBS = {
    streams.stream_ingest: (["doc_feed"], None),
    streams.stream_search: (["search_requests"], "answers"),
    streams.stream_term_stats: (["doc_feed"], "term_stats"),
    streams.stream_alerts: (["doc_feed"], "alerts"),
    streams.stream_metadata_upsert: (["catalog_calls"], "metadata"),
    streams.stream_search_traffic: (["search_requests"], "hourly"),
    streams.stream_search_sessions: (["search_requests"], "sessions"),
    streams.stream_fetch_attribution: (["search_requests", "doc_fetches"], "pairs"),
}
BATCHES = ["batch=0", "batch=1"]
PERSISTING_JOBS = [
    *(job for job in collect_jobs().values() if job.__module__ == lifecycle.__name__),
    ranking.stemmed_search,
]


def crash_then_grow(spark, data_dir, folder, job):
    (logs, kept), output = STREAMING_JOBS[job], str(folder / "output")
    tables = copy_with_truncated_logs(data_dir, folder / "tables", logs)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, tables, output, deliveries=1)
    shutil.copytree(data_dir, tables, dirs_exist_ok=True)
    rows = job(spark, tables, output, deliveries=1).collect()
    assert_same_rows(rows, run_sql(get_reference_sql(job), data_dir)[1])

    root = f"{output}/search" if job is streams.stream_search else output
    if kept:
        assert (
            sorted(
                marker.parts[-3]
                for marker in Path(root, kept).glob("batch=[0-9]*/*/_SUCCESS")
            )
            == BATCHES
        )
        assert StreamTable(spark, f"{root}/{kept}").read().count() == len(rows)
    else:
        assert [
            label for label in get_commit_labels(spark, root) if "batch" in label
        ] == ["batch-0", "batch-1"]
        unaddressed = (
            "SELECT DISTINCT seq FROM doc_feed WHERE index_id IS NULL OR doc_id IS NULL"
        )
        assert_same_rows(
            collect_sorted_rows(open_snapshot(spark, root).rejected, "seq"),
            run_sql(unaddressed, data_dir)[1],
        )
    with pytest.raises(ChangedInputError):
        job(spark, copy_with_truncated_logs(data_dir, folder / "tables", logs), output)


def repeat_then_grow(spark, data_dir, folder, job):
    tables = copy_with_truncated_logs(
        data_dir, folder / "tables", ["doc_feed", "catalog_calls"]
    )
    output = folder / "output"
    first = job(spark, tables, str(output)).collect()
    written = read_files_recursively(output)
    assert_same_rows(job(spark, tables, str(output)).collect(), first)
    with pytest.raises(ChangedInputError):
        job(spark, data_dir, str(output))
    assert read_files_recursively(output) == written


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    """The selected scenarios, started together. Every stream crashes once, between a commit and saving its progress."""
    calls = Counter()

    def crashing(write):
        def crash_after_the_first_batch(self, changes, number):
            write(self, changes, number)
            calls[self.folder] += 1
            if calls[self.folder] == 1:
                raise InterruptedError

        return crash_after_the_first_batch

    def run(job, folder):
        (crash_then_grow if job in STREAMING_JOBS else repeat_then_grow)(
            spark, awkward_dir, folder, job
        )

    cases = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        for job_class in (IndexIngest, TableJob):
            patch.setattr(job_class, "write", crashing(job_class.write))
        jobs = (case.callspec.params["job"] for case in cases)
        yield {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in jobs
        }


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_a_crashed_stream_takes_in_a_grown_log_and_refuses_a_shrunk_one(outcomes, job):
    outcomes[job].result()


@pytest.mark.parametrize("job", PERSISTING_JOBS, ids=lambda job: job.__name__)
def test_equal_input_changes_nothing_and_other_input_is_refused(outcomes, job):
    outcomes[job].result()


def test_a_newly_purged_index_is_rebuilt_only_under_a_new_label(
    spark, awkward_dir, tmp_path, root
):
    first = lifecycle.index_rebuild(
        spark,
        copy_with_truncated_logs(awkward_dir, tmp_path / "tables", ["catalog_calls"]),
        root,
    )
    written = read_files_recursively(Path(root))
    with pytest.raises(ChangedInputError):
        lifecycle.index_rebuild(spark, awkward_dir, root)
    assert read_files_recursively(Path(root)) == written
    second = lifecycle.index_rebuild(spark, awkward_dir, root, label="second").collect()
    assert len(second) > first.count()
    assert_same_rows(
        second, run_sql(get_reference_sql(lifecycle.index_rebuild), awkward_dir)[1]
    )


def test_recovery_records_which_batches_it_published(spark, awkward_dir, root):
    lifecycle.commit_recovery(spark, awkward_dir, root)
    pending = """
        SELECT DISTINCT f.index_id, commit_id FROM doc_feed f LEFT JOIN commit_log USING (commit_id)
        WHERE committed_at IS NULL AND f.index_id IS NOT NULL AND doc_id IS NOT NULL"""
    recorded = read_published(spark, f"{root}/recovery", "batches")
    assert_same_rows(
        collect_sorted_rows(recorded, "index_id", "commit_id"),
        run_sql(pending, awkward_dir)[1],
    )
