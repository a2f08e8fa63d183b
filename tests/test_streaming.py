"""Tests for streaming job state, late data, compaction and scaling with history size."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lexlake import (
    ChangedInputError,
    CorpusIndex,
    IndexWriter,
    StreamTable,
    streaming_session,
)
from lexlake.plans.joins import union_all
from lexlake.session import STREAMING_SETTINGS
from lexlake.sources.replay import read_stream
from lexlake.sources.tables import SCHEMAS
from lexlake.streaming.documents import AlertsJob, IndexIngest, TermStatisticsJob
from lexlake.streaming.metadata import MetadataUpsertJob
from lexlake.streaming.requests import (
    FetchAttributionJob,
    SearchJob,
    SessionizationJob,
    HourlyTrafficJob,
)
from lexlake.streaming.versions import IDS_PER_STATE_ROW
from tests.support import (
    changes,
    documents,
    read_files_recursively,
    measured_work,
    queries,
    collect_sorted_rows,
    table,
)

NOON = datetime(2025, 3, 1, 12)
_INDEX_ID_EXPR = "string(id % 300) index_id"
_TIMESTAMP_EXPR = f"timestamp_ntz '{NOON}' + make_dt_interval(0, 0, 0, id)"
# Expressions that generate each log from ``id``. A feed row inserts or updates a document in one of 300 indexes.
LOG_COLUMN_EXPRS = {
    "doc_feed": [
        "id seq",
        "'add' op",
        _INDEX_ID_EXPR,
        "pmod(hash(id), id div 300 + 1) doc_id",
        "'sea' title",
    ],
    "search_requests": [
        "id query_id",
        _INDEX_ID_EXPR,
        "id % 7 user_id",
        f"{_TIMESTAMP_EXPR} requested_at",
    ],
    "doc_fetches": [
        "id fetch_id",
        "id query_id",
        _INDEX_ID_EXPR,
        f"{_TIMESTAMP_EXPR} fetched_at",
    ],
    "catalog_calls": [
        "id seq",
        "'write' op",
        _INDEX_ID_EXPR,
        "string(id div 9) path",
        "X'00' content",
    ],
}


@pytest.fixture(scope="module")
def session(spark):
    """Return a streaming session with few state partitions, since each state store is slow to open."""
    session = streaming_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def deliver(job, compact_every=None, **batches):
    """Append each batch to its input log, run the job to completion and return the last query progress."""
    for name, df in batches.items():
        df.write.mode("append").parquet(f"{job.folder}/inbox/{name}")
    streams = (
        read_stream(job.spark, f"{job.folder}/inbox/{name}", name) for name in batches
    )
    query = job.start(*streams, compact_every=compact_every)
    query.awaitTermination()
    return query.lastProgress


def make_search_requests(spark, *minutes):
    timestamps = [NOON + timedelta(minutes=minute) for minute in minutes]
    rows = [
        (minute, "a", 1, "sea", ts, None, ts) for minute, ts in zip(minutes, timestamps)
    ]
    return table(spark, SCHEMAS["search_requests"], rows)


JOBS = {
    "ingest": (IndexIngest, ["doc_feed"]),
    "term_stats": (TermStatisticsJob, ["doc_feed"]),
    "alerts": (
        lambda spark, root: AlertsJob(spark, root, queries(spark, "7", ["sea"])),
        ["doc_feed"],
    ),
    "metadata": (MetadataUpsertJob, ["catalog_calls"]),
    "search": (
        lambda spark, root: SearchJob(spark, root, CorpusIndex(documents(spark, []))),
        ["search_requests"],
    ),
    "traffic": (HourlyTrafficJob, ["search_requests"]),
    "sessions": (SessionizationJob, ["search_requests"]),
    "attribution": (FetchAttributionJob, ["search_requests", "doc_fetches"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_rows_read_per_batch_do_not_grow_with_history(session, root, name):
    job_factory, logs = JOBS[name]
    job = job_factory(session, root)

    def measure_rows_read(start, end):
        with measured_work(session) as metrics:
            progress = deliver(
                job,
                **{
                    log: session.range(start, end, 1, 2).selectExpr(
                        *LOG_COLUMN_EXPRS[log]
                    )
                    for log in logs
                },
            )
        assert {
            "rocksdbGetCount" in operator.customMetrics
            for operator in progress.stateOperators
        } == {True}
        return metrics["rows_read"]

    _, baseline_reads, final_reads_warmup, final_reads = (
        measure_rows_read(*bounds)
        for bounds in [(0, 3000), (3000, 3600), (3600, 30_000), (30_000, 30_600)]
    )
    assert 600 <= final_reads <= 1.05 * baseline_reads


def test_streaming_session_preserves_caller_session_and_config_overrides(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert (
        streaming_session(spark).conf.get(provider_key)
        == STREAMING_SETTINGS[provider_key]
    )
    assert spark.conf.get(provider_key, None) is None
    custom_session = spark.newSession()
    custom_session.conf.set(provider_key, spark.conf.get(provider_key))
    assert streaming_session(custom_session).conf.get(provider_key) == spark.conf.get(
        provider_key
    )


def test_late_request_merges_sessions_after_compaction(session, root):
    job = SessionizationJob(session, root)
    deliver(job, search_requests=make_search_requests(session, 0, 60))
    deliver(job, compact_every=2, search_requests=make_search_requests(session, 91))
    assert collect_sorted_rows(job.table("sessions"), "n_requests") == [
        (1,),
        (1,),
        (1,),
    ]
    assert {Path(file).parts[-3] for file in job.table("sessions").inputFiles()} == {
        "through=1"
    }
    deliver(job, search_requests=make_search_requests(session, 30, 60))
    assert collect_sorted_rows(
        job.table("sessions"), "session_start", "n_requests"
    ) == [
        (NOON, 3),
        (NOON + timedelta(minutes=91), 1),
    ]
    with pytest.raises(ChangedInputError):
        SessionizationJob(session, root, gap=timedelta(hours=1))


def test_fetch_is_attributed_once_regardless_of_arrival_order(session, root):
    def make_fetches(*rows):
        fetch_rows = [
            (fetch_id, query_id, "a", 7, NOON + timedelta(minutes=minute))
            for fetch_id, query_id, minute in rows
        ]
        return table(session, SCHEMAS["doc_fetches"], fetch_rows)

    job = FetchAttributionJob(session, root)
    deliver(
        job,
        search_requests=make_search_requests(session, 0),
        doc_fetches=make_fetches((1, 5, 15), (2, 5, 16)),
    )
    deliver(
        job,
        search_requests=make_search_requests(session, 0, 5, 5),
        doc_fetches=make_fetches((1, 5, 15), (3, 0, 0), (4, 5, 4)),
    )
    assert collect_sorted_rows(
        job.table("pairs"), "fetch_id", "query_id", "wait_seconds"
    ) == [(1, 5, 600.0), (3, 0, 0.0)]


# These batches leave one live document, titled "Sea". One delete has the same seq as the version it deletes.
CORRECTION_BATCHES = [
    [
        (1, "add", "a", 1, "sea sea", None),
        (2, "add", "a", 2, "sea whale", None),
        (0, "add", "b", -(2**63), "x", "y"),
    ],
    [(5, "add", "a", 1, "sea", None), (6, "add", "a", 2**63 - 1, "land", "ho")],
    [
        (4, "delete", "a", 2, None, None),
        (7, "add", "a", 1, "sea", "..."),
        (6, "delete", "a", 2**63 - 1, None, None),
    ],
    [
        (3, "add", "a", 2, "late whale", None),
        (8, "add", "a", 1, "Sea", ""),
        (9, "delete", "b", -(2**63), None, None),
    ],
]


def test_term_counts_are_retracted_across_compaction(session, root):
    for batch in CORRECTION_BATCHES:
        deliver(
            TermStatisticsJob(session, root),
            compact_every=3,
            doc_feed=changes(session, *batch),
        )
    assert collect_sorted_rows(StreamTable(session, f"{root}/term_stats").read()) == [
        ("a", "title", "sea", 1, 1)
    ]


def test_ingest_rejects_indexes_modified_by_another_writer(session, root):
    IndexWriter(session, root).append(changes(session, *CORRECTION_BATCHES[0]), "bulk")
    with pytest.raises(ValueError, match="bulk"):
        IndexIngest(session, root)


def test_takeover_does_not_rescan_existing_data_after_first_batch(session, root):
    def make_feed(first_seq, step):
        columns = (
            f"id + {first_seq} seq",
            "'add' op",
            "'a' index_id",
            "id doc_id",
            "'sea' title",
            "'' body",
        )
        return session.range(0, 30_000, step, 2).selectExpr(*columns)

    IndexWriter(session, root).build(make_feed(0, 1), "bulk")
    job = IndexIngest(session, root, takeover="live")
    deliver(job, doc_feed=changes(session))
    with measured_work(session) as metrics:
        deliver(job, doc_feed=make_feed(30_000, 100))
    assert metrics["rows_read"] < 10_000
    assert job.writer.snapshot().retired.count() == 300


def test_frequently_updated_document_is_deduplicated_before_shuffle(session, root):
    columns = "id seq", "'add' op", "'a' index_id", "1L doc_id", "'v' || id title"
    feed_df = session.range(0, 50_000, 1, 4).selectExpr(*columns)
    job = TermStatisticsJob(session, root)
    with measured_work(session) as metrics:
        deliver(job, doc_feed=feed_df)
    assert metrics["rows_shuffled"] < 50
    assert collect_sorted_rows(job.table("term_stats"), "term", "df") == [("v49999", 1)]


def test_stream_table_ignores_incomplete_writes_and_is_idempotent(spark, root):
    def make_counts(*rows):
        return table(spark, "key string, n bigint", rows)

    stream_table = StreamTable.declare(
        spark, root, "key string, n bigint", ["totals", ["key"], ["n"]]
    )
    assert stream_table.read().collect() == []
    stream_table.write(0, make_counts(("a", 1), ("b", 1)))
    for kind in ("batch", "through"):
        writer = make_counts(("a", 100)).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{root}/{kind}=1/0-stopped")
    assert collect_sorted_rows(stream_table.read()) == [("a", 1), ("b", 1)]

    stream_table.write(1, union_all([make_counts(("a", 2)), make_counts(("b", -1))]))
    pre_compaction_df = stream_table.read()
    stream_table.compact()
    files_before_retry = read_files_recursively(Path(root))
    stream_table.write(1, make_counts(("a", 2)))
    stream_table.compact()
    assert read_files_recursively(Path(root)) == files_before_retry
    assert (
        collect_sorted_rows(StreamTable(spark, root).read())
        == collect_sorted_rows(pre_compaction_df)
        == [("a", 3)]
    )
    with pytest.raises(FileNotFoundError):
        StreamTable(spark, f"{root}/other")


def make_add_events(session, first_seq, n_docs, title):
    """Return one add event for each of the first ``n_docs`` documents in a single index."""
    columns = (
        f"id + {first_seq} seq",
        "'add' op",
        "'a' index_id",
        "id doc_id",
        f"'{title}' title",
    )
    return session.range(n_docs).selectExpr(*columns)


def test_ingest_batches_python_calls_for_adjacent_doc_ids(session, root):
    progress = deliver(
        IndexIngest(session, root), doc_feed=make_add_events(session, 0, 2000, "sea")
    )
    assert progress["stateOperators"][0]["numRowsUpdated"] <= 4
    job = IndexIngest(session, root)
    deliver(job, doc_feed=make_add_events(session, 2000, 700, "lake"))
    counts_df = job.writer.snapshot().term_stats().select("term", "df")
    assert dict(counts_df.collect()) == {"sea": 1300, "lake": 700}


def test_ingest_resumes_when_ids_per_state_row_was_not_recorded(
    session, root, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(IndexIngest, "_ids_per_state_row", lambda job: IDS_PER_STATE_ROW)
        deliver(
            IndexIngest(session, root),
            doc_feed=make_add_events(session, 0, 2000, "sea"),
        )
    job = IndexIngest(session, root)
    deliver(job, doc_feed=make_add_events(session, 2000, 700, "lake"))
    counts_df = job.writer.snapshot().term_stats().select("term", "df")
    assert dict(counts_df.collect()) == {"sea": 1300, "lake": 700}
