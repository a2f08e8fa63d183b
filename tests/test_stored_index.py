"""Commits, pinned readers, recovery, compaction and rebuilds of stored indexes."""

from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, day, expr

from lexlake import (
    TITLE_AND_BODY,
    ChangedInputError,
    CorpusIndex,
    DocumentStore,
    IndexReader,
    IndexWriter,
    current_documents,
    open_snapshot,
)
from lexlake.jobs import lifecycle
from lexlake.operators.manifests import summarize_manifests
from lexlake.plans.scratch import run_concurrently
from lexlake.plans.sizing import MAX_LITERALS
from lexlake.search import matching
from lexlake.sources.index_tables import read_index_table
from lexlake.sources.tables import read_table
from lexlake.storage.commits import CommitLog, ConcurrentCommitError
from lexlake.storage.table_store import read_published
from tests.support import (
    changes,
    get_commit_labels,
    get_executed_plan,
    read_files_recursively,
    measured_work,
    get_plan_metrics,
    queries,
    collect_sorted_rows,
    table,
)

FIRST_BATCH = [
    (10, "add", "a", 1, "old sea", "salt"),
    (11, "add", "a", 2, "sea", None),
    (12, "add", "007", 1, "sea", ""),
]
SECOND_BATCH = [
    (20, "add", "a", 1, "new land", "sea sea"),
    (21, "delete", "a", 2, None, None),
    (5, "add", "007", 1, "late and overtaken", None),
    (12, "add", "007", 1, "sea", ""),
    (22, "add", "a", None, "no id", None),
]


def collect_index_contents(index):
    tables = index.documents, index.postings, index.statistics
    return run_concurrently(
        index.documents.sparkSession,
        *(lambda rows=rows: collect_sorted_rows(rows) for rows in tables),
    )


def collect_bulk_index_contents(spark, *rows):
    return collect_index_contents(CorpusIndex(current_documents(changes(spark, *rows))))


def test_appends_equal_a_bulk_build_and_leave_earlier_commits_alone(spark, root):
    writer = IndexWriter(spark, root)
    writer.build(changes(spark, *FIRST_BATCH), "first")
    first_files = read_files_recursively(Path(root))
    second = writer.append(changes(spark, *SECOND_BATCH), "second")
    all_files = read_files_recursively(Path(root))

    assert collect_index_contents(second) == collect_bulk_index_contents(
        spark, *FIRST_BATCH, *SECOND_BATCH
    )
    assert collect_sorted_rows(second.rejected, "seq", "reason") == [
        (22, "null_doc_id")
    ]
    assert first_files.items() <= all_files.items()
    assert collect_index_contents(
        open_snapshot(spark, root, as_of=1)
    ) == collect_bulk_index_contents(spark, *FIRST_BATCH)

    replayed = IndexWriter(spark, root).append(changes(spark, *SECOND_BATCH), "second")
    assert replayed.commit == second.commit
    assert read_files_recursively(Path(root)) == all_files


def test_a_restart_publishes_complete_batches_once_and_never_half_written_ones(
    spark, root, monkeypatch
):
    writer = IndexWriter(spark, root)
    writer.stage(changes(spark, *FIRST_BATCH), "complete")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("lexlake.sources.folders.Folder.create_json", lambda *_: 1 / 0)
        writer.append(changes(spark, *SECOND_BATCH), "half-written")
    assert collect_index_contents(open_snapshot(spark, root)) == [[], [], []]

    restarted = IndexWriter(spark, root)
    assert restarted.pending() == ["complete"]
    assert collect_index_contents(restarted.recover()) == collect_bulk_index_contents(
        spark, *FIRST_BATCH
    )
    recovered_files = read_files_recursively(Path(root))
    IndexWriter(spark, root).recover()
    assert read_files_recursively(Path(root)) == recovered_files


def test_compaction_keeps_results_earlier_readers_and_removals(spark, root):
    writer = IndexWriter(spark, root)
    writer.stage_all(
        {"first": changes(spark, *FIRST_BATCH), "second": changes(spark, *SECOND_BATCH)}
    )
    before = writer.recover()
    after = writer.compact()

    assert (
        collect_index_contents(after)
        == collect_index_contents(before)
        == collect_bulk_index_contents(spark, *FIRST_BATCH, *SECOND_BATCH)
    )
    assert (
        len(after.segments) == 1
        and after.written_postings.count() == after.postings.count()
    )
    assert writer.compact().commit == after.commit
    assert collect_index_contents(
        writer.append(changes(spark, FIRST_BATCH[1]), "late-copy")
    ) == collect_index_contents(after)


def test_a_rebuild_or_a_drop_touches_only_the_chosen_indexes(spark, root):
    writer = IndexWriter(spark, root)
    writer.build(changes(spark, *FIRST_BATCH), "first")
    fresh = (1, "add", "a", 1, "from the source of truth", None)
    chosen = table(spark, "index_id string", [("a",)])
    rebuilt = writer.rebuild(
        chosen, changes(spark, fresh, (99, "delete", "007", 1, None, None)), "rebuild"
    )
    assert collect_index_contents(rebuilt) == collect_bulk_index_contents(
        spark, fresh, FIRST_BATCH[2]
    )
    assert collect_index_contents(
        writer.drop(chosen, "drop")
    ) == collect_bulk_index_contents(spark, FIRST_BATCH[2])


def test_the_rebuild_job_publishes_readable_manifests(spark, sample_dir, root):
    report = lifecycle.index_rebuild(spark, sample_dir, root)
    directories, metadata = (
        read_published(spark, f"{root}/catalog", name)
        for name in ("directories", "metadata")
    )
    is_rebuilt = col("index_id").isin([row.index_id for row in report.collect()])

    manifests = summarize_manifests(directories.filter(is_rebuilt), metadata)
    assert collect_sorted_rows(
        manifests, "index_id", "max_docs"
    ) == collect_sorted_rows(report, "index_id", "n_docs")
    assert metadata.filter(is_rebuilt).count() == report.count()
    exported = read_table(spark, sample_dir, "index_metadata").distinct()
    assert collect_sorted_rows(metadata.filter(~is_rebuilt)) == collect_sorted_rows(
        exported.filter(~is_rebuilt)
    )


@pytest.mark.parametrize(
    "job", [lifecycle.index_build, lifecycle.index_append], ids=["build", "append"]
)
def test_the_manifests_of_a_build_or_append_give_the_true_document_counts(
    spark, awkward_dir, root, job
):
    job(spark, awkward_dir, root)
    documents = current_documents(read_table(spark, awkward_dir, "doc_feed"))
    assert read_published_counts(spark, f"{root}/catalog") == collect_sorted_rows(
        documents.groupBy("index_id").count()
    )


def test_the_manifests_follow_recovery_compaction_deletion_and_resharding(
    spark, awkward_dir, root
):
    def check(job, indexes, catalog):
        folder = f"{root}/{job.__name__}"
        job(spark, awkward_dir, folder)
        counts = collect_sorted_rows(
            open_snapshot(spark, f"{folder}/{indexes}")
            .documents.groupBy("index_id")
            .count()
        )
        assert counts and read_published_counts(spark, f"{folder}/{catalog}") == counts

    run_concurrently(
        spark,
        lambda: check(lifecycle.commit_recovery, "", "catalog"),
        lambda: check(lifecycle.index_compaction, "", "catalog"),
        lambda: check(lifecycle.delete_by_query, "indexes", "catalog"),
        lambda: check(lifecycle.index_reshard, "shards", "shards/catalog"),
    )


def read_published_counts(spark, folder):
    catalog = (
        read_published(spark, folder, name) for name in ("directories", "metadata")
    )
    published = summarize_manifests(*catalog).selectExpr(
        "index_id", "max_docs - deleted_docs AS n_docs"
    )
    return collect_sorted_rows(published.filter("n_docs != 0"))


def test_misuse_is_refused(spark, root):
    with pytest.raises(FileNotFoundError):
        IndexReader(spark, root)
    writer = IndexWriter(spark, root)
    with pytest.raises(ValueError, match="another schema"):
        IndexWriter(spark, root, TITLE_AND_BODY.with_stored(pages="bigint"))
    with pytest.raises(ValueError, match="label"):
        writer.append(changes(spark), "../elsewhere")
    with pytest.raises(LookupError):
        writer.commit("never-staged")
    with pytest.raises(LookupError):
        open_snapshot(spark, root, as_of=7)
    with pytest.raises(ValueError, match="positions"):
        matching.phrase_search(writer.snapshot(), queries(spark, "a", ["old sea"]))


def test_a_second_writer_is_noticed(spark, root):
    one = CommitLog(spark, root)
    other = CommitLog(spark, root)
    parent = one.publish(None, "base", {})
    other.publish(parent, "faster", {})
    with pytest.raises(ConcurrentCommitError):
        one.publish(parent, "slower", {})
    assert get_commit_labels(spark, root) == ["base", "faster"]
    assert (one.find("faster").number, one.find("slower")) == (1, None)


@pytest.fixture(scope="module")
def stored_root(spark, awkward_dir, tmp_path_factory):
    """The awkward feed as a bulk build and an append, with positions."""
    root = tmp_path_factory.mktemp("stored")
    feed = read_table(spark, awkward_dir, "doc_feed")
    writer = IndexWriter(spark, str(root), replace(TITLE_AND_BODY, positions=True))
    writer.build(feed.filter(day("sent_at") < 15), "bulk")
    writer.append(feed.filter(day("sent_at") >= 15), "rest")
    return root


def test_a_search_opens_only_its_index_and_pushes_its_terms_into_sorted_files(
    spark, stored_root
):
    wanted = table(
        spark, "index_id string, term string", [("007", "sea"), ("007", "whale")]
    )
    postings = (
        open_snapshot(spark, str(stored_root), as_of=1)
        .covering(wanted)
        .postings_of(wanted)
    )
    assert {Path(file).parent.name for file in postings.inputFiles()} == {
        "prefix=idx-007"
    }
    assert "In(term, [sea,whale])" in get_executed_plan(postings)

    files = list(
        stored_root.glob("segments/*/data/table=postings/prefix=idx-hot/*.parquet")
    )
    assert files
    for file in files:
        stored_terms = pq.read_table(file, partitioning=None)["term"].to_pylist()
        assert stored_terms == sorted(stored_terms)


def test_a_first_build_reads_the_feed_once_and_other_input_is_still_refused(
    spark, root
):
    columns = (
        "id AS seq",
        "'add' AS op",
        "'a' AS index_id",
        "if(id % 50 = 0, NULL, id % 5) AS doc_id",
        "'t' AS title",
    )
    spark.range(5000).selectExpr(*columns, "'body ' || id AS body").write.parquet(
        f"{root}/feed"
    )
    feed = spark.read.parquet(f"{root}/feed")
    writer = IndexWriter(spark, f"{root}/indexes")
    with measured_work(spark) as work:
        built = writer.build(feed, "feed")
    assert 5000 <= work["rows_read"] < 5050
    assert (
        built.rejected.filter(
            "reason = 'null_doc_id' AND body = 'body ' || seq"
        ).count()
        == 100
    )
    assert writer.build(feed.repartition(3), "feed").commit == built.commit
    for seq in (4999, 50):
        with pytest.raises(ChangedInputError):
            writer.build(
                feed.withColumn("body", expr(f"if(seq = {seq}, 'other', body)")), "feed"
            )


def test_a_table_of_ids_opens_only_the_files_of_those_indexes(large, root, monkeypatch):
    for number in range(1500):
        folder = Path(root, f"prefix=idx-{number}")
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"doc_id": [number]}), folder / "part.parquet")
    wanted = large.range(-5, 3000).selectExpr(
        "if(id < 0, NULL, string(id div 10 * 5)) AS index_id"
    )
    expected = sorted((str(number), number) for number in range(0, 1500, 5))
    found = read_index_table(large, root, "index_id string, doc_id bigint", wanted)
    assert (
        get_plan_metrics(found, "Scan parquet", "numFiles") == [300]
        and collect_sorted_rows(found) == expected
    )
    monkeypatch.setattr("lexlake.sources.index_tables.MAX_PRUNING_BYTES", 0)
    assert (
        collect_sorted_rows(
            read_index_table(large, root, "index_id string, doc_id bigint", wanted)
        )
        == expected
    )


def test_a_search_of_too_many_indexes_to_list_still_skips_the_others(
    large, stored_root
):
    wanted = large.range(MAX_LITERALS + 1).selectExpr(
        "lpad(string(id), 3, '0') AS index_id"
    )
    snapshot = open_snapshot(large, str(stored_root), as_of=1)
    own = snapshot.only(["007"]).postings
    covering = snapshot.covering(wanted).postings
    assert get_plan_metrics(covering, "Scan parquet", "numFiles") == [
        len(own.inputFiles())
    ]
    assert collect_sorted_rows(covering) == collect_sorted_rows(own)


@pytest.fixture(scope="module")
def document_store(large, tmp_path_factory):
    stored = large.range(100_000).selectExpr(
        "'a' AS index_id", "id AS doc_id", "string(id) AS title"
    )
    root = str(tmp_path_factory.mktemp("documents"))
    DocumentStore.publish(root, stored, "first")
    return DocumentStore(large, root)


@pytest.mark.parametrize("n_hits", [3, 150_000])
def test_fetching_from_buckets_shuffles_the_hits_alone(large, document_store, n_hits):
    fetched = document_store.fetch(
        large.range(-1, n_hits - 1).selectExpr("'a' AS index_id", "id AS doc_id")
    )
    wrong = fetched.filter(
        "NOT (title <=> if(found, string(doc_id), NULL)) OR found != (doc_id BETWEEN 0 AND 99999)"
    )
    assert get_plan_metrics(
        wrong, "Exchange", "shuffleRecordsWritten", carrying="doc_id"
    ) == [n_hits]
    assert (
        get_plan_metrics(wrong, "Exchange", "dataSize", carrying="title") == []
        and wrong.isEmpty()
    )


def test_the_hits_of_a_very_popular_document_do_not_swamp_its_bucket(
    large, document_store, monkeypatch
):
    monkeypatch.setattr("lexlake.storage.document_store.HITS_PER_TASK", 1000)
    hits = large.range(30_000).selectExpr(
        "'a' AS index_id", "elt(1 + int(id % 3), 7, NULL, id) AS doc_id", "id"
    )
    fetched = document_store.fetch(
        hits.withColumn("doc_id", col("doc_id").cast("long"))
    )
    assert sorted(
        get_plan_metrics(
            fetched, "Exchange", "shuffleRecordsWritten", carrying="doc_id"
        )
    ) == [1, 10_000, 20_000]
    assert (
        fetched.filter("title = string(doc_id) AND found").count()
        == 20_000
        == 2 * fetched.filter("NOT found").count()
    )
