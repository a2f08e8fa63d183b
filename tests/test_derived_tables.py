"""Tests for incrementally updating the term dictionary and document store from index commits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexlake import CorpusIndex, DocumentStore, IndexWriter
from lexlake.operators.documents import current_documents
from lexlake.plans.joins import union_all
from tests.support import changes, measured_work, queries, collect_sorted_rows


def versions(spark, doc_ids, seq_offset, op="add", index_id="a"):
    """Generate changes whose term frequencies and lengths vary with ``seq``, so postings span many blocks."""
    body_exprs = ", ".join(
        f"repeat('w{word_id} ', pmod(hash(seq, {word_id}), {12 - word_id}) div 2)"
        for word_id in range(8)
    )
    keys = spark.range(doc_ids.start, doc_ids.stop, doc_ids.step, 2).selectExpr(
        "id AS doc_id", f"id + {seq_offset} AS seq"
    )
    field_exprs = "'t' || seq % 50 AS title", f"concat({body_exprs}) AS body"
    return keys.selectExpr(
        "seq", f"'{op}' AS op", f"'{index_id}' AS index_id", "doc_id", *field_exprs
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a (snapshot, expected corpus) pair per commit.

    Later commits add documents, then delete the top hits for w0 and w1 and every document containing "gone".
    """
    top_hit_adds = [
        (9000 + i, "add", "a", 9000 + i, "gone", "w0 w0 w0 w1") for i in range(10)
    ]
    top_hit_deletes = [
        (seq + 20_000, "delete", "a", doc_id, None, None)
        for seq, _, _, doc_id, *_ in top_hit_adds
    ]
    batches = [
        versions(spark, range(2000), 0).union(changes(spark, *top_hit_adds)),
        versions(spark, range(1000, 3000, 3), 10_000),
        versions(spark, range(0, 3000, 5), 5000, "delete").union(
            changes(spark, *top_hit_deletes)
        ),
    ]
    writer = IndexWriter(
        spark, str(tmp_path_factory.mktemp("history")), keeps_dictionary=True
    )
    return [
        (
            writer.append(batch, f"batch-{batch_index}"),
            CorpusIndex(current_documents(union_all(batches[: batch_index + 1]))),
        )
        for batch_index, batch in enumerate(batches)
    ]


def test_term_dictionary_matches_corpus_stats_at_every_commit(history):
    for snapshot, corpus in history:
        assert snapshot.dictionary is not None
        assert collect_sorted_rows(snapshot.term_stats()) == collect_sorted_rows(
            corpus.term_stats()
        )


@pytest.mark.parametrize("followed", [(0, 1, 2), (0, 2)])
def test_document_store_syncs_across_consecutive_or_skipped_commits(
    history, root, followed
):
    for snapshot, corpus in (history[commit_index] for commit_index in followed):
        store = DocumentStore.follow(root, snapshot)
        assert collect_sorted_rows(store.documents) == collect_sorted_rows(
            corpus.documents, *store.documents.columns
        )
    assert (
        DocumentStore.follow(root, snapshot).documents.inputFiles()
        == store.documents.inputFiles()
    )


def test_sync_avoids_shuffling_stored_documents_and_handles_drop_and_compaction(
    large, root
):
    writer = IndexWriter(large, f"{root}/indexes")
    store_dir = f"{root}/documents"
    initial_batch = versions(large, range(5000), 0).union(
        versions(large, range(10), 6000, index_id="b")
    )
    DocumentStore.follow(store_dir, writer.append(initial_batch, "bulk"))
    writer.append(
        changes(
            large,
            (7000, "add", "a", 1, "new", None),
            (7001, "delete", "a", 2, None, None),
        ),
        "few",
    )
    snapshot_after_drop = writer.drop(queries(large, "b", [None]), "fewer")
    with measured_work(large) as metrics:
        updated_store = DocumentStore.follow(store_dir, snapshot_after_drop)
    assert (
        metrics["rows_shuffled"] < 100
        and len(updated_store.documents.inputFiles()) == 4
    )

    hits = initial_batch.filter("doc_id IN (1, 2, 3)").select("index_id", "doc_id")
    for store in (updated_store, DocumentStore.follow(store_dir, writer.compact())):
        assert store.documents.count() == 4999
        assert collect_sorted_rows(
            store.fetch(hits).filter("found"), "doc_id", "title"
        ) == [(1, "new"), (3, "t3")]
