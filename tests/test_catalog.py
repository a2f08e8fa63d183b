"""Tests for catalog updates: ordering, quarantined records, atomicity and idempotency."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from lexlake import Catalog
from lexlake.jobs.inputs import read_exported_catalog
from lexlake.operators import catalog as operators
from lexlake.sources.tables import SCHEMAS, read_table
from lexlake.storage.catalog_store import CatalogStore
from lexlake.storage.metadata_store import MetadataStore
from lexlake.storage.table_store import read_published
from tests.support import read_files_recursively, collect_sorted_rows, table


def calls(spark, *rows):
    return table(
        spark,
        SCHEMAS["catalog_calls"],
        [(*row, *[None] * (6 - len(row))) for row in rows],
    )


@pytest.fixture
def export(spark):
    return Catalog(
        table(spark, SCHEMAS["index_directories"], [("a",), ("b",)]),
        table(
            spark,
            SCHEMAS["index_files"],
            [("a", "f", False), ("b", "f", True), ("gone", "f", False)],
        ),
        table(
            spark,
            SCHEMAS["index_metadata"],
            [("a", "m", b"old"), ("a", "m", b"old"), ("b", "m", b"old")],
        ),
    )


def test_applies_calls_in_order_exactly_once_and_records_rejection_reasons(
    spark, export, root
):
    call_log = calls(
        spark,
        (10, "write", "c", "m", b"too early"),
        (20, "open", "c"),
        (30, "write", "c", "m", b""),
        (40, "drop", "a"),
        (50, "write", "a", "m", b"too late"),
        (60, "open", "a"),
        (70, "purge", "b"),
        (80, "write", "b", "m", None),
        (90, "sync", "b"),
        (99, "open", None),
    )
    store = CatalogStore(spark, root, export)
    store.apply(call_log)
    expected = [
        *(("directories", index_id, "", None, None) for index_id in "abc"),
        ("files", "b", "f", True, None),
        ("metadata", "c", "m", None, b""),
    ]
    assert collect_sorted_rows(store.catalog().rows()) == expected
    assert collect_sorted_rows(
        read_published(spark, root, "orphans"), "index_id", "reason"
    ) == [("gone", "unregistered_index")]

    file_contents = read_files_recursively(Path(root))
    reopened_store = CatalogStore(spark, root, export)
    reopened_store.apply(call_log)
    assert read_files_recursively(Path(root)) == file_contents

    late_calls = (
        (25, "drop", "c"),
        (26, "write", "c", "m", b"x"),
        (27, "write", "c", "n", b"x"),
        (28, "write", "b", "n", b""),
    )
    reopened_store.apply(call_log.union(calls(spark, *late_calls)))
    assert collect_sorted_rows(reopened_store.catalog().rows()) == [
        *expected,
        ("metadata", "c", "n", None, b"x"),
    ]
    assert dict(
        collect_sorted_rows(
            read_published(spark, root, "rejected_calls"), "seq", "reason"
        )
    ) == {
        10: "unregistered_index",
        25: "out_of_order",
        26: "out_of_order",
        28: "out_of_order",
        50: "unregistered_index",
        80: "null_content",
        90: "unknown_op",
        99: "null_index_id",
    }


def test_failed_commit_leaves_previous_catalog_readable(
    spark, export, root, monkeypatch
):
    store = CatalogStore(spark, root, export)
    store.apply(calls(spark))
    rows_before = collect_sorted_rows(store.catalog().rows())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("lexlake.storage.commits.CommitLog.publish", lambda *_: 1 / 0)
        store.apply(calls(spark, (1, "drop", "a")))
    assert (
        collect_sorted_rows(CatalogStore(spark, root, export).catalog().rows())
        == rows_before
    )


def test_catalog_updates_are_idempotent(spark, awkward_dir):
    catalog = read_exported_catalog(spark, awkward_dir)
    call_log = read_table(spark, awkward_dir, "catalog_calls")
    opened_ids, dropped_ids = (
        operators.get_index_ids_for_op(call_log, op) for op in ("open", "drop")
    )

    registered = operators.register_indexes(catalog.directories, opened_ids)
    assert operators.register_indexes(registered, opened_ids).filter("is_new").isEmpty()
    upserted = operators.upsert_metadata(
        catalog.metadata, operators.get_valid_writes(call_log)
    ).drop("outcome")
    upserted_again = operators.upsert_metadata(
        upserted, operators.get_valid_writes(call_log)
    ).drop("outcome")
    assert collect_sorted_rows(upserted_again) == collect_sorted_rows(upserted)
    remaining = operators.cascade_delete(catalog.without_orphans(), dropped_ids)
    assert collect_sorted_rows(
        operators.cascade_delete(remaining, dropped_ids).rows()
    ) == collect_sorted_rows(remaining.rows())
    assert operators.audit_constraints(remaining, call_log.limit(0)).isEmpty()


@pytest.fixture
def stored_metadata(spark, root):
    export_df = spark.range(400).selectExpr(
        "string(id % 2) AS index_id", "string(id) AS path", "X'00' AS content"
    )
    MetadataStore(spark, root, export_df).upsert(
        writes(spark, (50, "0", "0", b"first"))
    )
    return MetadataStore(spark, root, export_df)


def writes(spark, *rows):
    return table(
        spark,
        SCHEMAS["catalog_calls"],
        [(seq, "write", *entry, None) for seq, *entry in rows],
    )


def test_single_key_upsert_and_lookup_touch_one_partition(spark, stored_metadata):
    files_before = set(stored_metadata.entries().inputFiles())
    stored_metadata.upsert(
        writes(spark, (60, "1", "7", b"new"), (40, "0", "0", b"late"))
    )
    files_after = set(stored_metadata.entries().inputFiles())
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_after - files_before) == 1
    )
    assert collect_sorted_rows(
        stored_metadata.entries().filter("outcome != 'untouched'")
    ) == [
        ("0", "0", b"first", "replaced", 50),
        ("1", "7", b"new", "replaced", 60),
    ]
    assert stored_metadata.entries().count() == 400
    matched_df = stored_metadata.lookup(
        table(spark, "index_id string, path string", [("1", "7")])
    )
    assert (
        collect_sorted_rows(matched_df, "content") == [(b"new",)]
        and set(matched_df.inputFiles()) == files_after - files_before
    )


def test_resize_preserves_entries_and_later_upsert_rewrites_one_partition(
    spark, stored_metadata, root
):
    snapshot_df = stored_metadata.entries()
    rows_before = collect_sorted_rows(stored_metadata.entries())
    stored_metadata.resize(20)
    reopened_store = MetadataStore(spark, root, snapshot_df)
    file_contents = read_files_recursively(Path(root))
    reopened_store.resize(20)
    assert (
        collect_sorted_rows(reopened_store.entries())
        == collect_sorted_rows(snapshot_df)
        == rows_before
        and read_files_recursively(Path(root)) == file_contents
    )

    files_before = set(reopened_store.entries().inputFiles())
    reopened_store.upsert(
        writes(spark, (60, "1", "7", b"new"), (40, "0", "0", b"late"))
    )
    files_after = set(reopened_store.entries().inputFiles())
    assert (
        len(files_before) == len(files_after) == 20
        and len(files_after - files_before) == 1
        and reopened_store.entries().count() == 400
    )
    matched_df = reopened_store.lookup(
        table(spark, "index_id string, path string", [("1", "7"), ("0", "0")])
    )
    assert collect_sorted_rows(matched_df, "content") == [(b"first",), (b"new",)]
    with pytest.raises(ValueError):
        reopened_store.resize(0)


def test_replaying_writes_leaves_files_unchanged(spark, stored_metadata, root):
    call_log = writes(
        spark,
        (60, "1", "new", b""),
        (61, "1", None, b"no path"),
        (62, "1", "new", b"again"),
    )
    stored_metadata.upsert(call_log)
    file_contents = read_files_recursively(Path(root))
    stored_metadata.upsert(call_log.union(writes(spark, (40, "0", "0", b"late"))))
    assert read_files_recursively(Path(root)) == file_contents
    assert collect_sorted_rows(
        stored_metadata.entries().filter("path = 'new'"), "content", "outcome"
    ) == [(b"again", "inserted")]
    assert collect_sorted_rows(
        read_published(spark, root, "rejected_calls"), "seq"
    ) == [(61,)]


def test_failed_upsert_leaves_previous_table_readable(
    spark, stored_metadata, root, monkeypatch
):
    rows_before = collect_sorted_rows(stored_metadata.entries())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("lexlake.storage.commits.CommitLog.publish", lambda *_: 1 / 0)
        stored_metadata.upsert(writes(spark, (60, "1", "7", b"lost")))
    assert collect_sorted_rows(read_published(spark, root, "metadata")) == rows_before


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
