"""Tests for file I/O, byte-range reads, garbage collection and backups."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from datetime import datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from lexlake import Catalog
from lexlake.jobs import files as jobs
from lexlake.jobs import files_sql
from lexlake.jobs.inputs import read_exported_catalog
from lexlake.operators.object_store import (
    sync_file_catalog,
    build_file_inventory,
    find_orphaned_files,
)
from lexlake.operators.reads import read_object_ranges
from lexlake.plans import sieve
from lexlake.sources import object_files
from lexlake.sources.file_listing import list_index_files
from lexlake.sources.object_files import (
    checksum_files,
    get_file_sizes,
    read_ranges,
    write_files,
)
from lexlake.sources.tables import SCHEMAS, empty_table, read_table
from lexlake.storage.backup import Backup, BackupMismatchError
from lexlake.storage.commits import CommitLog
from lexlake.storage.table_store import read_published
from lexlake.upkeep.restoring import open_live_tables, restore_indexes
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_files_recursively,
    measured_work,
    get_plan_metrics,
    collect_sorted_rows,
    run_sql,
    table,
)

OBJECTS_SCHEMA = "object_key string, is_file boolean, content binary"


def test_reads_every_byte_range_from_table_and_directory(spark, root):
    content = "aé🐋".encode() + b"\xff"
    bounds = list(product([None, -(2**63), -1, *range(11), 2**63 - 1], repeat=2))
    requests = table(
        spark,
        "request_id bigint, index_id string, path string, range_start bigint, range_end bigint",
        [(request_id, "a", "f", *bound) for request_id, bound in enumerate(bounds)]
        + [(-1, "b", "../idx-a/f", 0, 1)],
    )
    expected = [(-1, "not_found", None)] + [
        (
            (request_id, "ok", content[start:end])
            if None not in (start, end) and 0 <= start <= end <= len(content)
            else (request_id, "bad_range", None)
        )
        for request_id, (start, end) in enumerate(bounds)
    ]
    objects = table(
        spark, OBJECTS_SCHEMA, [("idx-a/f", True, content), ("idx-b/g", True, b"")]
    )
    assert (
        collect_sorted_rows(read_object_ranges(requests, objects, block_bytes=2))
        == expected
    )
    write_files(objects, root)
    assert collect_sorted_rows(read_ranges(requests, root)) == expected


def test_few_range_requests_shuffle_only_requested_blocks(large):
    content = "binary(repeat('x', 9000)) AS content"
    objects = large.range(500).selectExpr(
        "'idx-a/' || id AS object_key", "true AS is_file", content
    )
    ranges = [
        (1, "a", "7", 990, 1010),
        (2, "a", "8", 0, 0),
        (3, "a", "none", 0, 1),
        (4, "a", "9", 8999, 9001),
    ]
    requests = table(
        large,
        "request_id long, index_id string, path string, range_start long, range_end long",
        ranges,
    )
    responses = read_object_ranges(requests, objects, block_bytes=1000)
    assert sum(get_plan_metrics(responses, "Exchange", "dataSize")) < 5000
    assert collect_sorted_rows(responses) == [
        (1, "ok", b"x" * 20),
        (2, "ok", b""),
        (3, "not_found", None),
        (4, "bad_range", None),
    ]


@pytest.mark.parametrize("max_rows", [sieve.MAX_ROWS, 0])
def test_range_reads_scan_once_and_write_nothing_with_or_without_prefilter(
    large, root, monkeypatch, max_rows
):
    monkeypatch.setattr(sieve, "UNCOUNTED_BYTES", 0)
    monkeypatch.setattr(sieve, "MAX_ROWS", max_rows)
    rng = random.Random(1)
    contents = [
        rng.randbytes(length) for length in (0, 1, 3, 4, 12, 13, 48, 49, 192, 5000)
    ]
    table(
        large,
        OBJECTS_SCHEMA,
        [(f"idx-a/{name}", True, content) for name, content in enumerate(contents)],
    ).write.parquet(root)
    ranges = [
        (name, 0, len(content) + extra)
        for name, content in enumerate(contents)
        for extra in (0, 1)
    ]
    ranges += [
        (name, *sorted(rng.choices(range(len(contents[name]) + 9), k=2)))
        for name in [*range(10)] * 150
    ]
    ranges += [(9, start, start + 2) for start in range(0, 5000, 9)]
    rows = [
        (request_id, "a", str(name), start, end)
        for request_id, (name, start, end) in enumerate(ranges)
    ]
    requests = table(
        large,
        "request_id long, index_id string, path string, range_start long, range_end long",
        rows,
    )
    with measured_work(large) as metrics:
        responses = read_object_ranges(
            requests, large.read.parquet(root), block_bytes=3
        )
        assert get_executed_plan(responses).count("FileScan parquet") == 1
    assert metrics["bytes_written"] == 0 and (
        "_sieve_words" in get_executed_plan(responses)
    ) == bool(max_rows)
    assert collect_sorted_rows(responses) == [
        (
            (request_id, "ok", contents[name][start:end])
            if end <= len(contents[name])
            else (request_id, "bad_range", None)
        )
        for request_id, (name, start, end) in enumerate(ranges)
    ]


def test_listing_returns_all_files_with_sizes_and_filter_prunes_prefixes(
    spark, tmp_path
):
    file_sizes = {
        "idx-a/.hidden": 1,
        "idx-a/_empty": 0,
        "idx-a/d/e/100% f": 3,
        "idx-007/x": 2,
        "idx-b /x": 5,
    }
    file_sizes |= {f"idx-hot/{i:0200}": 0 for i in range(1500)}
    for key, length in (
        file_sizes | {"idx-/x": 1, "IDX-c/x": 1, "idx-file": 1, "other/x": 1}
    ).items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(b"x" * length)
    # The listing must not open files: opening this FIFO would block forever.
    os.mkfifo(tmp_path / "idx-a/pipe")
    files = list_index_files(spark, str(tmp_path))
    rows = files.withColumn("task", spark_partition_id()).collect()
    assert sorted(
        (f"idx-{row.index_id}/{row.path}", row.n_bytes) for row in rows
    ) == sorted((file_sizes | {"idx-a/pipe": 0}).items())
    assert len({row.task for row in rows if row.index_id == "hot"}) > 2

    # A dangling symlink fails any listing that does not prune its prefix.
    (tmp_path / "idx-a/broken").symlink_to(tmp_path / "nowhere")
    index_filter = col("index_id").isin("007", "b ", "a/d", "unknown")
    assert collect_sorted_rows(
        list_index_files(spark, str(tmp_path), index_filter), "n_bytes"
    ) == [(2,), (5,)]
    assert collect_sorted_rows(
        list_index_files(spark, str(tmp_path), "index_id = '007'"), "path"
    ) == [("x",)]
    with pytest.raises(PythonException, match="FileNotFoundError"):
        list_index_files(spark, str(tmp_path)).collect()


def test_listing_is_reusable_with_different_filters(spark, tmp_path):
    for index_id in "ab":
        (tmp_path / f"idx-{index_id}").mkdir()
        (tmp_path / f"idx-{index_id}/f").touch()
    files = list_index_files(spark, str(tmp_path)).select("index_id")
    assert collect_sorted_rows(
        files.filter("index_id = 'a'").union(files.filter("index_id = 'b'"))
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(files) == [("a",), ("b",)]


def test_get_file_sizes_requires_exact_keys_and_propagates_other_store_errors(
    spark, tmp_path
):
    write_files(
        table(
            spark, OBJECTS_SCHEMA, [("idx-a/d/f", True, b"12"), ("idx-b/.g", True, b"")]
        ),
        str(tmp_path),
    )
    missing_paths = [
        "d",
        "d/",
        "d//f",
        "d/f/below",
        "../idx-b/.g",
        "D/f",
        "x" * 5000,
        "nul\0",
    ]
    keys = table(
        spark,
        "index_id string, path string",
        [("a", "d/f"), ("b", ".g"), *(("a", path) for path in missing_paths)],
    )
    file_sizes = dict(
        collect_sorted_rows(get_file_sizes(keys, str(tmp_path)), "path", "n_bytes")
    )
    assert file_sizes == {"d/f": 2, ".g": 0} | dict.fromkeys(missing_paths)

    failing_fs = Mock(get_file_info=Mock(side_effect=PermissionError))
    with pytest.raises(PermissionError):
        list(object_files._iter_file_sizes(failing_fs, "root", [("a", "f", "idx-a/f")]))


def test_write_files_rejects_overwrites_and_path_traversal(spark, tmp_path):
    output_dir = tmp_path / "with space 100%"
    write_files(
        table(
            spark,
            OBJECTS_SCHEMA,
            [("idx-a/same", True, b"1"), ("idx-a/kept", True, b"1")],
        ),
        str(output_dir),
    )
    second_batch = [
        ("idx-a/same", True, b"1"),
        ("idx-a/kept", True, b"2"),
        ("idx-a/../../out", True, b"3"),
    ]
    rejected = write_files(table(spark, OBJECTS_SCHEMA, second_batch), str(output_dir))
    assert collect_sorted_rows(rejected) == [
        ("idx-a/../../out", "unsafe_path"),
        ("idx-a/kept", "already_exists"),
    ]
    assert read_files_recursively(tmp_path) == {
        f"{output_dir.name}/idx-a/same": b"1",
        f"{output_dir.name}/idx-a/kept": b"1",
    }


def test_checksum_fails_on_unreadable_file(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        checksum_files(
            table(spark, "object_key string", [("idx-a/lost",)]), str(tmp_path)
        ).collect()


def test_file_inventory_prunes_content_column(spark, sample_dir):
    assert "content:binary" not in get_executed_plan(
        jobs.file_inventory(spark, sample_dir)
    )


def test_garbage_collection_and_catalog_sync_are_idempotent(spark, awkward_dir, root):
    catalog = read_exported_catalog(spark, awkward_dir)
    objects = read_table(spark, awkward_dir, "store_objects")
    deletions = jobs.storage_garbage_collection(spark, awkward_dir, root)
    remaining_objects = read_published(spark, root, "store_objects")
    assert remaining_objects.count() + deletions.count() == objects.count()
    assert find_orphaned_files(
        catalog, build_file_inventory(remaining_objects), datetime(2025, 3, 22)
    ).isEmpty()

    synced = replace(
        catalog, files=sync_file_catalog(catalog, build_file_inventory(objects))
    )
    assert {
        row.outcome
        for row in sync_file_catalog(synced, build_file_inventory(objects)).collect()
    } == {"untouched"}


def test_backup_resumes_after_interruption_and_detects_corruption(
    spark, awkward_dir, root, monkeypatch
):
    original_publish = CommitLog.publish

    def fail_after_first_commit(log, parent, *args):
        if parent is not None:
            raise InterruptedError
        return original_publish(log, parent, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "publish", fail_after_first_commit)
        jobs.index_backup(spark, awkward_dir, root, waves=2)
    _, expected = run_sql(files_sql.INDEX_BACKUP, awkward_dir)
    assert 0 < Backup(spark, root).verify().count() < len(expected)
    assert_same_rows(
        jobs.index_backup(spark, awkward_dir, root, waves=1).collect(), expected
    )

    second_backup = Backup(spark, f"{root}-restored")
    second_backup.copy(*Backup(spark, root).restore())
    assert_same_rows(second_backup.verify().collect(), expected)

    # Inject a synthetic entry that was never in the source.
    first_part = CommitLog(spark, root).get(0).content["store"]["parts"][0]
    unexpected_entry = pa.table(
        {"index_id": ["hot"], "path": ["stray"], "content": [b"x"]}
    )
    pq.write_table(unexpected_entry, Path(root, first_part, "stray.parquet"))
    with pytest.raises(BackupMismatchError, match="stray"):
        Backup(spark, root).verify()


def test_backup_verification_fails_when_source_has_changed(spark, root):
    def make_source(*files):
        catalog = Catalog(
            table(spark, "index_id string", [("a",)]),
            *(
                empty_table(spark, SCHEMAS[name])
                for name in ("index_files", "index_metadata")
            ),
        )
        return catalog, table(
            spark,
            OBJECTS_SCHEMA,
            [(f"idx-a/{path}", True, content) for path, content in files],
        )

    backup = Backup(spark, root)
    backup.copy(*make_source(("f", b"1")))
    assert backup.verify_against(*make_source(("f", b"1"))).count() == 1
    for changed_source in (
        make_source(("f", b"2")),
        make_source(),
        make_source(("f", b"1"), ("g", b"")),
    ):
        with pytest.raises(BackupMismatchError, match="changed"):
            backup.verify_against(*changed_source)


def test_restore_verifies_checksums_writes_data_first_resumes_and_preserves_other_indexes(
    spark, root, monkeypatch
):
    def make_entries(*rows):
        return table(spark, SCHEMAS["index_metadata"], rows)

    def read_live_state():
        return [
            collect_sorted_rows(open_live_tables(spark, f"{root}/live").read(name))
            for name in ("directories", "store", "catalog")
        ]

    all_indexes, lost_index, other_index = (
        table(spark, "index_id string", [(index_id,) for index_id in index_ids])
        for index_ids in ("ab", "a", "b")
    )
    objects = table(
        spark,
        OBJECTS_SCHEMA,
        [("idx-a/f", True, b"1"), ("idx-a/g", True, b""), ("idx-b/f", True, b"2")],
    )
    backup = Backup(spark, f"{root}/backup")
    live_tables = open_live_tables(spark, f"{root}/live")
    backup.copy(
        Catalog(
            all_indexes,
            empty_table(spark, SCHEMAS["index_files"]),
            make_entries(("a", "m", b"3")),
        ),
        objects,
    )
    store = make_entries(("a", "f", b"bad"), ("a", "x", b""), ("b", "f", b"new"))
    catalog = make_entries(("b", "m", b"4"))
    live_tables.commit(
        "start",
        replace={"directories": other_index, "store": store, "catalog": catalog},
    )
    restored_files = [("a", "f", b"1"), ("a", "g", b""), ("b", "f", b"new")]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("lexlake.upkeep.restoring.register_indexes", lambda *_: 1 / 0)
        restore_indexes(backup, live_tables, lost_index, "restore")
    assert read_live_state() == [[("b",)], restored_files, [("b", "m", b"4")]]
    restore_indexes(backup, live_tables, lost_index, "restore")
    assert read_live_state() == [
        [("a",), ("b",)],
        restored_files,
        [("a", "m", b"3"), ("b", "m", b"4")],
    ]

    files_before_retry = read_files_recursively(Path(root, "live"))
    restore_indexes(backup, live_tables, lost_index, "restore")
    # Simulate corruption: change the content of one backed-up file without updating its checksum.
    for part in Path(root, "backup/store").glob("*/*.parquet"):
        rows = pq.read_table(part)
        content = [
            b"rotten" if value == b"2" else value
            for value in rows["content"].to_pylist()
        ]
        pq.write_table(
            rows.set_column(2, "content", pa.array(content, pa.binary())), part
        )
        part.with_name(f".{part.name}.crc").unlink()
    with pytest.raises(BackupMismatchError):
        restore_indexes(backup, live_tables, other_index, "again")
    assert read_files_recursively(Path(root, "live")) == files_before_retry
