"""Executor-side reads and writes of opaque index files in a folder or bucket.

Spark's ``binaryFile`` source supports neither writes nor range reads, and skips empty files and names starting
with ``.`` or ``_``, so tasks use Arrow file systems (local or mounted folders, S3, GCS, HDFS) instead. Missing
files are reported in the results; any other I/O error fails the job.
"""

from __future__ import annotations

import errno
import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lexlake.functions.object_keys import object_key
from lexlake.plans.scratch import materialize
from lexlake.plans.sizing import get_shuffle_partitions
from lexlake.plans.tasks import Rows, stream_rows
from lexlake.schema import FILE_KEY
from lexlake.sources.folders import Folder

_STAGING_DIR = "_drafts"


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` to ``<folder>/<object_key>`` and return ``object_key, reason`` for rejected files.

    Each file is written atomically, and existing files are never overwritten. An existing file with identical
    content counts as success, so task retries and job reruns are idempotent.
    """
    partitioned = files.select("object_key", "content").repartition(
        get_shuffle_partitions(files.sparkSession), "object_key"
    )
    return materialize(
        stream_rows_with_filesystem(
            partitioned, folder, _write, "object_key string, reason string"
        )
    )


def get_file_sizes(keys: DataFrame, folder: str) -> DataFrame:
    """Return ``index_id, path, n_bytes`` per key. ``n_bytes`` is null if the index has no file at that exact path."""
    partitioned = keys.select(*FILE_KEY, object_key(*FILE_KEY)).repartition(
        get_shuffle_partitions(keys.sparkSession), *FILE_KEY
    )
    return stream_rows_with_filesystem(
        partitioned,
        folder,
        _iter_file_sizes,
        "index_id string, path string, n_bytes bigint",
    )


def checksum_files(files: DataFrame, folder: str) -> DataFrame:
    """Return ``object_key, n_bytes, sha256`` for each file, reading its full content in chunks."""
    partitioned = files.select("object_key").repartition(
        get_shuffle_partitions(files.sparkSession), "object_key"
    )
    return stream_rows_with_filesystem(
        partitioned,
        folder,
        _iter_checksums,
        "object_key string, n_bytes bigint, sha256 string",
    )


def read_ranges(requests: DataFrame, folder: str) -> DataFrame:
    """Return ``request_id, status, bytes`` for each range request, fetching only the requested bytes.

    Requests are range-partitioned by file and offset, so a task opens each of its files once and reads of a hot
    file are spread across many tasks.
    """
    sort_cols = ["object_key", "range_start", "range_end", "request_id"]
    keyed_requests = requests.withColumn("object_key", object_key(*FILE_KEY)).select(
        *sort_cols
    )
    partitioned = keyed_requests.repartitionByRange(
        get_shuffle_partitions(requests.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return stream_rows_with_filesystem(
        partitioned,
        folder,
        _read_ranges,
        "request_id bigint, status string, bytes binary",
    )


def stream_rows_with_filesystem(
    rows: DataFrame,
    folder: str,
    process_rows: Callable[[fs.FileSystem, str, Rows], Rows],
    schema: str,
    prepare: Callable | None = None,
) -> DataFrame:
    """Apply ``process_rows(filesystem, root, rows)`` on the executors using ``stream_rows``."""
    uri = to_arrow_uri(rows.sparkSession, folder)
    return stream_rows(
        rows,
        lambda task_rows: process_rows(*fs.FileSystem.from_uri(uri), task_rows),
        schema,
        prepare,
    )


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", Folder(spark, folder).uri())


def get_file_info(
    files: fs.FileSystem, root: str, key: str | None
) -> fs.FileInfo | None:
    """Return the metadata for this exact key under ``root``, or None if the key is null, unsafe or too long."""
    if not _is_safe_key(key):
        return None
    try:
        return files.get_file_info(f"{root}/{key}")
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None


@contextmanager
def new_file(files: fs.FileSystem, root: str, key: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a staging file and move it to ``key`` on success, so partial files are never published."""
    staging_path = f"{root}/{_STAGING_DIR}/{uuid.uuid4().hex}"
    path = f"{root}/{key}"
    files.create_dir(posixpath.dirname(staging_path))
    with files.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    files.create_dir(posixpath.dirname(path))
    files.move(staging_path, path)


def _is_safe_key(key: str | None) -> bool:
    return (
        key is not None
        and "\0" not in key
        and not {"", ".", ".."}.intersection(key.split("/"))
    )


def _hash_file(files: fs.FileSystem, path: str) -> tuple[int, str]:
    digest, n_bytes = hashlib.sha256(), 0
    with files.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(1 << 20):
            digest.update(chunk)
            n_bytes += len(chunk)
    return n_bytes, digest.hexdigest()


def _write(files: fs.FileSystem, root: str, rows: Rows) -> Rows:
    files.create_dir(f"{root}/{_STAGING_DIR}")
    for key, content in rows:
        path = f"{root}/{key}"
        if not _is_safe_key(key):
            yield key, "unsafe_path"
        elif files.get_file_info(path).type == fs.FileType.NotFound:
            with new_file(files, root, key) as stream:
                stream.write(content)
        elif _hash_file(files, path) != (
            len(content),
            hashlib.sha256(content).hexdigest(),
        ):
            yield key, "already_exists"


def _get_file_size(files: fs.FileSystem, root: str, key: str | None) -> int | None:
    file_info = get_file_info(files, root, key)
    return file_info.size if file_info and file_info.is_file else None


def _iter_file_sizes(files: fs.FileSystem, root: str, rows: Rows) -> Rows:
    for index_id, path, key in rows:
        yield index_id, path, _get_file_size(files, root, key)


def _iter_checksums(files: fs.FileSystem, root: str, rows: Rows) -> Rows:
    for (key,) in rows:
        yield key, *_hash_file(files, f"{root}/{key}")


def _read_ranges(files: fs.FileSystem, root: str, rows: Rows) -> Rows:
    for key, requests in groupby(rows, lambda row: row[0]):
        if _get_file_size(files, root, key) is None:
            yield from ((request_id, "not_found", None) for *_, request_id in requests)
            continue
        with files.open_input_file(f"{root}/{key}") as file:
            file_size = file.size()
            for _, start, end, request_id in requests:
                if start is None or end is None or not 0 <= start <= end <= file_size:
                    yield request_id, "bad_range", None
                else:
                    yield request_id, "ok", file.read_at(end - start, start)
