"""A Spark data source that lists the files of all indexes in a live folder or bucket.

Unlike ``binaryFile``, it includes empty and hidden files. Listing runs on the executors and is never collected to the
driver: planning only needs the index prefix names. No files are opened.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.types import StructType

from lexlake.functions.object_keys import INDEX_PREFIX
from lexlake.plans.sizing import get_shuffle_partitions
from lexlake.plans.tasks import ship_package
from lexlake.sources.object_files import to_arrow_uri, get_file_info

_BATCH_ROWS = 10_000
# A local directory's st_size grows with its entry count. Below this size, it is not worth splitting across tasks.
_MIN_STRIPE_BYTES = 1 << 16
_ROW_TYPE = pa.struct(
    {
        "index_id": pa.utf8(),
        "path": pa.utf8(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def list_index_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Return ``index_id, path, n_bytes, modified_at`` for files under ``<folder>/idx-<index_id>/`` matching ``where``.

    If ``where`` selects specific ``index_id`` values and ``spark.sql.python.filterPushdown.enabled`` is on, only those
    prefixes are listed. Downstream filters are not pushed down: Spark 4.1 reuses one pushdown for all uses of a
    loaded Python source, so filtering the same listing in two ways would return incorrect rows.
    """
    ship_package(spark)
    spark.dataSource.register(IndexFiles)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled").lower()
    options = {
        "uri": to_arrow_uri(spark, folder),
        "tasks": get_shuffle_partitions(spark),
        "pushdown": pushdown,
    }
    return (
        spark.read.format(IndexFiles.name())
        .load(**options)
        .filter(where)
        .filter("spark_partition_id() >= 0")
    )


class IndexFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "lexlake_index_files"

    def schema(self) -> str:
        return "index_id string, path string, n_bytes bigint, modified_at timestamp_ntz"

    def reader(self, schema: StructType) -> DataSourceReader:
        # Spark rejects a reader that implements pushFilters unless filter pushdown is enabled in the session.
        reader_cls = (
            _PushdownListingReader
            if self.options["pushdown"] == "true"
            else _ListingReader
        )
        return reader_cls(self.options["uri"], int(self.options["tasks"]))


@dataclass
class _ListingPartition(InputPartition):
    """The prefixes assigned to one task, which lists only the entries whose names hash to its stripe."""

    prefixes: list[str]
    stripe: int = 0
    n_stripes: int = 1


class _ListingReader(DataSourceReader):
    def __init__(self, uri: str, n_tasks: int):
        self._uri, self._n_tasks = uri, n_tasks
        self._index_ids: set[str] | None = None

    def partitions(self) -> list[_ListingPartition]:
        """Pack small indexes into shared partitions and stripe large local folders, which need a stat call per file."""
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        sizes = {
            name: os.stat(f"{root}/{name}").st_size if is_local else 0
            for name in self._prefixes(filesystem, root)
        }
        target_size = max(sum(sizes.values()) // self._n_tasks, _MIN_STRIPE_BYTES)
        stripe_counts = {
            name: size // target_size + 1
            for name, size in sizes.items()
            if size > target_size
        }
        small_prefixes = [name for name in sizes if name not in stripe_counts]
        packed = [
            _ListingPartition(small_prefixes[task :: self._n_tasks])
            for task in range(min(self._n_tasks, len(small_prefixes)))
        ]
        striped = [
            _ListingPartition([name], stripe, count)
            for name, count in stripe_counts.items()
            for stripe in range(count)
        ]
        return striped + packed or [_ListingPartition([])]

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        rows = (
            (prefix.removeprefix(INDEX_PREFIX), *file_info)
            for prefix in partition.prefixes
            for file_info in _list_files(filesystem, f"{root}/{prefix}/", partition)
        )
        while batch := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, _ROW_TYPE))

    def _prefixes(self, filesystem: fs.FileSystem, root: str) -> list[str]:
        if self._index_ids is None:
            entries = filesystem.get_file_info(fs.FileSelector(root))
        elif filesystem.get_file_info(root).type == fs.FileType.NotFound:
            raise FileNotFoundError(self._uri)
        else:
            names = (
                INDEX_PREFIX + index_id
                for index_id in self._index_ids
                if index_id and "/" not in index_id
            )
            entries = filter(
                None, (get_file_info(filesystem, root, name) for name in names)
            )
        folders = (
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        )
        return sorted(
            name
            for name in folders
            if name.startswith(INDEX_PREFIX) and name != INDEX_PREFIX
        )


class _PushdownListingReader(_ListingReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            if isinstance(predicate, (EqualTo, In)) and predicate.attribute == (
                "index_id",
            ):
                index_ids = (
                    set(predicate.value)
                    if isinstance(predicate, In)
                    else {predicate.value}
                )
                self._index_ids = (
                    index_ids
                    if self._index_ids is None
                    else index_ids & self._index_ids
                )
            else:
                yield predicate


def _list_files(
    filesystem: fs.FileSystem, folder: str, partition: _ListingPartition
) -> Iterator[tuple[str, int, int | None]]:
    """Yield each file's relative path, size in bytes and modification time in microseconds."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            stripe_entries = (
                child
                for child in entries
                if zlib.crc32(os.fsencode(child.name)) % partition.n_stripes
                == partition.stripe
            )
            yield from _walk(stripe_entries, folder)
        return
    for entry in filesystem.get_file_info(fs.FileSelector(folder, recursive=True)):
        if entry.is_file:
            yield entry.path.removeprefix(
                folder
            ), entry.size, entry.mtime_ns and entry.mtime_ns // 1000


def _walk(
    entries: Iterable[os.DirEntry], folder: str
) -> Iterator[tuple[str, int, int]]:
    for entry in entries:
        if entry.is_dir():
            with os.scandir(entry.path) as children:
                yield from _walk(children, folder)
        else:
            file_stat = entry.stat()
            yield entry.path.removeprefix(
                folder
            ), file_stat.st_size, file_stat.st_mtime_ns // 1000
