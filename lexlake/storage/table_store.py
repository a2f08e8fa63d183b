"""Parquet tables with atomic multi-table commits."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from lexlake.plans.scratch import run_concurrently
from lexlake.plans.sizing import get_shuffle_partitions
from lexlake.sources.folders import Folder
from lexlake.sources.tables import empty_table
from lexlake.storage.commits import CommitLog


class TableStore:
    """Tables stored as lists of directories (parts). Reads see the commit the store was opened at or last published.

    A table listed in ``hashed_by`` has one part per hash partition, so updating a few keys rewrites only a few parts.
    Its partition count is the session's shuffle partition count at the first write, until changed by ``resize``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        hashed_by: Mapping[str, Sequence[str]] | None = None,
    ):
        self._spark = spark
        self._root = root
        self._schemas = schemas
        self._hashed_by = hashed_by or {}
        self._log = CommitLog(spark, root)
        self._head = self._log.latest()

    def is_published(self, label: str) -> bool:
        return self._log.find(label) is not None

    def has_parts(self, name: str) -> bool:
        return bool(self._parts(name))

    def partitions_of(self, name: str, keys: DataFrame) -> list[int]:
        """Return the IDs of the table's partitions that ``keys`` hash to."""
        return sorted(
            row[0] for row in keys.select(self._partition(name)).distinct().collect()
        )

    def read(
        self,
        name: str,
        as_of: str | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally ``as_of`` a commit label and pruned to the given hash ``partitions``."""
        parts = self._parts(name, as_of)
        selected_parts = (
            parts if partitions is None or not parts else [parts[i] for i in partitions]
        )
        return _read_parts(self._spark, self._root, self._schemas[name], selected_parts)

    def commit(
        self,
        label: str,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        within: Mapping[str, Sequence[int] | None] | None = None,
    ) -> None:
        """Write DataFrames to the named tables concurrently, then publish them in one atomic commit.

        ``within`` limits an overwrite to specific hash partitions. The input must contain all rows of those partitions.
        """
        append = append or {}
        replace = replace or {}
        within = within or {}
        if hashed_tables := append.keys() & self._hashed_by.keys():
            raise ValueError(
                f"hashed tables are replaced, not appended to: {sorted(hashed_tables)}"
            )
        changes = {**append, **replace}
        content = dict(self._head.content) if self._head else {}
        written_parts = run_concurrently(
            self._spark, *(partial(self._write, *change) for change in changes.items())
        )
        for name, parts in zip(changes, written_parts):
            if name in append:
                parts = self._parts(name) + parts
            elif within.get(name) is not None:
                rewritten_ids = set(within[name])
                parts = [
                    parts[i] if i in rewritten_ids else old_part
                    for i, old_part in enumerate(self._parts(name))
                ]
            content[name] = {"schema": self._schemas[name], "parts": parts}
        self._head = self._log.publish(self._head, label, content)

    def resize(self, name: str, n_partitions: int) -> None:
        """Repartition a hash-partitioned table into ``n_partitions`` in one commit, without changing its rows."""
        if name not in self._hashed_by or n_partitions < 1:
            raise ValueError(
                f"only a hashed table has partitions, and at least one: {name!r}, {n_partitions}"
            )
        if not self.has_parts(name):
            raise LookupError(
                f"no table {name!r} has been published under {self._root}"
            )
        if n_partitions != self._n_partitions(name):
            table = {
                "schema": self._schemas[name],
                "parts": self._write(name, self.read(name), n_partitions),
            }
            self._head = self._log.publish(
                self._head,
                f"resize-{uuid.uuid4().hex}",
                self._head.content | {name: table},
            )

    def _parts(self, name: str, as_of: str | None = None) -> list[str | None]:
        commit = self._log.find(as_of) if as_of else self._head
        return (
            commit.content[name]["parts"] if commit and name in commit.content else []
        )

    def _n_partitions(self, name: str) -> int:
        return len(self._parts(name)) or get_shuffle_partitions(self._spark)

    def _partition(self, name: str, n_partitions: int | None = None) -> Column:
        return pmod(
            F.hash(*self._hashed_by[name]),
            lit(n_partitions or self._n_partitions(name)),
        )

    def _write(
        self, name: str, df: DataFrame, n_partitions: int | None = None
    ) -> list[str | None]:
        """Write ``df`` and return the relative paths of the new parts, with ``None`` for empty hash partitions."""
        folder = f"{name}/{uuid.uuid4().hex}"
        typed_df = df.to(StructType.fromDDL(self._schemas[name]))
        if name not in self._hashed_by:
            typed_df.write.parquet(f"{self._root}/{folder}")
            return [folder]
        n_partitions = n_partitions or self._n_partitions(name)
        # The shuffle uses the same hash as the partition column, so each task writes one partition.
        repartitioned_df = typed_df.repartition(n_partitions, *self._hashed_by[name])
        repartitioned_df.withColumn(
            "partition", self._partition(name, n_partitions)
        ).write.parquet(f"{self._root}/{folder}", partitionBy="partition")
        written_dirs = set(Folder(self._spark, f"{self._root}/{folder}").names())
        partition_dirs = (f"partition={i}" for i in range(n_partitions))
        return [
            f"{folder}/{dir_name}" if dir_name in written_dirs else None
            for dir_name in partition_dirs
        ]


def publish_tables(
    root: str, label: str | None = None, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Commit ``tables`` under ``root`` unless ``label`` is already published, and return the stored tables."""
    spark, label = (
        next(iter(tables.values())).sparkSession,
        label or f"run-{uuid.uuid4().hex}",
    )
    store = TableStore(
        spark,
        root,
        {name: df.schema.toNullable().toDDL() for name, df in tables.items()},
    )
    if not store.is_published(label):
        store.commit(label, replace=tables)
    return {name: store.read(name, label) for name in tables}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from the latest commit under ``root``."""
    head = CommitLog(spark, root).latest()
    if head is None or name not in head.content:
        raise FileNotFoundError(f"no table {name!r} has been published under {root}")
    return _read_parts(spark, root, **head.content[name])


def _read_parts(
    spark: SparkSession, root: str, schema: str, parts: list[str | None]
) -> DataFrame:
    paths = [f"{root}/{part}" for part in parts if part]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )
