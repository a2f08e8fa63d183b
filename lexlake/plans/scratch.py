"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from itertools import compress
from typing import NamedTuple, ParamSpec, TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lexlake.sources.folders import resolve_hadoop_path

P = ParamSpec("P")
T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8
_scope: ContextVar[list[_ScratchTable] | None] = ContextVar("scope", default=None)


class _ScratchTable(NamedTuple):
    """A directory that was created by ``materialize`` and is therefore safe to delete."""

    files: JavaObject
    folder: JavaObject

    def hand_to(self, scope: list[_ScratchTable] | None) -> None:
        if scope is None:
            self.files.deleteOnExit(self.folder)
        else:
            scope.append(self)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_scratch_dir()
    return f"{root.rstrip('/')}/lexlake/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    """Return a temporary directory to use in place of the shared checkpoint directory in local mode."""
    return tempfile.mkdtemp(prefix="lexlake-")


def write_table(
    df: DataFrame,
    folder: str,
    split_by: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, which must not already exist, and read it back."""
    df.write.parquet(folder, partitionBy=split_by)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(folder)


def materialize(
    df: DataFrame, split_by: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table for reuse, and read it back in its own session or in the ``reader`` session.

    A written table survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
    Its directory is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    ``split_by`` partitions the files by a column, for consumers that each read a single value.
    """
    return _materialize(df, _scope.get(), split_by=split_by, reader=reader)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in the block on exit, so they do not accumulate in a long-running job.

    Yields a function for materializing results that must outlive the block.
    """
    parent_scope, tables = _scope.get(), []
    token = _scope.set(tables)
    try:
        yield lambda result: _materialize(result, parent_scope)
    finally:
        _scope.reset(token)
        for fs, path in tables:
            fs.delete(path, True)


def frees_scratch(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to delete its scratch tables when it returns, except those that its result reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        parent_scope = _scope.get()
        with scratch_scope():
            result = job(*args, **kwargs)
            tables = _scope.get()
            source_paths = _get_source_paths(result) if tables else ""
            referenced_mask = [
                table.folder.getName() in source_paths for table in tables
            ]
            for table in compress(tables, referenced_mask):
                table.hand_to(parent_scope)
            tables[:] = [
                table
                for table, is_referenced in zip(tables, referenced_mask)
                if not is_referenced
            ]
        return result

    return wrapper


def _materialize(
    df: DataFrame, scope: list[_ScratchTable] | None, **options
) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "table")
    table = write_table(df, path, **options)
    _ScratchTable(*resolve_hadoop_path(df.sparkSession, path)).hand_to(scope)
    return table


def _get_source_paths(df: DataFrame) -> str:
    """Return the space-separated paths that a plan scans. ``inputFiles`` would miss those in subqueries."""

    def iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
        vector = sequence.toVector()
        return map(vector.apply, range(vector.size()))

    root = df._jdf.queryExecution().analyzed()
    leaves = (
        leaf
        for plan in (root, *iter_scala_seq(root.subqueriesAll()))
        for leaf in iter_scala_seq(plan.collectLeaves())
    )
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    file_relations = (
        relation
        for relation in relations
        if relation.productPrefix() == "HadoopFsRelation"
    )
    return " ".join(
        relation.location().rootPaths().mkString(" ") for relation in file_relations
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread gets its own copy of the caller's job group and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
