"""Input fingerprints that distinguish a rerun from changed input, so stale output is never silently reused."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lexlake.sources.folders import Folder


class ChangedInputError(ValueError):
    """Raised when the output folder already contains results from different input."""


def fingerprint(*tables: DataFrame) -> str:
    """Compute an order-independent digest of all rows in a single scan, shuffling one row per task."""
    hashes = (
        table.selectExpr(f"{_row_hash_sql(table, table_idx)} AS hash")
        for table_idx, table in enumerate(tables)
    )
    return (
        reduce(DataFrame.union, hashes).select(_aggregate_row_hashes("hash")).first()[0]
    )


def fingerprint_metric(table: DataFrame) -> Column:
    """Return an aggregate expression that lets ``observe`` compute ``fingerprint(table)`` without an extra scan.

    Observe it after the last shuffle: Spark double-counts retried tasks in all but a job's final stage.
    """
    return _aggregate_row_hashes(_row_hash_sql(table, 0))


def _row_hash_sql(table: DataFrame, table_idx: int) -> str:
    column_exprs = (f"`{name}`, isnull(`{name}`)" for name in sorted(table.columns))
    return f"xxhash64({table_idx}, {', '.join(column_exprs)})"


def _aggregate_row_hashes(row_hash: str) -> Column:
    return expr(f"concat_ws(':', count(*), sum(cast({row_hash} AS decimal(28))))")


def require_same_input(folder: str, name: str, *tables: DataFrame) -> None:
    """Record the fingerprint of input ``name`` in ``folder``, or verify that it matches the recorded one."""
    inputs_folder = Folder(tables[0].sparkSession, f"{folder}/_inputs")
    current = {"input": fingerprint(*tables)}
    if not inputs_folder.has(name):
        inputs_folder.create_json(name, current)
    elif inputs_folder.read_json(name) != current:
        raise ChangedInputError(
            f"{folder} was made from another {name}; use a new folder"
        )
