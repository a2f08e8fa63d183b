"""Cheap size estimates that jobs use to choose an execution plan."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MAX_LITERALS = 256
# This much stored text or posting data is about a million postings, which one task can sort or count in memory.
BYTES_PER_TASK = 6 << 20
_SLOT_BYTES = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_source_bytes(df: DataFrame) -> int:
    """Return the total stored size of a plan's sources from plan statistics, without running a job."""
    return sum(_get_source_sizes(df))


def _get_source_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().toVector()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count of one per ``BYTES_PER_TASK`` of source data, or None if one per core is enough.

    Use this for steps that multiply the row count, since adaptive query execution sizes tasks by their input. A table
    that is scanned several times counts once, and tables of unknown size are ignored. The result is rounded up to a
    multiple of the core count so that the last wave of tasks does not leave cores idle.
    """
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    num_partitions = (
        sum(size for size in set(_get_source_sizes(df)) if size < unknown_size)
        // BYTES_PER_TASK
        + 1
    )
    num_cores = spark.sparkContext.defaultParallelism
    return (
        -(-num_partitions // num_cores) * num_cores
        if num_partitions > num_cores
        else None
    )


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, using ``estimate_num_partitions`` for large inputs and Spark's default otherwise."""
    num_partitions = estimate_num_partitions(df)
    return (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )


def fits_broadcast(df: DataFrame, allowed_bytes: int = 0) -> bool:
    """Whether the rows, uncompressed, stay within ``spark.sql.autoBroadcastJoinThreshold`` or ``allowance`` bytes."""
    threshold = max(
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
        allowed_bytes,
    )
    if threshold <= 0:
        return False
    row_size_sql = " + ".join([str(_SLOT_BYTES), *map(_column_size_sql, df.schema)])
    return (df.selectExpr(f"sum({row_size_sql})").first()[0] or 0) <= threshold


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` allows it, and a sort-merge join hint otherwise.

    Use this for joins after an explode, where the planner's size estimates miss the added rows.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _column_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates a column's size in bytes for each row."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{_SLOT_BYTES} + coalesce(octet_length(`{field.name}`), 0L)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return (
            f"{_SLOT_BYTES} * (1 + coalesce(octet_length(to_json(`{field.name}`)), 0L))"
        )
    return str(_SLOT_BYTES)


def collect_distinct_if_small(df: DataFrame, column: str) -> list | None:
    """Return a column's sorted distinct non-null values, or None if there are too many to inline as literals."""
    rows = df.select(column).dropna().distinct().take(MAX_LITERALS + 1)
    return sorted(row[0] for row in rows) if len(rows) <= MAX_LITERALS else None


def isin_expr(column: str, values: Sequence[str | int]) -> Column:
    """Build the equivalent of ``Column.isin`` as one parsed expression, avoiding several JVM calls per value."""
    return expr(isin_sql(column, values))


def isin_sql(column: str, values: Sequence[str | int]) -> str:
    """Return the SQL predicate for ``isin_expr``. Strings that might need escaping are hex-encoded."""

    def to_sql_literal(value: str | int) -> str:
        is_safe = not isinstance(value, str) or re.fullmatch(
            r"[\w -]*", value, re.ASCII
        )
        return repr(value) if is_safe else f"string(X'{value.encode().hex()}')"

    return (
        f"`{column}` IN ({', '.join(map(to_sql_literal, values))})"
        if values
        else "false"
    )


def build_pruning_filter(df: DataFrame, column: str) -> Column:
    """Build an IN filter from the values of ``column`` in ``df`` so that a scan can skip files.

    If there are too many values to list, the filter matches everything, so use it only to speed up an exact join.
    """
    values = collect_distinct_if_small(df, column)
    return lit(True) if values is None else isin_expr(column, values)


def repartition_to_all_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cluster has cores. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )
