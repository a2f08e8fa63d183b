"""Bucketed, sorted Parquet tables that avoid a shuffle in joins and aggregations on the bucket key.

Spark only reads a bucket spec from a table definition. This module registers external tables just long enough to plan
a scan or a write, so the session catalog is left unchanged and dropping the tables does not affect any files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lexlake.sources.folders import Folder, resolve_hadoop_path

_LAYOUT_FILE = "_layout.json"


def write_bucketed(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    n_buckets: int,
    is_dealt: bool = False,
) -> None:
    """Write ``df`` to a new folder with one file per bucket, sorted by ``keys``. The layout file is written last.

    Set ``is_dealt`` to skip the shuffle when each partition already corresponds to one bucket.
    """
    spark = df.sparkSession
    partitioned = df if is_dealt else df.repartition(n_buckets, *keys)
    with _temp_table_name(spark) as table_name:
        writer = partitioned.write.bucketBy(n_buckets, *keys).sortBy(*keys)
        writer.saveAsTable(
            table_name, "parquet", path=_get_qualified_path(spark, folder)
        )
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "keys": list(keys),
        "n_buckets": n_buckets,
    }
    Folder(spark, folder).create_json(_LAYOUT_FILE, layout)


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of a completed ``write_bucketed`` call from this or another application."""
    layout = Folder(spark, folder).read_json(_LAYOUT_FILE)
    keys = ", ".join(f"`{key}`" for key in layout["keys"])
    location = (
        _get_qualified_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({layout["columns"]}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout["n_buckets"]} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


def union_bucketed(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that share a bucket layout, preserving the bucketing.

    Spark 4.1 plans a union of bare bucketed scans as if it preserved the buckets, but only concatenates their columnar
    batches at runtime, so an aggregation sees each key once per table. An always-true filter forces a row-based
    union, whose execution matches the plan.
    """
    return reduce(
        DataFrame.unionByName,
        (table.filter("spark_partition_id() >= 0") for table in tables),
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"lexlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_qualified_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, since table definitions resolve relative paths against the warehouse."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toString()
