"""Parquet tables partitioned by index: ``<table>/prefix=idx-<index_id>/``.

The partition value is never empty or numeric, so ids such as ``""`` and ``"007"`` round-trip unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, substr
from pyspark.sql.types import StructType

from lexlake.functions.object_keys import INDEX_PREFIX, index_prefix
from lexlake.plans.joins import semi_join
from lexlake.plans.sizing import fits_broadcast
from lexlake.sources.folders import Folder
from lexlake.sources.tables import empty_table

# Prefixes are probed sequentially, so above this count a full parallel listing is faster.
MAX_PROBED_PREFIXES = 32
# Partition pruning justifies a broadcast of this size (about 600,000 UUIDs), regardless of the session's threshold.
MAX_PRUNING_BYTES = 32 << 20

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = Lock()


def write_clustered(
    df: DataFrame, folder: str, sort_by: Sequence[str], split_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame that is already clustered by index to a new folder, without another shuffle.

    Sorting each file lets a filter on the first sort column skip most row groups and pages. The ``split_by``
    columns become partition levels above the index partitions.
    """
    prefixed = df.withColumn("prefix", index_prefix("index_id")).drop("index_id")
    prefixed.sortWithinPartitions(*split_by, "prefix", *sort_by).write.partitionBy(
        *split_by, "prefix"
    ).parquet(folder)


def write_index_table(df: DataFrame, folder: str, sort_by: Sequence[str]) -> None:
    """Write any DataFrame with an ``index_id`` column to a new folder.

    Range partitioning writes a small index to one file and splits a large index across many.
    """
    write_clustered(df.repartitionByRange("index_id", *sort_by), folder, sort_by)


def get_pruning_ids(indexes: DataFrame) -> DataFrame | None:
    """Return the distinct index ids for a partition-pruning semi join, or None if there are too many to broadcast."""
    # Spark only plans dynamic partition pruning when the build side is broadcast and has a comparison filter.
    ids = indexes.groupBy("index_id").count().filter("count > 0").select("index_id")
    return broadcast(ids) if fits_broadcast(ids, MAX_PRUNING_BYTES) else None


def read_index_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    index_ids: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Read a table with ``schema``, optionally filtered to ``index_ids`` (a list or a DataFrame with ``index_id``).

    Files of other indexes are not opened. Given a short list of ids, other partitions are not listed either.
    """
    if isinstance(index_ids, DataFrame):
        df = read_index_table(spark, folder, schema)
        pruning_ids = get_pruning_ids(index_ids)
        if pruning_ids is None:
            return semi_join(df, index_ids, ["index_id"])
        return df.join(pruning_ids, "index_id", "left_semi").select(df.columns)

    paths = [folder]
    if index_ids is not None and len(index_ids) <= MAX_PROBED_PREFIXES:
        table_folder = Folder(spark, folder)
        escape = (
            spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        )
        partition_names = {
            f"prefix={escape(INDEX_PREFIX + index_id)}" for index_id in index_ids
        }
        paths = [
            f"{folder}/{name}"
            for name in sorted(partition_names)
            if table_folder.has(name)
        ]
        if not paths and table_folder.exists():
            return empty_table(spark, schema)

    declared_schema = StructType.fromDDL(schema)
    storage_schema = StructType(
        [field for field in declared_schema if field.name != "index_id"]
    ).add("prefix", "string")
    with _limit_listing_parallelism(spark):
        df = (
            spark.read.schema(storage_schema)
            .option("basePath", folder)
            .parquet(*(paths or [folder]))
        )
    df = df.withColumn("index_id", substr("prefix", lit(len(INDEX_PREFIX) + 1))).select(
        declared_schema.names
    )
    return df if index_ids is None else df.filter(col("index_id").isin(list(index_ids)))


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to two tasks per core, not one per folder, unless already configured."""
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is not None:
            yield
            return
        spark.conf.set(
            _LISTING_PARALLELISM_CONF, 2 * spark.sparkContext.defaultParallelism
        )
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_CONF)
