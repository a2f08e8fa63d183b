"""SparkSession builders with the settings that the library's jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes building wide plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs generate more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.ui.enabled": "false",
}
# State that is never evicted must be stored on disk, and each micro-batch should checkpoint only its changes.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state partition preallocates megabytes of disk space, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results never depend on these settings, so any other session works too."""
    builder = SparkSession.builder.appName("lexlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def streaming_session(spark: SparkSession) -> SparkSession:
    """Clone a session and apply ``STREAMING_SETTINGS`` as defaults, leaving the original unchanged.

    Each state partition is a separate RocksDB instance, so the partition count defaults to one per core.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (STREAMING_SETTINGS | partition_settings).items():
        if cloned_session.conf.get(key, None) is None:
            cloned_session.conf.set(key, value)
    return cloned_session
