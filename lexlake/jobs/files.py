"""Jobs that list, read, audit, clean up and back up index files in the object store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lexlake.functions.object_keys import extract_index_id, object_key, extract_path
from lexlake.jobs.inputs import (
    read_exported_catalog,
    load_read_requests,
    hex_encode_column,
)
from lexlake.operators import manifests, object_store, reads
from lexlake.operators.catalog import (
    CATALOG_SCHEMAS,
    SEEN_CALLS_SCHEMA,
    Catalog,
    plan_catalog_changes,
)
from lexlake.plans.joins import anti_join_wide, anti_join, semi_join
from lexlake.plans.scratch import frees_scratch, materialize, new_scratch_path
from lexlake.schema import FILE_KEY
from lexlake.sources import object_files
from lexlake.sources.file_listing import list_index_files
from lexlake.sources.identity import require_same_input
from lexlake.sources.tables import empty_table, read_table, read_tables
from lexlake.storage.backup import Backup
from lexlake.storage.table_store import publish_tables
from lexlake.upkeep import restoring


@frees_scratch
def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each index's files and their sizes without reading their content."""
    return _read_inventory(spark, data_dir).select(*FILE_KEY, "n_bytes")


@frees_scratch
def live_file_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the objects to the file system, then list each index's files and sizes without opening them."""
    return list_index_files(spark, _export_files(spark, data_dir, output_dir)).select(
        *FILE_KEY, "n_bytes"
    )


@frees_scratch
def path_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each existence check against the catalog for reserved names, or the object store otherwise."""
    metadata, objects = read_tables(spark, data_dir, "index_metadata", "store_objects")
    results = reads.check_paths_exist(
        load_read_requests(spark, data_dir, "exists"), metadata, objects
    )
    return results.select("request_id", "route", "found")


@frees_scratch
def live_path_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the objects to the file system, then check the existence and size of each requested path."""
    requests, metadata = read_tables(spark, data_dir, "read_requests", "index_metadata")
    return reads.get_live_path_status(
        requests, metadata, _export_files(spark, data_dir, output_dir)
    )


@frees_scratch
def range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes for each range request, or an error status if the range cannot be read."""
    requests, objects = read_tables(spark, data_dir, "read_requests", "store_objects")
    return hex_encode_column(
        reads.read_object_ranges(
            requests.filter("op = 'range'"), objects, has_repeats=True
        ),
        "bytes",
    )


@frees_scratch
def range_read_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent range requests into the fewest reads per file."""
    return reads.merge_ranges(_read_range_requests(spark, data_dir))


@frees_scratch
def hot_blocks(
    spark: SparkSession, data_dir: str, k: int = 10, block_bytes: int = 1024
) -> DataFrame:
    """Return the ``k`` most frequently read blocks of each index as candidates for preloading."""
    blocks = reads.find_hot_blocks(
        _read_range_requests(spark, data_dir),
        _read_inventory(spark, data_dir),
        k,
        block_bytes,
    )
    return blocks.select(
        "index_id", "rank", "path", "block_no", "n_reads", "bytes_read"
    )


@frees_scratch
def read_cache_sizing(
    spark: SparkSession,
    data_dir: str,
    ttls: Sequence[int] = (3600, 86_400, 604_800),
    block_bytes: int = 1024,
) -> DataFrame:
    """Simulate a block cache for each TTL in ``ttls`` (seconds) and report its daily misses and peak size."""
    requests = _read_range_requests(spark, data_dir, "requested_at")
    return reads.simulate_ttl_cache(
        requests, _read_inventory(spark, data_dir), ttls, block_bytes
    )


@frees_scratch
def approx_read_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of range read sizes per file type, to help choose block sizes."""
    return reads.approx_read_size_quantiles(_read_range_requests(spark, data_dir))


@frees_scratch
def file_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each index's objects as files under its prefix, then list and checksum the exported files."""
    files_dir = _export_files(spark, data_dir, output_dir)
    object_keys = list_index_files(spark, files_dir).select(
        object_key(*FILE_KEY).alias("object_key")
    )
    checksums = object_files.checksum_files(object_keys, files_dir)
    key_columns = extract_index_id("object_key").alias("index_id"), extract_path(
        "object_key"
    ).alias("path")
    return checksums.select(*key_columns, "n_bytes", "sha256")


@frees_scratch
def file_range_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the objects to the file system and serve each range request by reading only the requested bytes."""
    files_dir = _export_files(spark, data_dir, output_dir)
    return hex_encode_column(
        object_files.read_ranges(_read_range_requests(spark, data_dir), files_dir),
        "bytes",
    )


@frees_scratch
def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the segment count, document count and deleted document ratio of each index's published commit."""
    return manifests.summarize_manifests(
        *read_tables(spark, data_dir, "index_directories", "index_metadata")
    )


@frees_scratch
def missing_segment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or deleted segment files that prevent a published index from being opened."""
    return object_store.find_missing_segment_files(
        read_exported_catalog(spark, data_dir), _read_inventory(spark, data_dir)
    )


@frees_scratch
def managed_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment files missing from an index's managed-files list, and stale entries whose file no longer exists."""
    return object_store.audit_managed_files(
        read_exported_catalog(spark, data_dir), _read_inventory(spark, data_dir)
    )


@frees_scratch
def storage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all discrepancies between the file catalog and the object store."""
    return object_store.reconcile_storage(
        read_exported_catalog(spark, data_dir), _read_inventory(spark, data_dir)
    )


@frees_scratch
def file_catalog_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a file catalog synced with the object store, inserting new files and marking missing ones as deleted."""
    merged = object_store.sync_file_catalog(
        read_exported_catalog(spark, data_dir), _read_inventory(spark, data_dir)
    )
    return publish_tables(
        output_dir or new_scratch_path(spark, "catalog"), files=merged
    )["files"]


@frees_scratch
def storage_garbage_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    modified_before: datetime = datetime(2025, 3, 22),
) -> DataFrame:
    """Write the list of orphaned files and a copy of the store without them. The input is not modified."""
    objects = read_table(spark, data_dir, "store_objects")
    catalog = read_exported_catalog(spark, data_dir)
    inventory = object_store.build_file_inventory(objects)
    orphaned_files = materialize(
        object_store.find_orphaned_files(catalog, inventory, modified_before)
    )
    retained_objects = anti_join_wide(
        objects,
        orphaned_files.select(object_key(*FILE_KEY).alias("object_key")),
        ["object_key"],
    )
    output_path = output_dir or new_scratch_path(spark, "store")
    return publish_tables(
        output_path, deletions=orphaned_files, store_objects=retained_objects
    )["deletions"]


@frees_scratch
def index_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's storage, metadata size and traffic for billing and capacity planning."""
    request_logs = read_tables(spark, data_dir, "read_requests", "search_requests")
    return object_store.compute_index_usage(
        read_exported_catalog(spark, data_dir),
        _read_inventory(spark, data_dir),
        *request_logs,
    )


@frees_scratch
def index_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Back up all registered indexes, resuming any previous run in ``output_dir``, and list the verified entries.

    Fails if the source has changed since that run; use a new directory for a newer backup.
    """
    backup = Backup(spark, output_dir or new_scratch_path(spark, "backup"))
    source = read_exported_catalog(spark, data_dir), read_table(
        spark, data_dir, "store_objects"
    )
    backup.copy(*source, waves)
    return backup.verify_against(*source)


@frees_scratch
def index_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up all registered indexes, replay the catalog call log, then restore the purged or dropped indexes.

    Returns the restore action for each of their entries. Writes the ``backup`` and ``live`` tables to ``output_dir``.
    """
    output_path = output_dir or new_scratch_path(spark, "restore")
    inputs = read_tables(
        spark,
        data_dir,
        "index_directories",
        "index_metadata",
        "store_objects",
        "catalog_calls",
    )
    require_same_input(output_path, "service", *inputs)
    directories, metadata, objects, calls = inputs
    backup = Backup(spark, f"{output_path}/backup")
    live_tables = restoring.open_live_tables(spark, f"{output_path}/live")
    backup.copy(
        Catalog(directories, empty_table(spark, CATALOG_SCHEMAS["files"]), metadata),
        objects,
    )

    changes = plan_catalog_changes(
        directories,
        semi_join(calls, directories, ["index_id"]),
        empty_table(spark, SEEN_CALLS_SCHEMA),
    )
    if not live_tables.is_published("calls"):
        inventory = object_store.build_file_inventory(objects)
        stored_index_ids = inventory.select("index_id").distinct()
        updated_catalog = changes.applied_to(
            Catalog(
                directories, stored_index_ids, metadata.dropDuplicates(FILE_KEY)
            ).without_orphans()
        )
        retained_files = anti_join_wide(
            inventory,
            materialize(
                anti_join(stored_index_ids, updated_catalog.files, ["index_id"])
            ),
            ["index_id"],
        )
        live_tables.commit(
            "calls",
            replace={
                "directories": updated_catalog.directories,
                "store": retained_files,
                "catalog": updated_catalog.metadata,
            },
        )

    indexes_to_restore = materialize(changes.dropped.union(changes.purged).distinct())
    restoring.restore_indexes(backup, live_tables, indexes_to_restore, "restore")
    return restoring.plan_restore_actions(
        *(
            restoring.compute_checksums(live_tables, indexes_to_restore, label)
            for label in ("calls", "restore")
        )
    )


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_store.build_file_inventory(
        read_table(spark, data_dir, "store_objects")
    )


def _read_range_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_read_requests(
        spark, data_dir, "range", "range_start", "range_end", *columns
    )


def _export_files(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    """Write the objects to ``<output_dir>/files`` and return that path. Rejected keys go to ``<output_dir>/report``."""
    output_path = output_dir or new_scratch_path(spark, "store")
    inventory = _read_inventory(spark, data_dir)
    unwritable_keys = materialize(object_store.find_unwritable_keys(inventory))
    conflicts = object_files.write_files(
        anti_join_wide(inventory, unwritable_keys, ["object_key"]),
        f"{output_path}/files",
    )
    publish_tables(
        f"{output_path}/report", refused=unwritable_keys.unionByName(conflicts)
    )
    return f"{output_path}/files"
