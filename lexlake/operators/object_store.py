"""Build the object store's file inventory and reconcile it with the catalog.

``objects`` has ``object_key``, ``is_file``, ``content_length``, ``modified_at`` and ``content``. An
``inventory`` is the output of ``build_file_inventory``. None of these operators needs ``content``.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    transform,
    try_divide,
    when,
)

from lexlake.functions.object_keys import (
    extract_index_id,
    is_index_file_key,
    extract_path,
)
from lexlake.functions.times import timestamp_ntz_literal
from lexlake.operators.catalog import Catalog
from lexlake.operators.manifests import (
    SEGMENT_EXTENSIONS,
    get_referenced_files,
    read_managed_files,
    read_manifests,
)
from lexlake.plans.joins import flag_matches, semi_join, union_all, with_counts
from lexlake.plans.scratch import materialize
from lexlake.schema import FILE_KEY

_SEGMENT_EXTENSION_PATTERN = rf"(?:{'|'.join(map(re.escape, SEGMENT_EXTENSIONS))})\z"


def build_file_inventory(objects: DataFrame) -> DataFrame:
    """Return the objects that are index files, with ``index_id``, ``path`` and their size as ``n_bytes``."""
    files = objects.filter(col("is_file") & is_index_file_key("object_key")).drop(
        "is_file"
    )
    keyed_files = files.withColumns(
        {"index_id": extract_index_id("object_key"), "path": extract_path("object_key")}
    )
    return keyed_files.withColumnRenamed("content_length", "n_bytes")


def find_unwritable_keys(inventory: DataFrame) -> DataFrame:
    """Return ``object_key, reason`` for files that cannot be written to a directory tree.

    A path with an empty, ``.`` or ``..`` component could escape its prefix, and a file cannot also be a directory.
    """
    keys = inventory.select("object_key", split("object_key", "/").alias("parts"))
    is_unsafe = arrays_overlap("parts", lit(["", ".", ".."]))
    parent_paths = transform(
        "parts", lambda _, depth: array_join(F.slice("parts", 1, depth), "/")
    )
    key_parents = keys.filter(~is_unsafe & (size("parts") > 2)).select(
        "object_key", explode(parent_paths).alias("folder")
    )
    path_conflicts = semi_join(
        key_parents, keys.select(col("object_key").alias("folder")), ["folder"]
    )
    return union_all(
        [
            keys.filter(is_unsafe).select(
                "object_key", lit("unsafe_path").alias("reason")
            ),
            path_conflicts.select(
                "object_key", lit("below_a_file").alias("reason")
            ).distinct(),
        ]
    )


def reconcile_storage(catalog: Catalog, inventory: DataFrame) -> DataFrame:
    """Report catalog and store mismatches per file: ``unregistered``, ``missing``, ``untracked`` or ``lingering``."""
    stored = col("stored")
    deleted = col("deleted")
    problem = (
        when(~col("registered"), "unregistered")
        .when(~stored & ~deleted, "missing")
        .when(deleted.isNull(), "untracked")
        .when(stored & deleted, "lingering")
    )
    file_states = flag_matches(
        _join_catalog_and_inventory(catalog.files, inventory),
        catalog.directories,
        ["index_id"],
        "registered",
    )
    return file_states.select(*FILE_KEY, problem.alias("problem"), "n_bytes").filter(
        col("problem").isNotNull()
    )


def sync_file_catalog(catalog: Catalog, inventory: DataFrame) -> DataFrame:
    """Return the registered indexes' file catalog with new files ``inserted`` and missing ones ``marked`` deleted."""
    stored = col("stored")
    deleted = col("deleted")
    outcome = (
        when(deleted.isNull(), "inserted")
        .when(~stored & ~deleted, "marked")
        .otherwise("untouched")
    )
    file_states = semi_join(
        _join_catalog_and_inventory(catalog.files, inventory),
        catalog.directories,
        ["index_id"],
    )
    return file_states.select(
        *FILE_KEY,
        (~stored | deleted.eqNullSafe(True)).alias("deleted"),
        outcome.alias("outcome"),
    )


def find_missing_segment_files(catalog: Catalog, inventory: DataFrame) -> DataFrame:
    """Return files that a published manifest references but that are ``not_stored`` or ``marked_deleted``."""
    referenced_files = get_referenced_files(catalog.without_orphans().metadata)
    problem = when(~col("stored").eqNullSafe(True), "not_stored").when(
        col("deleted"), "marked_deleted"
    )
    file_states = referenced_files.join(
        _join_catalog_and_inventory(catalog.files.filter("deleted"), inventory),
        FILE_KEY,
        "left",
    )
    return file_states.select(*FILE_KEY, problem.alias("problem")).filter(
        col("problem").isNotNull()
    )


def audit_managed_files(catalog: Catalog, inventory: DataFrame) -> DataFrame:
    """Return segment files that are missing from, or stale in, their index's managed file list.

    An ``unmanaged`` file is stored or referenced but not listed, so it would outlive its segment. A ``stale_entry`` is
    listed but neither stored nor referenced. Indexes that are unregistered or have no readable list are skipped.
    """
    metadata = catalog.without_orphans().metadata
    managed_files = materialize(read_managed_files(metadata))
    sources = [
        managed_files.select(
            "index_id",
            explode("paths").alias("path"),
            lit("stale_entry").alias("problem"),
        ),
        get_referenced_files(metadata)
        .union(inventory.select(*FILE_KEY))
        .withColumn("problem", lit("unmanaged")),
    ]
    mismatches = (
        union_all(sources)
        .filter(col("path").rlike(_SEGMENT_EXTENSION_PATTERN))
        .groupBy(*FILE_KEY)
        .agg(
            when(F.min("problem") == F.max("problem"), F.min("problem")).alias(
                "problem"
            )
        )
        .dropna()
    )
    return semi_join(mismatches, managed_files, ["index_id"])


def find_orphaned_files(
    catalog: Catalog, inventory: DataFrame, modified_before: datetime
) -> DataFrame:
    """Return ``index_id, path, reason, n_bytes`` for files of unregistered indexes or unreferenced segments.

    Recent files are excluded because they may belong to an in-progress commit. Registered indexes without a readable
    manifest are also excluded, because there is no way to tell which files they need.
    """
    manifests = materialize(
        read_manifests(catalog.metadata).filter(col("segments").isNotNull())
    )
    referenced_segments = manifests.select(
        "index_id", explode("segments.segment_id").alias("segment_id")
    )
    candidates = inventory.filter(
        col("modified_at") < timestamp_ntz_literal(modified_before)
    ).select(
        *FILE_KEY,
        "n_bytes",
        regexp_replace("path", _SEGMENT_EXTENSION_PATTERN, "").alias("segment_id"),
    )
    candidates = flag_matches(
        candidates, catalog.directories, ["index_id"], "registered"
    )
    candidates = flag_matches(candidates, manifests, ["index_id"], "has_manifest")
    candidates = flag_matches(
        candidates, referenced_segments, ["index_id", "segment_id"], "listed"
    )
    is_unreferenced = (
        col("has_manifest")
        & col("path").rlike(_SEGMENT_EXTENSION_PATTERN)
        & ~col("listed")
    )
    reason = when(~col("registered"), "index_gone").when(
        is_unreferenced, "unreferenced"
    )
    return candidates.select(*FILE_KEY, reason.alias("reason"), "n_bytes").filter(
        col("reason").isNotNull()
    )


def compute_index_usage(
    catalog: Catalog, inventory: DataFrame, reads: DataFrame, searches: DataFrame
) -> DataFrame:
    """Compute file, byte, read and search counts per registered index, and its share of all stored bytes."""
    catalog = catalog.without_repeats()
    storage = (
        flag_matches(inventory, catalog.files.filter("deleted"), FILE_KEY, "deleted")
        .groupBy("index_id")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_bytes").alias("stored_bytes"),
            F.sum(when(col("deleted"), col("n_bytes"))).alias("deleted_bytes"),
        )
    )
    usage = with_counts(
        catalog.directories,
        "index_id",
        storage,
        catalog.metadata.groupBy("index_id").agg(
            F.sum(octet_length("content")).alias("metadata_bytes")
        ),
        reads.groupBy("index_id").agg(count_distinct("request_id").alias("n_reads")),
        searches.groupBy("index_id").agg(
            count_distinct("query_id").alias("n_searches")
        ),
    )
    usage = materialize(usage)
    total_bytes = usage.agg(F.sum("stored_bytes")).scalar()
    return usage.withColumn(
        "storage_share", coalesce(try_divide("stored_bytes", total_bytes), lit(0.0))
    )


def _join_catalog_and_inventory(files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``stored``, ``n_bytes`` and ``deleted`` per file in either input. ``deleted`` is null if not cataloged."""
    sources = [
        files.select(*FILE_KEY, "deleted", lit(False).alias("stored")),
        inventory.select(*FILE_KEY, "n_bytes", lit(True).alias("stored")),
    ]
    agg_exprs = (F.max(name).alias(name) for name in ("stored", "n_bytes", "deleted"))
    return union_all(sources).groupBy(*FILE_KEY).agg(*agg_exprs)
