"""Resumable, checksum-verified backups of index data files and catalog entries."""

from __future__ import annotations

import uuid
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, sha2

from lexlake.functions.object_keys import INDEX_PREFIX, object_key
from lexlake.operators.catalog import Catalog
from lexlake.operators.object_store import build_file_inventory
from lexlake.plans.joins import (
    anti_join_wide,
    anti_join,
    semi_join,
    prefilter,
    union_all,
)
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.schema import FILE_KEY
from lexlake.storage.table_store import TableStore

SOURCES = ("store", "catalog")
ENTRY_KEY = ["index_id", "source", "path"]

_TABLE_SCHEMAS = {
    name: "index_id string, path string, content binary, source_sha256 string"
    for name in SOURCES
} | {
    "expected": "index_id string, source string, path string",
    "finished": "index_id string",
}


class BackupMismatchError(RuntimeError):
    """Raised when a backup does not match its source."""


class Backup:
    """A backup stored under ``root``. Files are packed into Parquet to avoid writing many small objects."""

    def __init__(self, spark: SparkSession, root: str):
        self._tables = TableStore(spark, root, _TABLE_SCHEMAS)

    @scratch_scope()
    def copy(self, catalog: Catalog, objects: DataFrame, n_batches: int = 1) -> None:
        """Back up the registered indexes that have not been copied yet, excluding files marked as deleted.

        The index ID space is split into ``n_batches`` ranges that are committed sequentially, so an interruption
        loses at most one batch. Exclusions are computed from keys alone, so file content is rarely shuffled.
        """
        bounds = [
            None,
            *(f"{batch * 2**32 // n_batches:08x}" for batch in range(1, n_batches)),
            None,
        ]
        for low, high in pairwise(bounds):
            pending = catalog.directories.filter(_in_range("index_id", "", low, high))
            pending = anti_join(pending, self.indexes(), ["index_id"])
            if pending.isEmpty():
                continue
            files = build_file_inventory(
                objects.filter(_in_range("object_key", INDEX_PREFIX, low, high))
            )
            metadata = catalog.metadata.filter(_in_range("index_id", "", low, high))
            keys_by_source = {
                "store": anti_join(
                    files.select(*FILE_KEY), catalog.files.filter("deleted"), FILE_KEY
                ),
                "catalog": metadata.select(*FILE_KEY).distinct(),
            }
            expected = materialize(
                semi_join(union_with_source(keys_by_source), pending, ["index_id"])
            )
            excluded = materialize(
                anti_join(
                    files.select(*FILE_KEY),
                    expected.filter("source = 'store'"),
                    FILE_KEY,
                )
            )
            sources = {
                "store": anti_join_wide(files, excluded, FILE_KEY),
                "catalog": metadata.dropDuplicates(FILE_KEY).join(
                    expected.filter("source = 'catalog'"), FILE_KEY
                ),
            }
            hashed = {
                name: df.withColumn("source_sha256", sha2("content", 256))
                for name, df in sources.items()
            }
            self._tables.commit(
                f"wave-{uuid.uuid4().hex}",
                append={**hashed, "expected": expected, "finished": pending},
            )

    def entries(self, source: str) -> DataFrame:
        """Return ``index_id, path, content`` for the backed-up data files (``store``) or metadata (``catalog``)."""
        return self._tables.read(source).drop("source_sha256")

    def indexes(self) -> DataFrame:
        """Return the ``index_id`` of each fully backed-up index."""
        return self._tables.read("finished")

    def verify(self, indexes: DataFrame | None = None) -> DataFrame:
        """Verify the backup of ``indexes`` (all by default) and return its checksums.

        Every entry that the source had at backup time must appear exactly once, with a matching checksum.
        """
        entries = union_with_source({name: self._tables.read(name) for name in SOURCES})
        expected = self._tables.read("expected")
        if indexes is not None:
            entries = prefilter(entries, indexes, ["index_id"])
            expected = semi_join(expected, indexes, ["index_id"])
        checksum_exprs = (
            "bigint(octet_length(content)) AS n_bytes",
            "sha2(content, 256) AS sha256",
            "source_sha256",
        )
        checksums = entries.selectExpr(*ENTRY_KEY, *checksum_exprs)
        checksums = materialize(
            checksums
            if indexes is None
            else semi_join(checksums, indexes, ["index_id"])
        )
        grouped = union_all([checksums, expected]).groupBy(*ENTRY_KEY)
        checks = grouped.agg(
            expr(
                "count(*) = 2 AND count(sha256) = 1 AND any(sha256 = source_sha256) AS is_sound"
            )
        )
        if mismatches := checks.filter("is_sound IS NOT TRUE").take(5):
            raise BackupMismatchError(
                f"the copy differs from its source, for example in {mismatches}"
            )
        return checksums.drop("source_sha256")

    def verify_against(self, catalog: Catalog, objects: DataFrame) -> DataFrame:
        """Run ``verify`` and also check that the backup matches what ``copy`` would produce from the current source."""
        checksums = self.verify()
        sha256 = sha2("content", 256).alias("sha256")
        files = build_file_inventory(objects).select(*FILE_KEY, sha256)
        files = anti_join(files, catalog.files.filter("deleted"), FILE_KEY)
        entries = union_with_source(
            {
                "store": files,
                "catalog": catalog.metadata.select(*FILE_KEY, sha256).distinct(),
            }
        )
        combined = union_all(
            [checksums, semi_join(entries, catalog.directories, ["index_id"])]
        )
        if (
            mismatches := combined.groupBy(*ENTRY_KEY, "sha256")
            .count()
            .filter("count != 2")
            .select(*ENTRY_KEY)
            .take(5)
        ):
            raise BackupMismatchError(
                f"the source has changed since it was copied, in {mismatches}; use a new folder"
            )
        return checksums

    def restore(self) -> tuple[Catalog, DataFrame]:
        """Return the backup as a catalog (for ``CatalogStore`` or a database) and objects (for ``write_files``)."""
        files = self.entries("store")
        catalog_files = files.select(*FILE_KEY, lit(False).alias("deleted"))
        objects = files.select(
            object_key(*FILE_KEY).alias("object_key"),
            lit(True).alias("is_file"),
            octet_length("content").cast("long").alias("content_length"),
            "content",
        )
        return Catalog(self.indexes(), catalog_files, self.entries("catalog")), objects


def union_with_source(sources: dict[str, DataFrame]) -> DataFrame:
    return union_all(df.withColumn("source", lit(name)) for name, df in sources.items())


def _in_range(column: str, prefix: str, low: str | None, high: str | None) -> Column:
    """Build a range predicate from plain comparisons, so a scan of a sorted listing can skip other batches."""
    lower_bound_filter = lit(True) if low is None else col(column) >= prefix + low
    return (
        lower_bound_filter
        if high is None
        else lower_bound_filter & (col(column) < prefix + high)
    )
