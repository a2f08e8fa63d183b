"""A persistent catalog that is updated by applying call logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lexlake.operators.catalog import (
    CATALOG_SCHEMAS,
    SEEN_CALLS_SCHEMA,
    Catalog,
    plan_catalog_changes,
)
from lexlake.plans.joins import anti_join
from lexlake.plans.scratch import scratch_scope
from lexlake.sources.identity import require_same_input
from lexlake.sources.tables import SCHEMAS
from lexlake.storage.table_store import TableStore

_TABLE_SCHEMAS = CATALOG_SCHEMAS | {
    "orphans": "table_name string, index_id string, path string, deleted boolean, content binary, reason string",
    "rejected_calls": f"{SCHEMAS['catalog_calls']}, reason string",
    "seen_calls": SEEN_CALLS_SCHEMA,
}


class CatalogStore:
    """Stores the three catalog tables, their quarantine tables and the processed calls, committed atomically."""

    def __init__(self, spark: SparkSession, root: str, export: Catalog):
        require_same_input(root, "export", *export.tables().values())
        self._tables = TableStore(spark, root, _TABLE_SCHEMAS)
        self._export = export.without_repeats()

    def catalog(self) -> Catalog:
        """Return the stored catalog, or the export without orphaned rows if no calls have been applied yet."""
        if not self._tables.has_parts("directories"):
            return self._export.without_orphans()
        return Catalog(*map(self._tables.read, CATALOG_SCHEMAS))

    @scratch_scope()
    def apply(self, calls: DataFrame) -> None:
        """Apply any unprocessed calls. The first run also quarantines the export's orphaned rows."""
        current = self.catalog()
        seen_calls = self._tables.read("seen_calls")
        is_first_run = not self._tables.has_parts("directories")
        if is_first_run or not anti_join(calls, seen_calls, ["seq"]).isEmpty():
            changes = plan_catalog_changes(current.directories, calls, seen_calls)
            appends = {"seen_calls": changes.seen, "rejected_calls": changes.rejected}
            appends |= {"orphans": self._export.orphans()} if is_first_run else {}
            self._tables.commit(
                f"calls-{uuid.uuid4().hex}",
                append=appends,
                replace=changes.applied_to(current).tables(),
            )
