"""Index metadata maintained by incremental upserts, whose cost scales with the writes rather than the table size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lexlake.operators.catalog import (
    get_invalid_writes,
    lookup_metadata,
    overwrite_entries,
    init_upsert_state,
    get_valid_writes,
)
from lexlake.plans.joins import anti_join
from lexlake.plans.ranking import latest
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.schema import FILE_KEY
from lexlake.sources.tables import SCHEMAS
from lexlake.storage.table_store import TableStore

_TABLE_SCHEMAS = {
    "metadata": f"{SCHEMAS['index_metadata']}, outcome string, last_seq bigint",
    "rejected_calls": f"{SCHEMAS['catalog_calls']}, reason string",
}


class MetadataStore:
    """The ``metadata`` table under ``root``, hash-partitioned by key and initialized from ``initial_metadata``.

    Each entry tracks the ``last_seq`` written to it, so stale and duplicate writes are ignored. Its ``outcome``
    records whether it was ``inserted`` by a write, or whether its initial content was ``replaced`` or ``untouched``.
    """

    def __init__(self, spark: SparkSession, root: str, initial_metadata: DataFrame):
        self._tables = TableStore(
            spark, root, _TABLE_SCHEMAS, hashed_by={"metadata": FILE_KEY}
        )
        self._export = initial_metadata

    def entries(self, partitions: list[int] | None = None) -> DataFrame:
        """Return the entries, pruned to the given hash ``partitions`` if the table has been written."""
        if self._tables.has_parts("metadata"):
            return self._tables.read("metadata", partitions=partitions)
        return init_upsert_state(self._export)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Run ``lookup_metadata``, reading only the partitions that ``keys`` hash to."""
        return lookup_metadata(
            self.entries(self._tables.partitions_of("metadata", keys)), keys
        )

    def resize(self, n_partitions: int) -> None:
        """Repartition the table to limit write amplification as it grows. This rewrites the whole table once."""
        self._tables.resize("metadata", n_partitions)

    @scratch_scope()
    def upsert(self, calls: DataFrame) -> None:
        """Upsert the valid writes in ``calls`` and quarantine the invalid ones in a single commit.

        Only partitions with changed entries are rewritten, and a replay creates no commit. Readers see the previous
        version of the table until the commit is published.
        """
        writes = latest(get_valid_writes(calls), FILE_KEY)
        rejected = get_invalid_writes(calls)
        changed_partitions = None
        if self._tables.has_parts("metadata"):
            versions = self.entries(
                self._tables.partitions_of("metadata", writes)
            ).select(*FILE_KEY, "last_seq")
            writes = materialize(
                writes.join(versions, FILE_KEY, "left").filter(
                    "last_seq IS NULL OR seq > last_seq"
                )
            )
            changed_partitions = self._tables.partitions_of("metadata", writes)
            rejected = anti_join(rejected, self._tables.read("rejected_calls"), ["seq"])
            if not changed_partitions and rejected.isEmpty():
                return
        self._tables.commit(
            f"upsert-{uuid.uuid4().hex}",
            append={"rejected_calls": rejected},
            replace={
                "metadata": overwrite_entries(self.entries(changed_partitions), writes)
            },
            within={"metadata": changed_partitions},
        )
