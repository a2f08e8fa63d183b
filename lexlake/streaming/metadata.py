"""Streaming job that upserts index metadata from catalog calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from lexlake.operators.catalog import call_rejection_reason, init_upsert_state
from lexlake.schema import FILE_KEY
from lexlake.sources.identity import require_same_input
from lexlake.sources.tables import SCHEMAS
from lexlake.streaming.base import TableJob


class MetadataUpsertJob(TableJob):
    """Upserts into the ``metadata`` table, seeded from ``initial``, and quarantines invalid writes in ``rejected``.

    The state stores the latest write per key, so a late-arriving write never overwrites one with a higher ``seq``.
    """

    TABLES = {
        "metadata": f"{SCHEMAS['index_metadata']}, last_seq bigint",
        "rejected": f"{SCHEMAS['catalog_calls']}, reason string",
    }
    OUTPUT_MODE = "update"

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ):
        super().__init__(
            spark,
            folder,
            metadata=["latest", FILE_KEY, "last_seq"],
            rejected=["latest", ["seq"]],
        )
        if initial is not None:
            require_same_input(folder, "initial metadata", initial)
            # Spark batch IDs start at 0, so use -1 for the initial load.
            self.tables["metadata"].write(-1, init_upsert_state(initial))

    def changes(self, calls: DataFrame) -> DataFrame:
        writes = calls.filter(col("op") == "write").withColumn(
            "reason", call_rejection_reason()
        )
        # Group each invalid write separately so that it neither overwrites another write nor is overwritten.
        groups = writes.groupBy(
            *FILE_KEY,
            "reason",
            when(isnotnull("reason"), col("seq")).alias("rejected_seq"),
        )
        latest_writes = groups.agg(
            max_by(struct("seq", "op", "content", "called_at"), "seq").alias("write")
        )
        return latest_writes.select(*FILE_KEY, "reason", "write.*")

    def rows_for_tables(
        self, changes: DataFrame, batch_id: int
    ) -> dict[str, DataFrame]:
        entries = changes.filter("reason IS NULL").withColumn("last_seq", col("seq"))
        return {"metadata": entries, "rejected": changes.filter("reason IS NOT NULL")}
