"""Streaming table sink that writes one Parquet directory per micro-batch and supports compaction."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexlake.operators.partial_results import merge_partial_results
from lexlake.sources.folders import Folder
from lexlake.sources.identity import ChangedInputError
from lexlake.sources.tables import empty_table

_TABLE_DEFINITION_FILE = "_table.json"


class StreamTable:
    """A sink table in ``folder``. ``batch=<n>`` holds one batch, and ``through=<n>`` the compacted batches up to n.

    Each write attempt uses its own subdirectory, which is committed once Spark adds the ``_SUCCESS`` marker. This
    makes batch writes idempotent, and no data is ever overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        if not self._folder.has(_TABLE_DEFINITION_FILE):
            raise FileNotFoundError(f"no stream keeps a table in {folder}")
        self._definition = self._folder.read_json(_TABLE_DEFINITION_FILE)

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_rule: Sequence | None = None,
    ) -> StreamTable:
        """Create the table, or open an existing one with the same definition.

        ``merge_rule`` tells ``merge_partial_results`` how to merge rows across batches.
        """
        table_dir = Folder(spark, folder)
        definition = {"schema": schema, "rule": merge_rule}
        if not table_dir.has(_TABLE_DEFINITION_FILE):
            table_dir.create_json(_TABLE_DEFINITION_FILE, definition)
        table = cls(spark, folder)
        if table._definition != definition:
            raise ChangedInputError(
                f"{folder} holds another table: {table._definition}; use a new folder"
            )
        return table

    def has_batch(self, batch_id: int) -> bool:
        return self._finished("batch", batch_id) is not None

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, unless an earlier attempt already committed it."""
        if not self.has_batch(batch_id):
            self._write("batch", batch_id, df)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._combined(self._current_parts())

    def compact(self) -> None:
        """Merge all committed batches into one directory. Safe to run concurrently with the stream and its readers."""
        if len(paths := self._current_parts()) > 1:
            self._write("through", max(paths), self._combined(paths))

    def _current_parts(self) -> dict[int, str]:
        """Return the paths of the latest compaction and all later batches, keyed by batch ID."""
        compactions = (
            (batch_id, self._finished("through", batch_id))
            for batch_id in reversed(self._numbers("through"))
        )
        paths = next(({batch_id: path} for batch_id, path in compactions if path), {})
        uncompacted_ids = [
            batch_id
            for batch_id in self._numbers("batch")
            if not paths or batch_id > max(paths)
        ]
        return paths | {
            batch_id: path
            for batch_id in uncompacted_ids
            if (path := self._finished("batch", batch_id))
        }

    def _numbers(self, prefix: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2]) for name in self._folder.names(f"{prefix}=*")
        )

    def _finished(self, prefix: str, batch_id: int) -> str | None:
        batch_dir = Folder(self._spark, f"{self._folder.path}/{prefix}={batch_id}")
        return next(
            (
                f"{batch_dir.path}/{name}"
                for name in batch_dir.names()
                if batch_dir.has(f"{name}/_SUCCESS")
            ),
            None,
        )

    def _combined(self, paths: dict[int, str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._definition["schema"])
        df = self._spark.read.schema(self._definition["schema"]).parquet(
            *paths.values()
        )
        return (
            df
            if len(paths) == 1
            else merge_partial_results(df, self._definition["rule"])
        )

    def _write(self, prefix: str, batch_id: int, df: DataFrame) -> None:
        writer = df.to(StructType.fromDDL(self._definition["schema"])).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._folder.path}/{prefix}={batch_id}/{uuid.uuid4().hex}")
