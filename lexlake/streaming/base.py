"""Base classes for streaming jobs with checkpointed state and progress, and idempotent output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexlake.plans.scratch import materialize, run_concurrently, scratch_scope
from lexlake.streaming.sink import StreamTable


class StreamJob(ABC):
    """A streaming job that stores its output, state and checkpoint under one directory.

    Spark fixes the number of state partitions at ``spark.sql.shuffle.partitions`` when the job first starts.
    """

    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._progress = f"{folder}/_progress"

    def start(
        self, *streams: DataFrame, compact_every: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. The default ``availableNow`` trigger stops once caught up."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Evaluating a batch updates the state, so materialize it exactly once, even on replay. Continue in
                # the job's own session, because adaptive query execution is disabled in a stateful query's session.
                self.write(materialize(batch, reader=self.spark), batch_id)
                if compact_every and (batch_id + 1) % compact_every == 0:
                    self.compact()

        return (
            self.changes(*streams)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._progress)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stateful stream of changes caused by incoming rows, given all earlier rows."""

    @abstractmethod
    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes. Must be idempotent, because Spark replays the last batch after a crash."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the output of all batches so far to reduce the number of files that readers open."""


class TableJob(StreamJob):
    """A job that maintains a ``StreamTable`` per entry in ``TABLES``. ``rules`` defines how batches are merged."""

    TABLES: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, folder: str, **rules: Sequence):
        super().__init__(spark, folder)
        self.tables = {
            name: StreamTable.declare(
                spark, f"{folder}/{name}", schema, rules.get(name)
            )
            for name, schema in self.TABLES.items()
        }

    def rows_for_tables(
        self, changes: DataFrame, batch_id: int
    ) -> Mapping[str, DataFrame]:
        """Return a batch's output rows for each table, unique by key. Defaults to the unmodified changes."""
        return dict.fromkeys(self.tables, changes)

    def table(self, name: str) -> DataFrame:
        """Read a table as of the last written batch."""
        return self.tables[name].read()

    def write(self, changes: DataFrame, batch_id: int) -> None:
        if not all(table.has_batch(batch_id) for table in self.tables.values()):
            outputs = self.rows_for_tables(changes, batch_id)
            run_concurrently(
                self.spark,
                *(
                    partial(self.tables[name].write, batch_id, df)
                    for name, df in outputs.items()
                ),
            )

    def compact(self) -> None:
        run_concurrently(self.spark, *(table.compact for table in self.tables.values()))
