"""Replay a stored log as a stream to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from lexlake.plans.joins import anti_join, lookup
from lexlake.sources.folders import Folder
from lexlake.sources.identity import ChangedInputError
from lexlake.sources.tables import SCHEMAS, read_table

_FILES_SCHEMA = "_file string, last_row bigint"
_FILE_IDENTITY_SQL = """
    concat_ws(':', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"""


def read_stream(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, using the schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


class LogReplay:
    """Copies the rows of each log file to a landing directory in batches, unchanged and in stored order.

    Files may be added or extended between runs. An extended file is redelivered in full, which is safe for jobs
    that tolerate duplicate rows. Raises ``ChangedInputError`` if a delivered row was removed or modified in the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        folder: str,
        deliveries: int,
    ):
        self._spark = spark
        self._name = table_name
        self._folder = folder
        self._deliveries = deliveries
        self._log = read_table(spark, data_dir, table_name)
        self._inbox = f"{folder}/rows"
        self._rows = self._log.selectExpr(
            "*", f"{_FILE_IDENTITY_SQL} AS _file", "_metadata.row_index AS _row"
        )
        self._n_intakes = next(
            intake_id
            for intake_id in count()
            if not self._is_written(f"intakes/{intake_id}")
        )
        self._take_in_new_files()

    def deliver(self) -> Iterator[str]:
        """Write each batch in order and yield its relative path, skipping batches written by an earlier run."""
        for intake_id in range(self._n_intakes):
            for batch_idx in range(self._deliveries):
                batch_path = f"rows/{intake_id}-{batch_idx}-of-{self._deliveries}"
                if not self._is_written(batch_path):
                    batch_df = lookup(
                        self._rows, self._files_of(intake_id), ["_file"], "inner"
                    )
                    batch_df = batch_df.filter(
                        f"_row div (last_row div {self._deliveries} + 1) = {batch_idx}"
                    )
                    batch_df.select(self._log.columns).write.mode("append").parquet(
                        f"{self._folder}/{batch_path}"
                    )
                    yield batch_path

    def has_delivered(self) -> bool:
        return Folder(self._spark, self._inbox).exists()

    def stream(self) -> DataFrame:
        return read_stream(self._spark, self._inbox, self._name)

    def _take_in_new_files(self) -> None:
        files = self._rows.groupBy("_file").agg(F.max("_row").alias("last_row"))
        if self._n_intakes:
            known_files = self._files_of(*range(self._n_intakes))
            if (
                self.has_delivered()
                and not anti_join(known_files, files, ["_file"]).isEmpty()
            ):
                self._require_delivered_rows()
            files = anti_join(files, known_files, ["_file"])
            if files.isEmpty():
                return
        files.write.mode("append").parquet(f"{self._folder}/intakes/{self._n_intakes}")
        self._n_intakes += 1

    def _require_delivered_rows(self) -> None:
        delivered = (
            self._spark.read.schema(self._log.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._inbox)
        )
        delivered_hashes, current_hashes = (
            df.select(xxhash64("*").alias("hash")) for df in (delivered, self._log)
        )
        if not anti_join(delivered_hashes, current_hashes, ["hash"]).isEmpty():
            raise ChangedInputError(
                f"{self._name} lacks rows that were delivered to {self._inbox}; use a new folder"
            )

    def _files_of(self, *intake_ids: int) -> DataFrame:
        return self._spark.read.schema(_FILES_SCHEMA).parquet(
            *(f"{self._folder}/intakes/{intake_id}" for intake_id in intake_ids)
        )

    def _is_written(self, relative_path: str) -> bool:
        return Folder(self._spark, f"{self._folder}/{relative_path}").has("_SUCCESS")
