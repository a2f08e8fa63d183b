"""Helpers for running Python functions on executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import starmap
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexlake.plans.scratch import new_scratch_path
from lexlake.sources.folders import Folder, resolve_hadoop_path

Rows = Iterable[tuple]

BATCH_BYTES = 2 << 20
_BATCH_ROWS = 2000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def stream_batches(
    df: DataFrame, func: Callable[[Iterator[list]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as lists of columns of about ``BATCH_BYTES``. A row is never split."""
    ship_package(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch.columns for batch in _split_large_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, transform: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply ``transform(*columns) -> columns`` to each batch."""
    return stream_batches(
        df, lambda batches: (transform(*columns) for columns in batches), schema
    )


def stream_rows(
    df: DataFrame,
    func: Callable[[Rows], Rows],
    schema: str,
    preprocess: Callable[..., Sequence] | None = None,
) -> DataFrame:
    """Stream each partition through ``func`` as plain tuples, holding only one batch in memory at a time.

    ``preprocess`` transforms each batch first, as in ``map_batches`` but without a second Python worker.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[list[pa.Array]],
    ) -> Iterator[list[pa.Array]]:
        batches = starmap(preprocess, batches) if preprocess else batches
        input_rows = (
            row
            for columns in batches
            for row in zip(*(column.to_pylist() for column in columns))
        )
        for chunk in _chunk_rows(func(input_rows)):
            yield pa.array(chunk, row_type).flatten()

    return stream_batches(df, process_partition, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        archive_name = f"{folder.path.rpartition('/')[2]}.zip"
        folder.create(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
        fs, hadoop_path = resolve_hadoop_path(spark, folder.path)
        fs.deleteOnExit(hadoop_path)
        _shipped_contexts.add(spark.sparkContext)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since the JVM and worker each hold a batch off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 3 * BATCH_BYTES)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > BATCH_BYTES and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from _split_large_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)]
            )
        elif batch.num_rows:
            yield batch


def _chunk_rows(rows: Rows) -> Iterator[list[tuple]]:
    chunk, num_bytes = [], 0
    for row in rows:
        chunk.append(row)
        num_bytes += sum(len(value) for value in row if hasattr(value, "__len__"))
        if len(chunk) >= _BATCH_ROWS or num_bytes >= BATCH_BYTES:
            yield chunk
            chunk, num_bytes = [], 0
    if chunk:
        yield chunk
