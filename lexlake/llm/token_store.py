"""Store a tokenized corpus as seekable Zstandard files with random access to individual documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from lexlake.llm.byte_bpe import make_batch_encoder
from lexlake.llm.corpus import select_texts
from lexlake.llm.seekable import FrameReader, FrameWriter
from lexlake.llm.word_cache import ID_TYPE
from lexlake.plans.joins import semi_join, lookup
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.plans.scratch import scratch_scope, write_table
from lexlake.plans.sizing import get_shuffle_partitions
from lexlake.plans.tasks import Rows
from lexlake.sources.folders import Folder
from lexlake.sources.object_files import stream_rows_with_filesystem, new_file

_FRAMES_SCHEMA = "doc_id bigint, file string, frame int, n_tokens bigint"
_FILES_SCHEMA = "file string, n_documents bigint, n_tokens bigint, first_token bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenStore:
    """A folder with token files under ``tokens`` and two index tables, ``frames`` and ``files``.

    Reads return ``doc_id, start, n_tokens, ids``, where ``ids`` is little-endian uint32 and ``start`` is the
    document's token offset in the whole store. Each frame's checksum is verified on read.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int = 0,
        file_bytes: int = 256 << 20,
        level: int = 3,
    ) -> None:
        """Tokenize and write every row, sorted by ``doc_id`` within each file and across files in name order.

        The folder must be empty or absent. Texts are range-partitioned by id in one shuffle, and each task streams its
        partition into files of about ``file_bytes``. Task retries are idempotent. Every row gets a frame: null and
        empty texts contain only ``eos_id``, null ids sort last, and duplicate ids are ordered by text hash.
        """
        if Folder(self.spark, self.folder).names():
            raise FileExistsError(self.folder)
        sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
        sorted_docs = (
            select_texts(docs)
            .repartitionByRange(get_shuffle_partitions(self.spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        write_partition = partial(_write_files, file_bytes=file_bytes, level=level)
        frame_rows = stream_rows_with_filesystem(
            sorted_docs,
            self.folder,
            write_partition,
            _FRAMES_SCHEMA,
            make_batch_encoder(self.spark, tokenizer_path, eos_id),
        )
        frames = write_table(frame_rows, f"{self.folder}/frames")

        file_stats = frames.groupBy("file").agg(
            count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        )
        with scratch_scope():
            cumulative_tokens = RunningAggregate("sum", col("n_tokens"))
            files = with_running_aggregates(
                file_stats.withColumn("store", lit(0)),
                ["store"],
                ["file"],
                end=cumulative_tokens,
            )
            files = files.selectExpr(
                "file", "n_documents", "n_tokens", "end - n_tokens AS first_token"
            )
            files.write.parquet(f"{self.folder}/files")

    def files(self) -> DataFrame:
        """Return ``file, n_documents, n_tokens, first_token``. This table is written last and marks the store complete."""
        return self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.folder}/files")

    def read_all(self) -> DataFrame:
        """Read every document using the token files' own metadata instead of the ``frames`` table."""
        whole_files = self.files().select(
            "file", "first_token", lit(None).cast("int").alias("frame")
        )
        return stream_rows_with_filesystem(
            whole_files.repartition(get_shuffle_partitions(self.spark)),
            self.folder,
            _read_frames,
            _DOCUMENTS_SCHEMA,
        )

    def read(self, doc_ids: DataFrame) -> DataFrame:
        """Read each document whose ``doc_id`` is in ``doc_ids`` once. No other frames are fetched or decompressed."""
        frames = semi_join(
            self.spark.read.schema(_FRAMES_SCHEMA).parquet(f"{self.folder}/frames"),
            doc_ids,
            ["doc_id"],
        )
        locations = lookup(
            frames.select("file", "frame"), self.files(), ["file"]
        ).select("file", "first_token", "frame")
        partitioned = locations.repartitionByRange(
            "file", "frame"
        ).sortWithinPartitions("file", "frame")
        return stream_rows_with_filesystem(
            partitioned, self.folder, _read_frames, _DOCUMENTS_SCHEMA
        )


def _write_files(
    files: fs.FileSystem, root: str, rows: Rows, file_bytes: int, level: int
) -> Rows:
    rows = iter(rows)
    for file_index, first_row in enumerate(rows):
        name = f"tokens/{TaskContext.get().partitionId():07d}-{file_index:06d}.zst"
        with new_file(files, root, name) as stream:
            writer = FrameWriter(stream, level)
            for frame, (doc_id, ids) in enumerate(chain([first_row], rows)):
                writer.add(doc_id, ids)
                yield doc_id, name, frame, len(ids) // ID_TYPE.itemsize
                if stream.tell() >= file_bytes:
                    break
            writer.finish()


def _read_frames(files: fs.FileSystem, root: str, rows: Rows) -> Rows:
    """Read the frames given by ``file, first_token, frame`` rows. A null frame selects every frame in the file."""
    for (name, first_token), locations in groupby(rows, lambda row: row[:2]):
        with files.open_input_file(f"{root}/{name}") as file:
            reader = FrameReader(file)
            for *_, requested_frame in locations:
                for frame in (
                    range(len(reader.doc_ids))
                    if requested_frame is None
                    else [requested_frame]
                ):
                    ids = reader.read(frame)
                    start = (
                        first_token
                        + int(reader.content_offsets[frame]) // ID_TYPE.itemsize
                    )
                    yield reader.doc_ids[frame], start, len(
                        ids
                    ) // ID_TYPE.itemsize, ids
