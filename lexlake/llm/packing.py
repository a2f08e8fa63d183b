"""Pack tokenized documents into training sequences, splitting only documents that are longer than a sequence."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from lexlake.llm.byte_bpe import token_ids, replace_ids_with_checksum
from lexlake.llm.packing_plan import Placement, plan_packing
from lexlake.llm.word_cache import ID_TYPE
from lexlake.plans.ranking import top_k
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.plans.scratch import materialize, scratch_scope


def compute_packing_layout(
    docs: DataFrame, tokenizer_path: str, capacity: int
) -> DataFrame:
    """Tokenize, split and pack every row, returning ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each piece's token ids are replaced by a checksum, so no text or token ids are shuffled. A null or empty text
    yields one piece containing only the end-of-text token.
    """
    return pack(
        replace_ids_with_checksum(
            split_into_pieces(token_ids(docs, tokenizer_path), capacity)
        ),
        capacity,
    )


def pack_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Return the ``compute_packing_layout`` columns plus each piece's ``ids``, as input for ``assemble_sequences``.

    The layout is computed without the token ids, which are materialized once and shuffled once to join them back.
    """
    join_key = struct("doc_id", "piece", unhex(sha2("ids", 256)).alias("digest"))
    pieces = split_into_pieces(token_ids(docs, tokenizer_path), capacity)
    pieces = materialize(
        pieces.withColumns({"ids_crc32": crc32("ids"), "key": join_key})
    )
    layout = pack(pieces.drop("ids"), capacity)
    ids_by_key = top_k(pieces, ["key"], ["length"], 1).select("key", "ids")
    return layout.join(ids_by_key, "key").drop("key")


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split the ``doc_id, ids`` output of ``token_ids`` into ``doc_id, piece, start, length, ids`` rows.

    Only documents longer than ``capacity`` tokens are split, and every piece except the first has exactly
    ``capacity`` tokens. Rows with no tokens produce no pieces.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, got {capacity}")
    bytes_per_id = ID_TYPE.itemsize
    return (
        tokenized.selectExpr(
            "doc_id", "ids", f"length(ids) div {bytes_per_id} AS n_tokens"
        )
        .filter("n_tokens > 0")
        .selectExpr(
            "*",
            f"posexplode(sequence((n_tokens - 1) % {capacity} + 1, n_tokens, {capacity})) AS (piece, end)",
        )
        .withColumn("start", expr(f"greatest(end - {capacity}, 0)"))
        .withColumn("length", expr("end - start"))
        .withColumn(
            "ids",
            expr(
                f"substring(ids, {bytes_per_id} * start + 1, {bytes_per_id} * length)"
            ),
        )
        .select("doc_id", "piece", "start", "length", "ids")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, aiming for the fewest sequences.

    The whole corpus is treated as one bin packing problem. Spark computes a length histogram with at most
    ``capacity`` entries, and the plan is built from it, so the plan's size is bounded by the capacity alone. Each piece
    is then joined to the plan by its rank among pieces of the same length. Ranks are computed in slices, so a very
    common length does not cause skew.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by a hash of their
    content, and duplicate rows are placed separately. Existing ``sequence_id`` and ``offset`` columns are replaced;
    all other columns are preserved.
    """
    spark = pieces.sparkSession
    with scratch_scope() as keep:
        rows = pieces.drop("sequence_id", "offset").select(
            col("length").cast("bigint"), struct("*").alias("row")
        )
        rows = materialize(rows.withColumn("draw", xxhash64(col("row").cast("string"))))
        plan = plan_packing(
            dict(rows.groupBy("length").count().take(capacity + 1)), capacity
        )
        schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
        placements = spark.createDataFrame(
            pa.Table.from_pylist([placement._asdict() for placement in plan], schema)
        )

        ranked = with_running_aggregates(
            rows, ["length"], ["draw"], number=RunningAggregate("sum", lit(1))
        )
        placed = ranked.join(broadcast(placements), "length").filter(
            "first_rank < number AND number <= end_rank"
        )
        return keep(
            placed.selectExpr(
                "row.*",
                "first_sequence + (number - 1 - first_rank) div per_sequence AS sequence_id",
                "first_offset + (number - 1 - first_rank) % per_sequence * length AS offset",
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces, which must include ``ids``, into ``sequence_id, n_tokens, doc_ids, offsets, ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        )
    )
