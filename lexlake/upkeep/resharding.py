"""Split oversized indexes into shards by document ID range, using only their stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, expr, lit

from lexlake.operators.documents import count_documents_per_index
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY
from lexlake.storage.index_reader import Snapshot
from lexlake.storage.index_writer import IndexWriter


def plan_shards(snapshot: Snapshot, n_parts: int) -> DataFrame:
    """Plan evenly sized shards, each holding at most ``1 / n_parts`` of all documents.

    Returns ``index_id, shard, n_shards, first_doc_id, last_doc_id``. Fewer than ``n_parts`` indexes can exceed the
    limit, and they are split into fewer than ``2 * n_parts`` shards in total.
    """
    # Materialize the keys because they are read several times and the snapshot stores them in one file per index.
    documents = materialize(snapshot.documents.select(*DOCUMENT_KEY))
    doc_counts = materialize(count_documents_per_index(documents))
    max_shard_size = -(-(doc_counts.agg(F.sum("n_docs")).first()[0] or 1) // n_parts)
    n_shards = expr(f"int((n_docs - 1) div {max_shard_size} + 1)")
    oversized = broadcast(
        doc_counts.filter(f"n_docs > {max_shard_size}").withColumn("n_shards", n_shards)
    )
    numbered_docs = with_running_aggregates(
        documents.join(oversized, "index_id"),
        ["index_id"],
        ["doc_id"],
        number=RunningAggregate("sum", lit(1)),
    )
    sharded_docs = numbered_docs.selectExpr(
        *DOCUMENT_KEY, "int((number - 1) * n_shards div n_docs) AS shard", "n_shards"
    )
    unsharded_docs = documents.join(oversized, "index_id", "left_anti").selectExpr(
        *DOCUMENT_KEY, "0", "1"
    )
    return (
        sharded_docs.union(unsharded_docs)
        .groupBy("index_id", "shard", "n_shards")
        .agg(
            F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
        )
    )


def shard_id() -> Column:
    """Return the index ID used to query a shard, formatted as ``<index_id>#<shard>``."""
    return concat_ws("#", "index_id", "shard")


def write_shards(
    snapshot: Snapshot, shards: DataFrame, writer: IndexWriter, label: str
) -> Snapshot:
    """Write each shard of a split index as a separate index, leaving the source unchanged."""
    shard_ranges = shards.filter("n_shards > 1")
    source = snapshot.covering(shard_ranges)

    def assign_shards(df: DataFrame) -> DataFrame:
        sharded = df.join(broadcast(shard_ranges), "index_id").filter(
            "doc_id BETWEEN first_doc_id AND last_doc_id"
        )
        return sharded.withColumn("index_id", shard_id()).select(df.columns)

    return writer.load(
        assign_shards(source.versions),
        assign_shards(source.without_retired(source.written_postings)),
        label,
    )
