"""Stored fields in a bucketed, sorted table, so any number of hits can be fetched without shuffling documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, xxhash64

from lexlake.plans.joins import lookup, prefilter
from lexlake.plans.scratch import materialize
from lexlake.plans.sizing import isin_expr, get_shuffle_partitions
from lexlake.schema import DOCUMENT_KEY
from lexlake.sources.bucketed import read_bucketed, union_bucketed, write_bucketed
from lexlake.storage.commits import CommitLog
from lexlake.storage.index_reader import Snapshot

# Skew threshold: a document is a hot key if its hit count exceeds both this value and the average hits per bucket.
HITS_PER_TASK = 500_000


class DocumentStore:
    """Documents published under ``root``, pinned to the commit ``label`` or to the latest commit when opened."""

    def __init__(self, spark: SparkSession, root: str, label: str | None = None):
        log = CommitLog(spark, root)
        if (commit := log.find(label) if label else log.latest()) is None:
            raise FileNotFoundError(
                f"no such documents have been published under {root}"
            )
        self._n_buckets = commit.content["n_buckets"]
        self.documents = read_bucketed(spark, f"{root}/{commit.content['folder']}")

    @classmethod
    def publish(
        cls, root: str, documents: DataFrame, label: str, n_buckets: int | None = None
    ) -> DocumentStore:
        """Write one row per document (e.g. ``Snapshot.documents``), unless ``label`` is already published.

        Documents are bucketed by index ID and document ID, so a large index is spread across all buckets.
        ``n_buckets`` defaults to the number of shuffle partitions.
        """
        spark = documents.sparkSession
        log = CommitLog(spark, root)
        if not log.find(label):
            parent = log.latest()
            layout = {
                "folder": uuid.uuid4().hex,
                "n_buckets": n_buckets or get_shuffle_partitions(spark),
            }
            write_bucketed(
                documents.drop("seq"),
                f"{root}/{layout['folder']}",
                DOCUMENT_KEY,
                layout["n_buckets"],
            )
            log.publish(parent, label, layout)
        return cls(spark, root, label)

    @classmethod
    def follow(cls, root: str, snapshot: Snapshot) -> DocumentStore:
        """Publish the documents of a full snapshot under its commit label, unless that label is already published.

        If the store holds an earlier commit of the same indexes, only the changes since then are shuffled, and each
        bucket is rewritten by its own task. Commits may be skipped. A compaction forces a full rewrite.
        """
        spark = snapshot.documents.sparkSession
        label = snapshot.commit.label
        log = CommitLog(spark, root)
        if not log.find(label):
            parent = log.latest()
            previous = (
                parent.content
                if parent
                else {"n_buckets": get_shuffle_partitions(spark)}
            )
            is_update = "extent" in previous and snapshot.extends(previous["extent"])
            df = (
                cls(spark, root)._updated(snapshot, previous["extent"])
                if is_update
                else snapshot.documents.drop("seq")
            )
            layout = {
                "folder": uuid.uuid4().hex,
                "n_buckets": previous["n_buckets"],
                "extent": snapshot.extent,
            }
            write_bucketed(
                df,
                f"{root}/{layout['folder']}",
                DOCUMENT_KEY,
                layout["n_buckets"],
                is_dealt=is_update,
            )
            log.publish(parent, label, layout)
        return cls(spark, root, label)

    def fetch(self, hits: DataFrame) -> DataFrame:
        """Join the stored fields to each hit and add a ``found`` flag, which is false for missing documents.

        Hits are shuffled to match the bucketing, and documents are prefiltered so only the requested ones are sorted
        for the join. Spark cannot split a bucket across tasks, so hot keys are joined separately to avoid skew.
        Hits are materialized first because they are read more than once.
        """
        hits = materialize(hits)
        documents = self.documents.withColumn("found", lit(True))
        is_hot = isin_expr("_key", self._hot_keys(hits))
        keyed_hits, keyed_documents = (
            df.withColumn("_key", _key_hash()) for df in (hits, documents)
        )
        regular_hits = keyed_hits.filter(~is_hot).join(
            prefilter(documents, hits, DOCUMENT_KEY), DOCUMENT_KEY, "left"
        )
        hot_hits = lookup(
            keyed_hits.filter(is_hot),
            keyed_documents.filter(is_hot).drop("_key"),
            DOCUMENT_KEY,
        )
        return (
            regular_hits.unionByName(hot_hits)
            .drop("_key")
            .withColumn("found", isnotnull("found"))
        )

    def _updated(self, snapshot: Snapshot, previous_extent: dict) -> DataFrame:
        """Merge the changes since ``previous_extent``. Replaced documents are also retired, so keys stay unique."""
        retired_keys = snapshot.retired_from(previous_extent).select(*DOCUMENT_KEY)
        unchanged = self.documents.join(
            retired_keys.hint("merge"), DOCUMENT_KEY, "left_anti"
        )
        upserts = (
            snapshot.beyond(previous_extent)
            .documents.drop("seq")
            .repartition(self._n_buckets, *DOCUMENT_KEY)
        )
        return union_bucketed([unchanged, upserts])

    def _hot_keys(self, hits: DataFrame) -> list[int]:
        """Return the hashes of skewed document keys. There are always fewer hot keys than buckets."""
        if (n_hits := hits.count()) <= HITS_PER_TASK:
            return []
        counts = hits.groupBy(_key_hash()).count()
        return [
            row[0]
            for row in counts.filter(
                col("count") > max(HITS_PER_TASK, n_hits / self._n_buckets)
            ).collect()
        ]


def _key_hash() -> Column:
    return xxhash64("index_id", col("doc_id").cast("long"))
