"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from lexlake.llm.corpus import (
    min_key,
    apply_dedup_decisions,
    select_keyed_texts,
    with_text,
)
from lexlake.plans.joins import lookup
from lexlake.plans.scratch import materialize, scratch_scope


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, the most common case."""
    return regexp_replace(text, r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " ")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = collapse_spaces,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return one row per document: ``doc_id, keep_id, group_size, kept, sha256, key, n_rows``.

    Documents are duplicates if their normalized texts are byte-identical; the smallest id in each group is kept.
    They are grouped by the first ``hash_bytes`` of the normalized text's SHA-256. Only texts that share a hash are
    re-read and compared, so a collision costs time but never merges different texts. Groups are aggregated map-side
    first and joined back with splittable joins, so no task holds an entire group.

    Null and empty texts form one group. Rows with the same id and text count as one document, with the row count in
    ``n_rows``. A null id is kept only if its group has no non-null id.
    """
    normalized = select_keyed_texts(docs).withColumn("text", normalize(col("text")))
    with scratch_scope() as keep:
        digests = materialize(
            normalized.select("key", unhex(sha2("text", 256)).alias("sha256"))
            .groupBy("key", "sha256")
            .agg(count("*").alias("n_rows"))
        )
        hashed = digests.select("key", substring("sha256", 1, hash_bytes).alias("hash"))
        duplicate_hashes = (
            hashed.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidate_keys = materialize(
            lookup(hashed, duplicate_hashes, ["hash"], "left_semi")
        )
        candidates = with_text(candidate_keys, docs).withColumn(
            "text", normalize(col("text"))
        )
        assignments = lookup(
            digests, _group_by_exact_bytes(materialize(candidates)), ["key"]
        )
        return keep(
            assignments.withColumn("leader", coalesce("leader", "key")).selectExpr(
                "key.doc_id",
                "leader.doc_id AS keep_id",
                "coalesce(group_size, 1) AS group_size",
                "key = leader AS kept",
                "sha256",
                "key",
                "n_rows",
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by whitespace-normalized text, keeping the row with the smallest id."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs))


def _group_by_exact_bytes(candidates: DataFrame) -> DataFrame:
    """Group candidates with the same hash by their exact bytes, returning ``key, leader, group_size``."""
    groups = candidates.groupBy("hash", "text").agg(
        min_key().alias("leader"), count("*").alias("group_size")
    )
    return lookup(candidates, groups, ["hash", "text"]).select(
        "key", "leader", "group_size"
    )
