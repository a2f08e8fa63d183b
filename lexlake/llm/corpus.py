"""Shared helpers for keying documents and applying operator decisions to a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from lexlake.plans.joins import anti_join_wide, fetch, prefilter
from lexlake.plans.ranking import top_k

KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a document's composite key: its id, plus a text hash that distinguishes rows with the same id.

    Unlike ``doc_id``, the key is never null, so no rows are lost when it is used as a join key.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def key_order() -> Column:
    """Return a sort expression that orders the ``key`` column by id, with null ids last."""
    return struct(isnull("key.doc_id").alias("unnamed"), "key")


def min_key() -> Column:
    """Aggregate a group to its smallest ``key`` according to ``key_order``."""
    return F.min(key_order())["key"]


def select_texts(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """Select ``doc_id, text``, replacing null texts with "" and invalid bytes with U+FFFD. ``binary`` text is UTF-8."""
    text = make_valid_utf8(text_or_empty()).cast(text_type)
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def select_keyed_texts(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """Select ``key, text``, like ``select_texts`` but keyed by ``document_key`` and preserving invalid bytes."""
    return docs.select(
        document_key().alias("key"), text_or_empty().cast(text_type).alias("text")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key, row``, nesting all input columns in ``row`` to avoid name collisions with internal columns."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def with_text(
    keyed_df: DataFrame, docs: DataFrame, text_type: str = "string"
) -> DataFrame:
    """Join ``text`` onto a materialized table with one row per ``key``. Nearly all unmatched texts skip the shuffle."""
    prefiltered = prefilter(select_keyed_texts(docs, text_type), keyed_df, ["key"])
    return keyed_df.join(
        top_k(prefiltered, ["key"], [length("text")], 1).drop("rank"), "key"
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on ``key``. Rows a prefilter rules out as matches are not shuffled."""
    return anti_join_wide(to_keyed_rows(docs), excluded_keys, ["key"]).select("row.*")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document kept by the materialized ``decisions`` (``key, kept, n_rows``).

    Ties between rows with the same id and text are broken deterministically by row content.
    """
    unique_docs = exclude_documents(docs, decisions.filter("NOT kept OR n_rows > 1"))
    duplicate_keys = decisions.filter("kept AND n_rows > 1").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = fetch(to_keyed_rows(docs), duplicate_keys, ["key"], "left_semi")
    return unique_docs.union(
        top_k(duplicate_rows, ["key"], [xxhash64(col("row").cast("string"))], 1).select(
            "row.*"
        )
    )
