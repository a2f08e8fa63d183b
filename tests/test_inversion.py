"""Tests that large batches use bulk inversion and store the same rows as small batches."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import array, lit

from lexlake import IndexWriter
from lexlake.functions.text import words
from lexlake.operators import indexing, inversion
from lexlake.operators.dictionary import posting_block_id
from lexlake.plans.scratch import materialize
from lexlake.schema import TITLE_AND_BODY
from tests.support import changes, collect_sorted_rows, settings
from tests.test_task_sizes import mock_large_table_size

# Synthetic edge cases: context-sensitive or length-changing case mappings, and texts with no tokens.
TEXTS = [
    "ΟΔΟΣ ΣΑΣ.Σ Σ'Α ΑΣ1",
    "İSTANBUL İ ǅ ẞ",
    "é é 海 𐐀😀𐐨",
    "Sea sea SEA land",
    "?!",
    "",
    None,
    "x " * 700,
]
STORED_FIELD_TYPES = {
    "seen_at": "timestamp",
    "day": "timestamp_ntz",
    "tags": "array<string>",
}


@pytest.mark.parametrize("options", [{"packed": False}, {"keep_versions": True}])
def test_large_batch_uses_bulk_inversion_and_stores_same_rows(
    large, root, monkeypatch, options
):
    timestamp = datetime(2025, 3, 1, 12)
    index_ids = ["a", "", "é", None, "b"]
    rows = [
        (
            seq,
            "add" if seq % 7 else "delete",
            index_ids[seq % 5],
            seq % 23 or None,
            TEXTS[seq % 8],
            TEXTS[seq // 8 % 8],
        )
        for seq in range(200)
    ]
    stored_columns = {
        "seen_at": lit(timestamp),
        "day": lit(timestamp),
        "tags": array("title", "op"),
    }
    feed = materialize(
        changes(large, *rows, *rows).withColumns(stored_columns).coalesce(1)
    )
    invert_calls = []
    monkeypatch.setattr(
        indexing,
        "invert",
        lambda *args: invert_calls.append(args) or inversion.invert(*args),
    )

    def write_and_collect(index_dir):
        snapshot = IndexWriter(
            large, index_dir, TITLE_AND_BODY.with_stored(**STORED_FIELD_TYPES)
        ).append(feed, "all", **options)
        tables = (
            snapshot.written_versions,
            snapshot.written_postings,
            snapshot.statistics,
            snapshot.rejected,
        )
        return [Counter(map(repr, df.drop("segment").collect())) for df in tables]

    expected = write_and_collect(f"{root}/small")
    assert all(expected) and not invert_calls
    mock_large_table_size(feed, monkeypatch)
    monkeypatch.setattr(inversion, "CHUNK_BYTES", 2000)
    with settings(large, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert write_and_collect(f"{root}/large") == expected
    assert len(invert_calls) == 1


def tokenize_fields(df):
    return (
        indexing.explode_searchable_fields(df, TITLE_AND_BODY, ["seq"])
        .withColumn("words", words("text"))
        .drop("text")
    )


def test_invert_returns_complete_postings_in_storage_order(spark):
    body = "array_join(transform(sequence(1, 150), n -> 'w' || pmod(hash(id, n), 400)), ' ') AS body"
    corpus = spark.range(0, 400, 1, 1).selectExpr(
        "string(id % 3) AS index_id", "id AS doc_id", "id AS seq", body
    )
    corpus = corpus.withColumn("title", lit("w1 w2 w1"))
    postings = inversion.invert(tokenize_fields(corpus))
    columns = "index_id", "term", "field", posting_block_id(), "doc_id", "tf", "dl"
    expected = collect_sorted_rows(
        indexing.build_postings(corpus, TITLE_AND_BODY), *columns
    )
    assert (
        len(expected) > 40_000
        and list(map(tuple, postings.select(*columns).collect())) == expected
    )


def test_texts_without_tokens_produce_no_postings(spark):
    assert (
        inversion.invert(
            tokenize_fields(changes(spark, (1, "add", "a", 1, None, "?")))
        ).collect()
        == []
    )
