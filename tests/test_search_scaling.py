"""Tests for how ranked search scan and join sizes scale with documents, queries and version history."""

from __future__ import annotations

import random

import pytest

from lexlake import TITLE_AND_BODY, IndexWriter, match_any
from lexlake.plans.scratch import materialize
from lexlake.search import scoring, time_travel
from tests.support import (
    changes,
    documents,
    queries,
    collect_sorted_rows,
    settings,
)

WORDS = [f"w{rank}" for rank in range(1, 400)]
FREQUENCIES = [1 / rank**1.2 for rank in range(1, 400)]


def generate_zipf_texts(seed, n_texts, min_words, max_words):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(WORDS, FREQUENCIES, k=rng.randint(min_words, max_words)))
        for _ in range(n_texts)
    ]


def make_zipf_corpus(spark, n_documents):
    """Return a corpus with sparse document IDs and Zipf-distributed terms."""
    texts = zip(
        generate_zipf_texts(1, n_documents, 0, 2),
        generate_zipf_texts(2, n_documents, 0, 25),
    )
    return materialize(
        documents(spark, [("a", i * 10**12, *fields) for i, fields in enumerate(texts)])
    )


def to_change_feed(corpus_df):
    return corpus_df.selectExpr("*", "doc_id AS seq", "'add' AS op")


def spy_on_return_values(module, func_name, monkeypatch):
    """Patch a module-level function and return a list that collects its return values."""
    original_func = getattr(module, func_name)
    results = []

    def spy(*args, **kwargs):
        results.append(original_func(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, func_name, spy)
    return results


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a corpus and its stored index, with Parquet pages scaled down to match the short posting lists."""
    corpus_df = make_zipf_corpus(spark, 20_000)
    with settings(
        spark,
        {"parquet.page.row.count.limit": "200", "spark.sql.shuffle.partitions": "2"},
    ):
        return corpus_df, IndexWriter(
            spark, str(tmp_path_factory.mktemp("blocks"))
        ).build(to_change_feed(corpus_df), "all")


def test_index_keeps_term_dictionary_when_only_other_indexes_change(spark, root):
    writer = IndexWriter(spark, root)
    writer.build(
        changes(
            spark,
            *(
                (seq, "add", index_id, 1, "sea", None)
                for seq, index_id in enumerate("abc")
            ),
        ),
        "all",
    )
    writer.append(changes(spark, (5, "add", "b", 2, "sea", None)), "more")
    snapshot = writer.drop(queries(spark, "c", [None]), "fewer")
    assert [snapshot.only([index_id]).dictionary is None for index_id in "abc"] == [
        False,
        True,
        True,
    ]
    assert collect_sorted_rows(snapshot.only(["a"]).term_stats()) == [
        ("a", "title", "sea", 1, 1)
    ]


def make_high_churn_feed(spark, n_versions):
    """Return the version history of 20 documents replaced every ten minutes and one that never changes."""
    visible_from_expr = "timestamp_ntz '2025-03-01 00:00:00' + make_dt_interval(0, 0, int(id div 20) * 10)"
    versions_df = spark.range(-1, 20 * n_versions).selectExpr(
        "id % 20 AS doc_id", f"{visible_from_expr} AS visible_from"
    )
    visible_to_expr = (
        "if(doc_id < 0, NULL, visible_from + INTERVAL 10 MINUTES) AS visible_to"
    )
    return versions_df.selectExpr(
        "'a' AS index_id", "*", visible_to_expr, "'sea' AS title", "'' AS body"
    )


def make_as_of_requests(spark, offset_seconds_expr):
    as_of_expr = f"timestamp_ntz '2025-03-01 00:00:00' + make_dt_interval(0, 0, 0, {offset_seconds_expr}) AS as_of"
    return spark.range(300).selectExpr(
        "id AS query_id", "'a' AS index_id", "'sea' AS query_text", as_of_expr
    )


def test_snapshot_search_deduplicates_requests_per_commit_and_joins_few_stale_versions(
    spark, monkeypatch
):
    joined_dfs = spy_on_return_values(scoring, "fan_out", monkeypatch)
    hits_df = time_travel.snapshot_search(
        make_high_churn_feed(spark, 1000),
        TITLE_AND_BODY,
        make_as_of_requests(spark, "id * 4 - 4"),
        k=30,
    )
    assert collect_sorted_rows(hits_df.groupBy("query_id").count()) == [
        (query_id, 21) for query_id in range(1, 300)
    ]
    assert joined_dfs[0].select("query_id").distinct().count() == 2
    assert joined_dfs[0].count() < 2 * 10 * 21
