"""Tests for training and applying saved models on synthetic corpora."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit, when

from lexlake import TITLE_AND_BODY
from lexlake.learning.aliases import learn_aliases
from lexlake.learning.categories import predict_categories, train_category_model
from lexlake.learning.reranking import rerank, train_reranker
from lexlake.learning.shards import route, train_shard_model
from lexlake.learning.synonyms import expand_queries, learn_synonyms
from lexlake.operators.search_log import approx_popular_queries
from lexlake.sources.tables import SCHEMAS
from tests.support import documents, queries, collect_sorted_rows, table

TOPICS = {
    "sea": "wave salt tide reef gull".split(),
    "farm": "barn plough hay goat seed".split(),
}


def make_topic_documents(spark):
    """Create 60 documents in the "sea" category followed by 40 in the "farm" category."""
    rng = random.Random(1)
    topics = ["sea"] * 60 + ["farm"] * 40
    rows = [
        ("a", doc_id, "the", " ".join(rng.sample(TOPICS[topic], 3)), topic)
        for doc_id, topic in enumerate(topics)
    ]
    return table(
        spark,
        "index_id string, doc_id bigint, title string, body string, category string",
        rows,
    )


def test_category_prediction_uses_discriminative_terms_or_falls_back_to_majority_class(
    spark, root
):
    train_category_model(make_topic_documents(spark), TITLE_AND_BODY, root)
    texts = [
        ("b", 1, "The goat", None),
        ("b", 2, "the hay", "salt tide reef"),
        ("b", 3, None, None),
    ]
    unlabelled = documents(spark, texts)
    predicted = predict_categories(unlabelled, TITLE_AND_BODY, root)
    assert collect_sorted_rows(predicted, "doc_id", "predicted") == [
        (1, "farm"),
        (2, "sea"),
        (3, "sea"),
    ]


def test_saved_shard_model_routes_queries_by_topic(spark, root):
    shards = dict(
        collect_sorted_rows(
            train_shard_model(make_topic_documents(spark), ["title", "body"], root, 2),
            "doc_id",
            "shard",
        )
    )
    assert shards == {
        doc_id: shards[0] if doc_id < 60 else 1 - shards[0] for doc_id in range(100)
    }
    routed = route(queries(spark, "a", ["Salt tide", "goat"]), ["query_text"], root)
    assert collect_sorted_rows(routed, "query_id", "shard") == [
        (0, shards[0]),
        (1, shards[99]),
    ]


def test_shard_model_separates_topics_that_differ_only_in_rare_terms(spark, root):
    common_text = " ".join(f"common{i}" for i in range(5000))
    corpus = make_topic_documents(spark).withColumn("title", lit(common_text))
    shards = dict(
        collect_sorted_rows(
            train_shard_model(corpus, ["title", "body"], root, 2), "doc_id", "shard"
        )
    )
    assert shards == {
        doc_id: shards[0] if doc_id < 60 else 1 - shards[0] for doc_id in range(100)
    }


def test_reranker_falls_back_to_bm25_when_all_grades_are_equal(spark, root):
    schema = "grade int, features struct<title_bm25: double, undated: double>"
    examples = table(spark, schema, [(1, {"title_bm25": 2.0, "undated": 1.0})])
    train_reranker(examples, root)
    assert collect_sorted_rows(rerank(examples, root), "score") == [(2.0,)]


def make_driving_corpus(spark):
    texts = [
        f"we drove the fast {word} down roads"
        for word in ("car", "automobile", "truck")
    ]
    texts += [
        "peel one ripe banana for breakfast",
        " ".join(f"filler{i}" for i in range(200)),
    ]
    return documents(
        spark, [("a", doc_id, None, text) for doc_id, text in enumerate(texts * 3)]
    )


def test_learns_synonyms_from_rare_queries_that_fetch_same_document(spark):
    start = datetime(2025, 3, 1)
    query_texts = [*["ripe banana"] * 5, "used car", "used truck"]
    requests = [
        (i, "a", i, text, start, None, start) for i, text in enumerate(query_texts)
    ]
    fetches = [(i, i, "a", 0, start) for i in range(len(query_texts))]
    logs = table(spark, SCHEMAS["search_requests"], requests), table(
        spark, SCHEMAS["doc_fetches"], fetches
    )
    synonyms = learn_synonyms(make_driving_corpus(spark), TITLE_AND_BODY, *logs)
    assert collect_sorted_rows(synonyms, "term", "synonym", "n_shared_documents") == [
        ("car", "truck", 1),
        ("truck", "car", 1),
    ]


def test_synonyms_require_both_search_log_and_corpus_evidence(spark):
    corpus = make_driving_corpus(spark)
    start = datetime(2025, 3, 1)
    user_queries = [
        (1, "used automobile"),
        (1, "used car"),
        (2, "used banana"),
        (2, "used car"),
        (3, "cra"),
        (3, "car"),
    ]
    requests = table(
        spark,
        SCHEMAS["search_requests"],
        [
            (i, "a", user, text, start + timedelta(seconds=i), None, start)
            for i, (user, text) in enumerate(user_queries)
        ],
    )
    fetches = table(
        spark, SCHEMAS["doc_fetches"], [(i, i, "a", 0, start) for i in (1, 3, 5)]
    )

    synonyms = learn_synonyms(
        corpus, TITLE_AND_BODY, requests, fetches, common_share=0.01
    )
    assert collect_sorted_rows(synonyms, "term", "synonym", "n_rewrites") == [
        ("automobile", "car", 1),
        ("car", "automobile", 1),
    ]
    expanded = expand_queries(queries(spark, "a", ["red Car", "banana"]), synonyms)
    assert collect_sorted_rows(expanded, "query_text") == [
        ("banana",),
        ("red Car automobile",),
    ]


def test_aliases_allow_out_of_vocabulary_terms_and_exclude_typos_related_and_common_terms(
    large,
):
    texts = [
        "new truck diesel",
        "new truck",
        "new truck",
        "new truck",
        *["new bicycle"] * 36,
    ]
    corpus = documents(
        large, [("a", doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    rewrites = [
        ("lorry", "truck", 0),
        ("lorry", "diesel", 0),
        ("lorry", "new", 9),
        ("trukc", "truck", None),
    ]
    initial_searches = [
        (None, text, doc_id)
        for text in ("lorry", "Lorry!", "trukc", None)
        for doc_id in (0, 1, 2, 3, 999)
    ]
    schema = "query_id bigint, index_id string, previous_text string, query_text string, doc_id bigint"
    searches = table(
        large,
        schema,
        [
            (query_id, "a", *search)
            for query_id, search in enumerate(rewrites + initial_searches)
        ]
        * 2,
    )

    aliases = learn_aliases(corpus, TITLE_AND_BODY, searches)
    assert collect_sorted_rows(aliases, *aliases.columns) == [
        ("lorry", "truck", 0.72, 1, 4, 4),
        ("truck", "lorry", 0.72, 1, 4, 4),
    ]
    assert collect_sorted_rows(
        expand_queries(queries(large, "a", ["red lorry"]), aliases), "query_text"
    ) == [("red lorry truck",)]


def test_detects_popular_queries_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    text = (
        when(bucket < 20, "popular")
        .when(bucket < 29, "almost")
        .otherwise(col("id").cast("string"))
    )
    requests = spark.range(100_000).withColumns(
        {"query_id": col("id"), "index_id": lit("a"), "query_text": text}
    )
    ((_, query, estimate),) = approx_popular_queries(requests).collect()
    assert query == "popular" and abs(estimate - 2000) <= 200
