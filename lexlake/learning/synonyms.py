"""Synonym mining: generate candidate pairs from search behaviour and validate them against the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    lit,
    size,
    sort_array,
    split,
    sqrt,
)

from lexlake.functions.bm25 import score_desc
from lexlake.functions.text import term_set
from lexlake.learning.contexts import compute_context_similarities
from lexlake.learning.term_pairs import (
    PAIR_COLUMNS,
    explode_both_directions,
    find_term_substitutions,
    canonical_pair,
)
from lexlake.operators.indexing import explode_searchable_fields, tokenize_fields
from lexlake.operators.search_log import find_query_rewrites
from lexlake.plans.joins import fan_out, lookup, prefilter, union_all
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY, HIT_KEY, QUERY_KEY, IndexSchema

_EVIDENCE_COLUMNS = ["n_rewrites", "n_shared_documents", "n_title_fetches"]


def learn_synonyms(
    documents: DataFrame,
    schema: IndexSchema,
    requests: DataFrame,
    fetches: DataFrame,
    title_field: str = "title",
    min_similarity: float = 0.2,
    common_share: float = 0.002,
) -> DataFrame:
    """Return ``term, synonym, similarity`` and the evidence counts for each synonym pair, in both directions.

    Candidates come from three signals: a user rewrote one term as the other (``n_rewrites``); queries that differ
    only in these terms led to the same document (``n_shared_documents``); or a user searched for one term and
    fetched a document whose title has the other instead (``n_title_fetches``). A pair is kept if the terms' context
    vectors have a cosine similarity of at least ``min_similarity``, which also filters out typos.
    Function words all occur in similar contexts, so the similarity is discounted by term frequency: it is halved if
    each term makes up ``common_share`` of all tokens.
    """
    query_fetches = materialize(_count_query_fetches(requests, fetches))
    candidates = union_all(
        [
            _candidates_from_rewrites(requests, fetches),
            _candidates_from_shared_documents(query_fetches),
            _candidates_from_fetched_titles(
                query_fetches,
                documents.select(*DOCUMENT_KEY, col(title_field).alias("title")),
            ),
        ]
    )
    evidence_aggs = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in _EVIDENCE_COLUMNS
    )
    pairs = materialize(candidates.groupBy(*canonical_pair()).agg(*evidence_aggs))
    frequencies = materialize(
        tokenize_fields(documents, schema).groupBy("term").count()
    )
    relative_frequencies = frequencies.withColumn(
        "share", col("count") / frequencies.agg(F.sum("count")).scalar()
    )
    scored_pairs = pairs.join(
        compute_context_similarities(
            pairs, explode_searchable_fields(documents, schema), frequencies
        ),
        PAIR_COLUMNS,
    )
    for name in PAIR_COLUMNS:
        scored_pairs = lookup(
            scored_pairs,
            relative_frequencies.select(col("term").alias(name), "share"),
            [name],
        )
        discounted = col("similarity") / sqrt(1 + col("share") / common_share)
        scored_pairs = scored_pairs.withColumn("similarity", discounted).drop("share")
    scored_pairs = scored_pairs.filter(col("similarity") >= min_similarity)
    return scored_pairs.select(
        explode_both_directions(), "similarity", *_EVIDENCE_COLUMNS
    )


def expand_queries(
    queries: DataFrame, synonyms: DataFrame, per_term: int = 2
) -> DataFrame:
    """Append the top ``per_term`` synonyms of each query term to ``query_text``."""
    top_synonyms = top_k(
        synonyms, ["term"], [score_desc("similarity"), "synonym"], per_term
    )
    terms = queries.select("query_id", explode(term_set("query_text")).alias("term"))
    expansions = (
        lookup(terms, top_synonyms, ["term"], "inner")
        .groupBy("query_id")
        .agg(sort_array(collect_set("synonym")).alias("added"))
    )
    expanded = lookup(queries, expansions, ["query_id"]).withColumn(
        "query_text", concat_ws(" ", "query_text", "added")
    )
    return expanded.select(queries.columns)


def _count_query_fetches(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count the requests that led to a fetch, per document and set of query ``terms``."""
    query_terms = requests.select(
        *QUERY_KEY, term_set("query_text").alias("terms")
    ).distinct()
    distinct_fetches = fetches.select(*HIT_KEY).dropna().distinct()
    return (
        lookup(distinct_fetches, query_terms, QUERY_KEY, "inner")
        .groupBy(*DOCUMENT_KEY, "terms")
        .count()
    )


def _candidates_from_rewrites(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    rewrites = find_query_rewrites(requests, fetches).withColumns(
        {"terms": split("from_query", " "), "other_terms": split("to_query", " ")}
    )
    return find_term_substitutions(rewrites).select(*PAIR_COLUMNS, "n_rewrites")


def _candidates_from_shared_documents(query_fetches: DataFrame) -> DataFrame:
    """Pair the terms of same-document queries that differ in one term, self-joining on a hash of the other terms."""
    query_hash_expr = (
        "aggregate(terms, 0L, (hash, term) -> hash ^ xxhash64(term)) AS whole"
    )
    keyed_terms = query_fetches.selectExpr(
        *DOCUMENT_KEY, query_hash_expr, "terms"
    ).selectExpr("*", "explode(terms) AS term")
    keyed_terms = materialize(
        keyed_terms.selectExpr(*DOCUMENT_KEY, "whole ^ xxhash64(term) AS rest", "term")
    )
    keyed_synonyms = keyed_terms.withColumnRenamed("term", "synonym")
    substitutions = fan_out(
        keyed_terms,
        keyed_synonyms,
        [*DOCUMENT_KEY, "rest"],
        ["term"],
        rows_are_stored=True,
    ).filter("term < synonym")
    return substitutions.groupBy(*PAIR_COLUMNS).agg(
        count_distinct(*DOCUMENT_KEY).alias("n_shared_documents")
    )


def _candidates_from_fetched_titles(
    query_fetches: DataFrame, titles: DataFrame
) -> DataFrame:
    """Where a fetched title is missing exactly one query term, pair that term with each title term not in the query."""
    with_titles = lookup(query_fetches, titles, DOCUMENT_KEY, "inner").withColumn(
        "title_terms", term_set("title")
    )
    missing_terms = array_except("terms", "title_terms")
    return with_titles.filter(size(missing_terms) == 1).select(
        get(missing_terms, 0).alias("term"),
        explode(array_except("title_terms", "terms")).alias("synonym"),
        col("count").alias("n_title_fetches"),
    )
