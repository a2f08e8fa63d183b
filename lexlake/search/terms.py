"""Vocabulary-based search: wildcards, autocomplete, fuzzy matching and spelling suggestions.

Queries are matched to terms with equi-joins on blocking keys that every true match shares, avoiding cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    rlike,
    sequence,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from lexlake.functions.text import term_set, tokens
from lexlake.functions.wildcards import pattern_anchor, wildcard_to_regex, term_ngrams
from lexlake.plans.joins import anti_join, fan_out, lookup, prefilter
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import materialize
from lexlake.plans.sizing import with_join_hint
from lexlake.schema import DOCUMENT_KEY, HIT_KEY, QUERY_KEY, TERM_KEY
from lexlake.search.index import SearchIndex

MAX_EDITS = 2
TWO_EDITS_FROM_LENGTH = 6

# Words within n edits share a variant with n deletions even if both are first truncated to the same length.
# Truncation limits the variants of very long words without losing matches; distances are computed on full words.
_JOIN_KEY_LENGTH = 20


def wildcard_search(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Find documents with a term that fully matches the query's wildcard pattern, such as ``ab*`` or ``a?c``.

    ``n_terms`` counts a hit's distinct matching terms and ``n_occurrences`` counts their occurrences.
    """
    pattern = lower("query_text")
    patterns = (
        queries.filter(col("query_text") != "")
        .select(
            *QUERY_KEY,
            pattern_anchor(pattern).alias("gram"),
            wildcard_to_regex(pattern).alias("regex"),
        )
        .distinct()
    )
    patterns = materialize(patterns)
    index = index.covering(patterns)
    lengths = patterns.agg(collect_set(length("gram"))).first()[0]
    ngrams = index.vocabulary().select(
        *TERM_KEY, explode(term_ngrams(col("term"), lengths)).alias("gram")
    )
    ngrams = prefilter(ngrams, patterns, ["index_id", "gram"])
    matches = fan_out(ngrams, patterns, ["index_id", "gram"], ["term"]).filter(
        rlike("term", "regex")
    )
    return (
        _join_term_postings(index, matches.select(*QUERY_KEY, "term"))
        .groupBy(*HIT_KEY)
        .agg(
            count_distinct("term").alias("n_terms"), F.sum("tf").alias("n_occurrences")
        )
    )


def complete_terms(index: SearchIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms by document frequency (``n_docs``) that start with each query's last token."""
    last_token = try_element_at(tokens("query_text"), lit(-1))
    prefixes = materialize(
        queries.select(*QUERY_KEY, last_token.alias("start")).dropna().distinct()
    )
    prefix_lengths = prefixes.groupBy("index_id").agg(
        collect_set(length("start")).alias("lengths")
    )
    term_prefixes = (
        lookup(
            index.covering(prefixes).vocabulary(), prefix_lengths, ["index_id"], "inner"
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("term"))
        .select(
            *TERM_KEY, col("df").alias("n_docs"), left("term", "length").alias("start")
        )
    )
    candidates = term_prefixes.join(
        with_join_hint(prefixes.select("index_id", "start").distinct()),
        ["index_id", "start"],
        "left_semi",
    )
    completions = top_k(candidates, ["index_id", "start"], [desc("n_docs"), "term"], k)
    return lookup(prefixes, completions, ["index_id", "start"], "inner").select(
        *QUERY_KEY, "rank", "term", "n_docs"
    )


def fuzzy_search(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Find documents with a term within one edit of a query token, or two edits for long tokens.

    ``matched_tokens`` counts the query tokens that a hit matches, and ``total_distance`` sums their
    minimum edit distances.
    """
    max_edits = when(length("word") >= TWO_EDITS_FROM_LENGTH, 2).otherwise(1)
    query_words = materialize(
        queries.select(
            *QUERY_KEY, explode(term_set("query_text")).alias("word")
        ).distinct()
    )
    index = index.covering(query_words)
    matches = join_by_edit_distance(
        query_words, materialize(index.vocabulary()), max_edits
    )
    return (
        _join_term_postings(
            index, matches.select(*QUERY_KEY, "word", "term", "distance")
        )
        .groupBy(*HIT_KEY, "word")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*HIT_KEY)
        .agg(
            count("*").alias("matched_tokens"),
            F.sum("distance").alias("total_distance"),
        )
    )


def suggest_spellings(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Suggest the closest indexed term for each out-of-vocabulary query ``word``.

    Ties are broken by highest document frequency. ``suggestion`` and ``distance`` are null if no term is within
    two edits.
    """
    query_terms = (
        queries.filter(col("index_id").isNotNull())
        .select(*QUERY_KEY, "query_text")
        .distinct()
        .select("index_id", explode(term_set("query_text")).alias("term"))
        .groupBy(*TERM_KEY)
        .agg(count("*").alias("n_requests"))
    )
    vocabulary = materialize(index.covering(queries).vocabulary())
    unknown_words = materialize(
        anti_join(query_terms, vocabulary, TERM_KEY).withColumnRenamed("term", "word")
    )
    candidates = join_by_edit_distance(
        unknown_words.select("index_id", "word"), vocabulary, lit(MAX_EDITS)
    )
    best_matches = top_k(
        candidates, ["word", "index_id"], ["distance", desc("df"), "term"], 1
    )
    suggestions = best_matches.select(
        "index_id", "word", col("term").alias("suggestion"), "distance"
    )
    return unknown_words.join(suggestions, ["index_id", "word"], "left")


def join_by_edit_distance(
    words: DataFrame, vocabulary: DataFrame, max_edits: Column
) -> DataFrame:
    """Join each ``word`` to the terms of its index within ``max_edits`` edits, adding their ``distance``.

    ``max_edits`` may depend on ``word`` and must not exceed ``MAX_EDITS``. A word and a term are compared only if
    deleting up to that many code points from each can make them equal (symmetric delete). Each pair is compared
    once, regardless of how many indexes contain it.
    """
    word_variants = materialize(
        _explode_deletion_variants(words.select("word").distinct(), "word", max_edits)
    )
    term_variants = _explode_deletion_variants(
        vocabulary.select("term").distinct(), "term", lit(MAX_EDITS)
    )
    pairs = (
        fan_out(
            prefilter(term_variants, word_variants, ["variant"]),
            word_variants,
            ["variant"],
            ["term"],
        )
        .select("word", "term")
        .distinct()
        .withColumn("distance", levenshtein("word", "term", MAX_EDITS))
        .filter(col("distance").between(0, max_edits))
    )
    return fan_out(pairs, words, ["word"], ["term"]).join(vocabulary, TERM_KEY)


def _explode_deletion_variants(
    words: DataFrame, column: str, max_edits: Column
) -> DataFrame:
    """Return one row per way to delete up to ``max_edits`` code points, with the result's hash as ``variant``."""
    variants = words.withColumns(
        {"rest": substring(column, 1, _JOIN_KEY_LENGTH), "cut": lit(1)}
    )
    for n_deletions in range(1, MAX_EDITS + 1):
        past_end_pos = length("rest") + 1
        start_pos = when(max_edits >= n_deletions, col("cut")).otherwise(past_end_pos)
        variants = variants.withColumn(
            "cut", explode(sequence(start_pos, past_end_pos))
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "cut", 1))
    return variants.select(column, xxhash64("rest").alias("variant"))


def _join_term_postings(index: SearchIndex, expansions: DataFrame) -> DataFrame:
    expansions = materialize(expansions)
    postings = index.postings_of(expansions).select(*TERM_KEY, "doc_id", "tf")
    return fan_out(postings, expansions, TERM_KEY, DOCUMENT_KEY)
