"""Alias mining from search logs, including query terms that appear in no document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, levenshtein

from lexlake.functions.text import term_set
from lexlake.learning.term_pairs import (
    PAIR_COLUMNS,
    explode_both_directions,
    find_term_substitutions,
    canonical_pair,
)
from lexlake.operators.indexing import extract_distinct_terms
from lexlake.plans.joins import (
    anti_join,
    fan_out,
    flag_matches,
    semi_join,
    lookup,
    prefilter,
)
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY, HIT_KEY, IndexSchema


def learn_aliases(
    documents: DataFrame,
    schema: IndexSchema,
    searches: DataFrame,
    min_similarity: float = 0.5,
    typo_edits: int = 2,
) -> DataFrame:
    """Return ``term, synonym, similarity, n_rewrites, n_missed, n_stand_ins`` for each alias pair, in both directions.

    Each search has a ``query_text``, the ``previous_text`` it was rewritten from, and the ``doc_id`` the user opened.
    Single-term substitutions yield candidate pairs (``n_rewrites``), unless their edit distance is at most
    ``typo_edits``. Each pair is validated on documents that were opened for one of its terms but do not contain that
    term (``n_missed``). A true alias appears in nearly all of them (``n_stand_ins``), while a merely related term
    appears in only some. ``similarity`` is that fraction minus the base rate in each index, smoothed by adding one
    failed trial.

    Repeated searches are deduplicated, and a document opened by many users for the same term counts once.
    ``documents`` is scanned several times but tokenized only once.
    """
    term_cols = term_set("query_text").alias("terms"), term_set("previous_text").alias(
        "other_terms"
    )
    distinct_searches = materialize(searches.select(*HIT_KEY, *term_cols).distinct())
    substitutions = find_term_substitutions(distinct_searches).filter(
        levenshtein(*PAIR_COLUMNS, typo_edits) < 0
    )
    pairs = materialize(
        substitutions.select(explode_both_directions())
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("n_rewrites"))
    )
    doc_terms = materialize(
        prefilter(extract_distinct_terms(documents, schema), pairs, ["term"])
    )

    query_terms = semi_join(distinct_searches, documents, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, explode("terms").alias("term")
    )
    unmatched_terms = anti_join(
        prefilter(query_terms, pairs, ["term"]).distinct(),
        doc_terms,
        [*DOCUMENT_KEY, "term"],
    )
    trials = _with_substitution_stats(
        fan_out(unmatched_terms, pairs, ["term"], DOCUMENT_KEY), doc_terms, documents
    )
    pair_stats = trials.groupBy(*canonical_pair(), "n_rewrites").agg(
        expr("count(*) AS n_missed"),
        expr("count_if(stands_in) AS n_stand_ins"),
        expr(
            "round((count_if(stands_in) - sum(chance)) / (count(*) + 1), 9) AS similarity"
        ),
    )
    aliases = pair_stats.filter(col("similarity") >= min_similarity)
    return aliases.select(
        explode_both_directions(), "similarity", "n_rewrites", "n_missed", "n_stand_ins"
    )


def _with_substitution_stats(
    trials: DataFrame, doc_terms: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add ``stands_in`` (whether the document contains the synonym) and ``chance`` (its base rate in the index)."""
    doc_terms = doc_terms.withColumnRenamed("term", "synonym")
    index_sizes = documents.groupBy("index_id").agg(count("*").alias("n_docs"))
    doc_frequencies = lookup(
        doc_terms.groupBy("index_id", "synonym").count(),
        index_sizes,
        ["index_id"],
        "inner",
    )
    base_rates = doc_frequencies.selectExpr(
        "index_id", "synonym", "count / n_docs AS chance"
    )
    flagged = flag_matches(trials, doc_terms, [*DOCUMENT_KEY, "synonym"], "stands_in")
    return lookup(flagged, base_rates, ["synonym", "index_id"]).fillna({"chance": 0.0})
