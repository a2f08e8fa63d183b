"""Unranked search: match-any, boolean, phrase and nested expression queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from lexlake.functions import query_syntax
from lexlake.functions.phrases import phrase_start_positions
from lexlake.functions.query_syntax import clause_fields, strip_field_prefix
from lexlake.functions.text import term_set, tokens
from lexlake.plans.joins import fan_out, lookup, union_all
from lexlake.plans.scratch import materialize
from lexlake.schema import (
    DOCUMENT_KEY,
    HIT_KEY,
    POSTING_LIST_KEY,
    QUERY_KEY,
    IndexSchema,
)
from lexlake.search.index import SearchIndex
from lexlake.search.queries import analyze_queries, explode_clauses


def match_any(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return ``index_id, query_id, doc_id`` for each document with a query term in a searched field."""
    clauses = materialize(
        explode_clauses(analyze_queries(queries, index.schema).distinct())
    )
    return _get_matching_postings(index, clauses).select(*HIT_KEY).distinct()


def boolean_search(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Run boolean queries made of space-separated clauses, such as ``+required -title:excluded optional``.

    A clause matches if any of its tokens occurs in its field. A hit must match every required clause and no
    excluded clause, and at least one optional clause if none is required. ``optional_met`` is the number of
    optional clauses matched.
    """
    fields = index.schema.searchable

    def parse_clause(raw_clause: Column) -> Column:
        clause_body = regexp_replace(raw_clause, r"\A[+-]", "")
        return struct(
            regexp_extract(raw_clause, r"\A[+-]", 0).alias("sign"),
            clause_fields(clause_body, fields).alias("fields"),
            term_set(strip_field_prefix(clause_body, fields)).alias("terms"),
        )

    clause_structs = transform(split("query_text", " "), parse_clause)
    parsed = (
        queries.select(*QUERY_KEY, "query_text")
        .distinct()
        .withColumn(
            "clauses",
            F.filter(clause_structs, lambda clause: size(clause["terms"]) > 0),
        )
        .withColumn(
            "n_required",
            size(F.filter("clauses", lambda clause: clause["sign"] == "+")),
        )
        .select(
            *QUERY_KEY, "n_required", posexplode("clauses").alias("place", "clause")
        )
    )
    clauses = materialize(
        explode_clauses(parsed.select(*QUERY_KEY, "n_required", "place", "clause.*"))
    )
    sign = col("sign")
    return (
        _get_matching_postings(index, clauses)
        .select(*HIT_KEY, "n_required", "place", "sign")
        .distinct()
        .groupBy(*HIT_KEY, "n_required")
        .agg(
            count_if(sign == "+").alias("required_met"),
            count_if(sign == "-").alias("excluded_met"),
            count_if(sign == "").alias("optional_met"),
        )
        .filter((col("required_met") == col("n_required")) & (col("excluded_met") == 0))
        .select(*HIT_KEY, "optional_met")
    )


def phrase_search(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Find fields that contain a query's tokens in order, with at most ``slop`` other tokens in between.

    ``slop`` is an optional query column that defaults to 0. Returns one row per query, document and ``field``,
    with ``n_starts`` and ``first_position``.
    """
    slop = greatest("slop", lit(0)) if "slop" in queries.columns else lit(0)
    phrases = queries.select(
        *QUERY_KEY,
        slop.alias("slop"),
        lit(index.schema.searchable).alias("fields"),
        tokens("query_text").alias("phrase"),
    )
    return _match_phrases(index.covering(queries), phrases.distinct()).select(
        *HIT_KEY,
        "field",
        size("starts").cast("long").alias("n_starts"),
        array_min("starts").alias("first_position"),
    )


def expression_search(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Find documents that match boolean expressions such as ``(a OR title:"b c") AND NOT d``.

    NOT is evaluated against all documents in the index. Malformed expressions match nothing; see
    ``find_malformed_expressions``.
    """
    fields = index.schema.searchable
    expressions = materialize(
        _parse_expressions(queries, index.schema).filter(col("reason").isNull())
    )
    index = index.covering(expressions)
    atom = col("atom")
    atoms = (
        expressions.select(
            *QUERY_KEY, "symbols", posexplode("parts").alias("place", "atom")
        )
        .filter(get("symbols", col("place")) == query_syntax.ATOM)
        .select(
            *QUERY_KEY,
            "place",
            lit(0).alias("slop"),
            clause_fields(atom, fields).alias("fields"),
            tokens(strip_field_prefix(atom, fields)).alias("phrase"),
        )
    )
    # Only expressions that evaluate to true when no atom matches need to scan every document.
    full_scans = expressions.filter(
        query_syntax.evaluate_expression(col("symbols"), array().cast("array<int>"))
    )
    candidates = union_all(
        [
            _match_phrases(index, atoms, ["place"]).select(*HIT_KEY, "place"),
            fan_out(
                index.documents.select(*DOCUMENT_KEY),
                full_scans.select(*QUERY_KEY),
                ["index_id"],
                DOCUMENT_KEY,
            ),
        ]
    )
    matched_atoms = candidates.groupBy(*HIT_KEY).agg(
        collect_set("place").alias("holding")
    )
    with_symbols = lookup(
        matched_atoms, expressions.select(*QUERY_KEY, "symbols"), QUERY_KEY, "inner"
    )
    return with_symbols.filter(
        query_syntax.evaluate_expression(col("symbols"), col("holding"))
    ).select(*HIT_KEY)


def find_malformed_expressions(queries: DataFrame, schema: IndexSchema) -> DataFrame:
    """Return the queries that ``expression_search`` cannot parse, each with a ``reason``."""
    expressions = _parse_expressions(queries, schema)
    return expressions.filter(col("reason").isNotNull()).select(
        *QUERY_KEY, "query_text", "reason"
    )


def _parse_expressions(queries: DataFrame, schema: IndexSchema) -> DataFrame:
    return (
        queries.select(*QUERY_KEY, "query_text")
        .distinct()
        .withColumn(
            "parts", query_syntax.tokenize_expression("query_text", schema.searchable)
        )
        .withColumn("symbols", query_syntax.outline("parts", schema.searchable))
        .withColumn("reason", query_syntax.syntax_error(col("symbols")))
    )


def _get_matching_postings(index: SearchIndex, clauses: DataFrame) -> DataFrame:
    postings = (
        index.covering(clauses).postings_of(clauses).select(*POSTING_LIST_KEY, "doc_id")
    )
    return fan_out(postings, clauses, POSTING_LIST_KEY, DOCUMENT_KEY)


def _match_phrases(
    index: SearchIndex, phrases: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the start positions (``starts``) of each phrase in each matching field.

    Each aggregation group contains the positions of at most one document.
    """
    phrase_terms = materialize(
        phrases.withColumn("length", size("phrase"))
        .select("*", posexplode("phrase").alias("slot", "term"))
        .withColumn("field", explode("fields"))
        .drop("phrase", "fields")
    )
    term_positions = fan_out(
        index.positions_of(phrase_terms), phrase_terms, POSTING_LIST_KEY, DOCUMENT_KEY
    )
    candidates = (
        term_positions.groupBy(*HIT_KEY, *extra_keys, "field", "slop", "length")
        .agg(
            sort_array(collect_list(struct("slot", "positions")))["positions"].alias(
                "lists"
            )
        )
        .filter(size("lists") == col("length"))
    )
    with_starts = candidates.withColumn(
        "starts", phrase_start_positions(col("lists"), col("slop"))
    )
    return with_starts.filter(size("starts") > 0)
