"""Approximate distinct counts using mergeable HyperLogLog sketches, which are nearly exact for small sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
)

from lexlake.operators.indexing import EVERY_DOCUMENT, tokenize_fields
from lexlake.plans.joins import lookup
from lexlake.plans.scratch import materialize
from lexlake.schema import POSTING_LIST_KEY, QUERY_KEY, IndexSchema
from lexlake.search.index import SearchIndex
from lexlake.search.queries import DeduplicatedQueries, analyze_queries, explode_clauses


def approx_vocabulary_size(
    documents: DataFrame,
    schema: IndexSchema,
    total_name: str = "all",
    precision: int = 14,
) -> DataFrame:
    """Return ``approx_terms`` per index and field, plus a rollup of all fields labelled ``total_name``.

    Only sketches are shuffled, never terms. The standard error is ``1.04 / sqrt(2 ** precision)``.
    """
    term = nullif(col("term"), lit(EVERY_DOCUMENT))
    return (
        tokenize_fields(documents, schema, mark_documents=True)
        .groupBy("index_id", "field")
        .agg(hll_sketch_agg(term, precision).alias("sketch"))
        .withColumn("field", explode(array("field", lit(total_name))))
        .groupBy("index_id", "field")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_terms"))
    )


def approx_hit_counts(
    index: SearchIndex, queries: DataFrame, precision: int = 11
) -> DataFrame:
    """Return ``approx_hits`` for each query. The estimate is 0 if and only if the query has no hits.

    Each posting list is sketched once and the sketches are merged per query, so the cost scales with the
    sum of postings and queries rather than their product.
    """
    deduplicated = DeduplicatedQueries(analyze_queries(queries, index.schema))
    clauses = materialize(explode_clauses(deduplicated.distinct()))
    postings = index.covering(clauses).postings_of(clauses)
    sketches = postings.groupBy(*POSTING_LIST_KEY).agg(
        hll_sketch_agg("doc_id", precision).alias("sketch")
    )
    estimates = (
        lookup(clauses, sketches, POSTING_LIST_KEY, "inner")
        .groupBy(*QUERY_KEY)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_hits"))
    )
    hit_counts = deduplicated.share(estimates).drop("index_id")
    return (
        queries.select("query_id")
        .distinct()
        .join(hit_counts, "query_id", "left")
        .fillna({"approx_hits": 0})
    )
