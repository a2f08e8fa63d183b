"""Reports over all hits of a search: filters, facets, histograms, highlights and significant terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    months_between,
    sequence,
    size,
    split,
    trunc,
    when,
)

from lexlake.functions.bm25 import score_desc
from lexlake.functions.text import highlight_terms, term_set
from lexlake.operators.documents import count_documents_per_index
from lexlake.plans.joins import fan_out, lookup, union_all
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY, HIT_KEY, QUERY_KEY, TERM_KEY
from lexlake.search.index import SearchIndex
from lexlake.search.matching import match_any


def filter_hits(index: SearchIndex, queries: DataFrame, condition: Column) -> DataFrame:
    """Filter hits by a condition on stored fields and query columns, and return them with their stored fields."""
    hits = lookup(
        _get_hits_with_stored_fields(index, queries),
        queries.distinct(),
        QUERY_KEY,
        "inner",
    ).filter(condition)
    return hits.select(*HIT_KEY, *index.schema.stored)


def filtered_search(
    index: SearchIndex,
    queries: DataFrame,
    condition: Column,
    order: Column,
    k: int = 10,
) -> DataFrame:
    """Return the first ``k`` results of ``filter_hits`` per query, ranked by ``order``.

    Rows include the stored fields, ``rank`` and ``total_hits``, the number of hits that satisfy the condition.
    """
    filtered_hits = materialize(filter_hits(index, queries, condition))
    totals = filtered_hits.groupBy(*QUERY_KEY).agg(count("*").alias("total_hits"))
    return top_k(filtered_hits, QUERY_KEY, [order, "doc_id"], k).join(totals, QUERY_KEY)


def count_facets(index: SearchIndex, queries: DataFrame, field: str) -> DataFrame:
    """Compute ``n_hits`` at each ``depth`` of a stored path such as ``/a/b``. Hits with no path count under ``/``."""
    value_counts = (
        _get_hits_with_stored_fields(index, queries).groupBy(*QUERY_KEY, field).count()
    )
    parts = array_remove(split(coalesce(field, lit("")), "/"), "")
    depths = sequence(least(size("parts"), lit(1)), size("parts"))
    facet = concat(lit("/"), array_join(F.slice("parts", 1, col("depth")), "/"))
    return (
        value_counts.withColumn("parts", parts)
        .withColumn("depth", explode(depths))
        .groupBy(*QUERY_KEY, facet.alias("facet"), "depth")
        .agg(F.sum("count").alias("n_hits"))
    )


def build_hit_histogram(
    index: SearchIndex, queries: DataFrame, field: str
) -> DataFrame:
    """Compute ``n_hits`` and ``running_hits`` per month of a stored timestamp field, including empty months."""
    month = trunc(col(field).cast("date"), "month")
    dated_hits = _get_hits_with_stored_fields(index, queries).filter(
        col(field).isNotNull()
    )
    monthly_counts = dated_hits.groupBy(*QUERY_KEY, month.alias("month")).count()
    month_window = Window.partitionBy(*QUERY_KEY).orderBy("month")
    months_to_next = coalesce(
        months_between(lead("month").over(month_window), "month").cast("int"), lit(1)
    )
    return (
        monthly_counts.withColumns(
            {
                "running_hits": F.sum("count").over(month_window),
                "months": months_to_next,
            }
        )
        .withColumn("offset", explode(sequence(lit(0), col("months") - 1)))
        .select(
            *QUERY_KEY,
            add_months("month", "offset").alias("month_start"),
            when(col("offset") == 0, col("count")).otherwise(0).alias("n_hits"),
            "running_hits",
        )
    )


def highlight_hits(
    index: SearchIndex,
    queries: DataFrame,
    field: str,
    pre_tag: str = "<b>",
    post_tag: str = "</b>",
) -> DataFrame:
    """Wrap query terms in each hit's stored ``field`` with tags, returning ``marked_text`` and ``n_marks``."""
    query_terms = queries.select(
        *QUERY_KEY, term_set("query_text").alias("terms")
    ).distinct()
    hits = lookup(
        _get_hits_with_stored_fields(index, queries), query_terms, QUERY_KEY, "inner"
    )
    highlighted = hits.withColumn(
        "marked", highlight_terms(field, "terms", pre_tag, post_tag)
    )
    return highlighted.select(
        *HIT_KEY, col("marked.text").alias("marked_text"), "marked.n_marks"
    )


def find_significant_terms(
    index: SearchIndex, queries: DataFrame, k: int = 10, min_hit_docs: int = 2
) -> DataFrame:
    """Return the ``k`` most over-represented terms in each query's hits, excluding the query's own terms.

    ``score`` is ``(p - q) * p / q``, where ``p`` is the fraction of hits containing the term (foreground rate)
    and ``q`` is the fraction of documents in the index containing it (background rate).
    """
    index = index.covering(queries).reusable()
    hits = materialize(match_any(index, queries))
    doc_terms = index.document_terms(hits).select(*DOCUMENT_KEY, "term")
    hit_term_counts = (
        fan_out(doc_terms, hits, DOCUMENT_KEY, ["term"])
        .groupBy(*QUERY_KEY, "term")
        .agg(count("*").alias("hit_docs"))
        .filter(col("hit_docs") >= min_hit_docs)
    )
    query_terms = queries.select(
        *QUERY_KEY, term_set("query_text").alias("asked")
    ).distinct()
    query_stats = lookup(
        hits.groupBy(*QUERY_KEY)
        .agg(count("*").alias("n_hits"))
        .join(query_terms, QUERY_KEY),
        count_documents_per_index(index.documents),
        ["index_id"],
    )
    term_stats = lookup(
        lookup(hit_term_counts, index.vocabulary(), TERM_KEY), query_stats, QUERY_KEY
    )
    foreground_rate = col("hit_docs") / col("n_hits")
    background_rate = col("df") / col("n_docs")
    scored = term_stats.filter(
        (foreground_rate > background_rate) & ~array_contains("asked", col("term"))
    ).select(
        *QUERY_KEY,
        "term",
        "hit_docs",
        col("df").alias("index_docs"),
        ((foreground_rate - background_rate) * foreground_rate / background_rate).alias(
            "score"
        ),
    )
    return top_k(scored, QUERY_KEY, [score_desc("score"), "term"], k)


def compare_hits(queries: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of hits, counting ``hits_before``, ``hits_after``, ``gained`` and ``lost`` per query."""
    is_after = col("is_after")
    all_hits = union_all(
        [
            before.withColumn("is_after", lit(False)),
            after.withColumn("is_after", lit(True)),
        ]
    )
    in_before, in_after = col("old"), col("new")
    changes = (
        all_hits.groupBy("query_id", "doc_id")
        .agg(bool_or(~is_after).alias("old"), bool_or(is_after).alias("new"))
        .groupBy("query_id")
        .agg(
            count_if(in_before).alias("hits_before"),
            count_if(in_after).alias("hits_after"),
            count_if(~in_before).alias("gained"),
            count_if(~in_after).alias("lost"),
        )
    )
    return (
        queries.select("query_id")
        .distinct()
        .join(changes, "query_id", "left")
        .fillna(0)
    )


def _get_hits_with_stored_fields(index: SearchIndex, queries: DataFrame) -> DataFrame:
    index = index.covering(queries)
    documents = index.documents.select(*DOCUMENT_KEY, *index.schema.stored)
    return lookup(
        materialize(match_any(index, queries)), documents, DOCUMENT_KEY, "inner"
    )
