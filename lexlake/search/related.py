"""More-like-this search, which finds related documents using a seed document's top TF-IDF terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    log,
    sort_array,
    struct,
)

from lexlake.functions.bm25 import score_desc
from lexlake.operators.documents import count_documents_per_index
from lexlake.plans.joins import lookup
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import frees_scratch, materialize
from lexlake.schema import DOCUMENT_KEY, QUERY_KEY, TERM_KEY
from lexlake.search.index import SearchIndex
from lexlake.search.queries import DeduplicatedQueries
from lexlake.search.scoring import Weighting, best_documents, rank_hits
from lexlake.search.tiles import WeightFactors

_ANY_FIELD = "*"


@frees_scratch
def more_like_this(
    index: SearchIndex, seeds: DataFrame, n_terms: int = 5, k: int = 10
) -> DataFrame:
    """Return the ``k`` documents most similar to each seed: ``index_id, doc_id, rank, related_doc_id, score``.

    Each seed is represented by its top ``n_terms`` terms, weighted by ``tf * ln(N / df)``. A document's score is
    the total weight of the seed terms it contains. Seeds with the same terms and weights, such as duplicate
    documents, share one search.
    """
    index = index.covering(seeds).reusable()
    queries = DeduplicatedQueries(
        materialize(_build_seed_queries(index, seeds, n_terms))
    )
    clauses = queries.distinct().select(
        *QUERY_KEY, lit(_ANY_FIELD).alias("field"), inline("description")
    )
    postings = materialize(
        index.postings_of(clauses).select(*TERM_KEY, "doc_id").distinct()
    )
    postings = postings.withColumns({"field": lit(_ANY_FIELD), "held": lit(1.0)})
    bounded_clauses = clauses.selectExpr(
        "*", "boost AS ceiling", f"if(df > {k}, boost, NULL) AS floor"
    )
    weighting = Weighting("boost * held", factors=WeightFactors("boost"))
    hits_with_seed = queries.share(
        best_documents(postings, bounded_clauses, weighting, k + 1)
    )
    related = rank_hits(hits_with_seed.filter(col("doc_id") != col("query_id")), k)
    return related.select(
        "index_id",
        col("query_id").alias("doc_id"),
        "rank",
        col("doc_id").alias("related_doc_id"),
        "score",
    )


def _build_seed_queries(
    index: SearchIndex, seeds: DataFrame, n_terms: int
) -> DataFrame:
    """Build a query per seed, skipping uninformative terms that occur only in the seed or in every document."""
    df, n_docs = col("df"), col("n_docs")
    stats = lookup(
        index.vocabulary().filter(df > 1),
        count_documents_per_index(index.documents),
        ["index_id"],
        "inner",
    )
    seed_terms = lookup(
        index.document_terms(seeds), stats.filter(df < n_docs), TERM_KEY, "inner"
    )
    weighted_terms = seed_terms.withColumn("boost", col("tf") * log(n_docs / df))
    top_terms = top_k(
        weighted_terms, DOCUMENT_KEY, [score_desc("boost"), "term"], n_terms
    )
    seed_queries = top_terms.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("term", "boost", "df"))).alias("description")
    )
    return seed_queries.withColumnRenamed("doc_id", "query_id")
