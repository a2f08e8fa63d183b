"""Term extraction and deduplication for plain-text queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, coalesce, col, explode, lit

from lexlake.functions.text import term_set
from lexlake.plans.joins import lookup
from lexlake.schema import QUERY_KEY, IndexSchema


def analyze_queries(
    queries: DataFrame, schema: IndexSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each query's sorted distinct ``terms`` and the ``fields`` it searches, ignoring unknown fields."""
    fields = lit(schema.searchable)
    if "default_fields" in queries.columns:
        fields = coalesce(array_intersect(fields, "default_fields"), fields)
    valid_queries = queries.filter(col("index_id").isNotNull())
    return valid_queries.select(
        *QUERY_KEY, *keep, term_set("query_text").alias("terms"), fields.alias("fields")
    )


def explode_clauses(analyzed_queries: DataFrame) -> DataFrame:
    """Explode each query into one row per ``field`` and ``term``, identifying the posting lists it reads."""
    query_terms = analyzed_queries.withColumn("term", explode("terms"))
    return query_terms.withColumn("field", explode("fields")).drop("terms", "fields")


class DeduplicatedQueries:
    """Deduplicates queries that differ only by ID, so that each distinct query runs only once."""

    def __init__(self, queries: DataFrame):
        self._queries = queries
        self._signature = [name for name in queries.columns if name != "query_id"]

    def distinct(self) -> DataFrame:
        """Return one canonical query per group of duplicates, keeping the lowest ``query_id``."""
        return self._queries.groupBy(*self._signature).agg(
            F.min("query_id").alias("query_id")
        )

    def share(self, results: DataFrame) -> DataFrame:
        """Join the results of the ``distinct()`` queries back to every original query."""
        canonical_queries = self.distinct().withColumnRenamed("query_id", "_leader")
        id_mapping = lookup(
            self._queries, canonical_queries, self._signature, "inner"
        ).select(*QUERY_KEY, "_leader")
        canonical_results = results.withColumnRenamed("query_id", "_leader")
        return lookup(
            id_mapping.distinct(), canonical_results, ["_leader", "index_id"], "inner"
        ).select(results.columns)
