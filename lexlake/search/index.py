"""Index abstractions for search operators, backed by prebuilt tables or computed directly from documents."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from lexlake.operators import indexing
from lexlake.operators.dictionary import aggregate_blocks
from lexlake.operators.documents import stored_fields
from lexlake.operators.indexing import EVERY_DOCUMENT
from lexlake.plans.joins import semi_join, prefilter, with_counts
from lexlake.plans.scratch import materialize, run_concurrently
from lexlake.plans.sizing import (
    collect_distinct_if_small,
    repartition_by_range,
    isin_expr,
    estimate_num_partitions,
)
from lexlake.schema import (
    DOCUMENT_KEY,
    POSTING_LIST_KEY,
    TERM_KEY,
    TITLE_AND_BODY,
    IndexSchema,
)

ALL_INDEXES = "*"


class SearchIndex(ABC):
    """A collection of isolated indexes that share a schema.

    ``documents`` has the key and stored fields of each document, ``postings`` one row per document, field and
    term, and ``statistics`` the document and token counts per index and field. The ``terms`` argument of each
    method is a DataFrame with ``index_id`` and ``term``. It is applied as a ``prefilter``, so results may also
    include the complete posting lists of a few other terms. A persisted index may also have a ``dictionary`` of
    its posting list blocks.
    """

    schema: IndexSchema
    documents: DataFrame
    postings: DataFrame
    statistics: DataFrame
    dictionary: DataFrame | None = None

    def covering(self, queries: DataFrame) -> SearchIndex:
        """Prune scans to the indexes referenced by ``queries``, where doing so reduces I/O."""
        index_ids = collect_distinct_if_small(queries, "index_id")
        return self.among(queries) if index_ids is None else self.only(index_ids)

    def among(self, indexes: DataFrame) -> SearchIndex:
        """Return a superset of the given indexes. Used when there are too many IDs to pass to ``only``."""
        return self

    def term_stats(self) -> DataFrame:
        """Return the document frequency (``df``) and collection frequency (``cf``) of each posting list."""
        return (
            indexing.term_stats(self.postings)
            if self.dictionary is None
            else aggregate_blocks(self.dictionary)
        )

    def summary(self, term_totals: DataFrame | None = None) -> DataFrame:
        """Return ``n_docs``, ``<field>_tokens``, ``n_tokens``, ``n_terms`` and ``n_postings`` per non-empty index.

        Pass ``term_totals`` to reuse precomputed ``n_terms`` and ``n_postings`` per ``index_id``.
        """
        field_token_counts = (
            F.sum(when(col("field") == name, col("total_tokens"))).alias(
                f"{name}_tokens"
            )
            for name in self.schema.searchable
        )
        index_sizes = self.statistics.groupBy("index_id").agg(
            F.max("n_docs").alias("n_docs"),
            *field_token_counts,
            F.sum("total_tokens").alias("n_tokens"),
        )
        if term_totals is None:
            terms_by_index = self.term_stats().groupBy("index_id")
            term_totals = terms_by_index.agg(
                count("*").alias("n_terms"), F.sum("df").alias("n_postings")
            )
        return with_counts(index_sizes, "index_id", term_totals)

    @abstractmethod
    def only(self, index_ids: list[str]) -> SearchIndex:
        """Return only the indexes with the given IDs."""

    @abstractmethod
    def merged(self) -> SearchIndex:
        """Merge all documents into one index, ``ALL_INDEXES``, whose ``doc_id`` is ``struct<index_id, doc_id>``."""

    @abstractmethod
    def reusable(self) -> SearchIndex:
        """Return the same indexes in a form that is cheap to read repeatedly."""

    @abstractmethod
    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the given terms."""

    @abstractmethod
    def positions_of(self, terms: DataFrame) -> DataFrame:
        """Return the sorted ``positions`` of the given terms, with one row per document, field and term."""

    @abstractmethod
    def scoring_tables(self, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the materialized postings for the given terms and the field statistics of their indexes."""

    @abstractmethod
    def document_terms(self, documents: DataFrame | None = None) -> DataFrame:
        """Return ``tf`` per document and term, summed across fields and optionally limited to ``documents``."""

    @abstractmethod
    def vocabulary(self) -> DataFrame:
        """Return one row per index and term, with ``df``, the number of documents containing it in any field."""


class TableIndex(SearchIndex):
    """Indexes backed by prebuilt documents, postings and statistics tables."""

    def only(self, index_ids: list[str]) -> TableIndex:
        index_filter = isin_expr("index_id", index_ids)
        tables = self.documents, self.postings, self.statistics
        return IndexTables(
            self.schema, *(table.filter(index_filter) for table in tables)
        )

    def merged(self) -> TableIndex:
        statistics = self.statistics.groupBy(
            lit(ALL_INDEXES).alias("index_id"), "field"
        ).agg(
            F.sum("n_docs").alias("n_docs"), F.sum("total_tokens").alias("total_tokens")
        )
        return IndexTables(
            self.schema,
            _as_single_index(self.documents),
            _as_single_index(self.postings),
            statistics,
        )

    def reusable(self) -> TableIndex:
        return self

    def postings_of(self, terms: DataFrame) -> DataFrame:
        return self._scan(terms).drop("positions")

    def positions_of(self, terms: DataFrame) -> DataFrame:
        if "positions" not in self.postings.columns:
            raise ValueError(
                "this search needs an index whose schema has positions=True"
            )
        return self._scan(terms).select(*POSTING_LIST_KEY, "doc_id", "positions")

    def scoring_tables(self, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        postings, statistics = run_concurrently(
            terms.sparkSession,
            lambda: materialize(self.postings_of(terms)),
            lambda: self.statistics,
        )
        return postings, statistics

    def document_terms(self, documents: DataFrame | None = None) -> DataFrame:
        postings = self.postings
        if documents is not None:
            postings = self.select_postings(
                lambda df: semi_join(df, documents, DOCUMENT_KEY)
            )
        return postings.groupBy(*DOCUMENT_KEY, "term").agg(F.sum("tf").alias("tf"))

    def vocabulary(self) -> DataFrame:
        return self.document_terms().groupBy(*TERM_KEY).agg(count("*").alias("df"))

    def dictionary_of(self, terms: DataFrame) -> DataFrame:
        """Return the ``dictionary`` entries for the given terms, with one row per block."""
        return _build_term_filter(terms)(self.dictionary)

    def select_postings(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``filter_fn`` to the postings. The result includes ``block`` if they are stored in blocks."""
        return filter_fn(self.postings)

    def _scan(self, terms: DataFrame) -> DataFrame:
        return self.select_postings(_build_term_filter(terms)).drop("block")


@dataclass(frozen=True)
class IndexTables(TableIndex):
    """Searchable indexes backed by three caller-supplied DataFrames."""

    schema: IndexSchema
    documents: DataFrame
    postings: DataFrame
    statistics: DataFrame


@dataclass(frozen=True)
class CorpusIndex(SearchIndex):
    """Indexes computed on demand from a table with one row per document. Only queried terms are counted."""

    corpus: DataFrame
    schema: IndexSchema = TITLE_AND_BODY

    @property
    def documents(self) -> DataFrame:
        return stored_fields(self.corpus, self.schema)

    @property
    def postings(self) -> DataFrame:
        return indexing.build_postings(self.corpus, self.schema)

    @property
    def statistics(self) -> DataFrame:
        return indexing.compute_field_stats(self.corpus, self.schema)

    def only(self, index_ids: list[str]) -> CorpusIndex:
        return CorpusIndex(
            self.corpus.filter(isin_expr("index_id", index_ids)), self.schema
        )

    def merged(self) -> CorpusIndex:
        return CorpusIndex(_as_single_index(self.corpus), self.schema)

    def reusable(self) -> CorpusIndex:
        fields = [field.name for field in self.schema.fields]
        return CorpusIndex(
            materialize(self.corpus.select(*DOCUMENT_KEY, *fields)), self.schema
        )

    def postings_of(self, terms: DataFrame) -> DataFrame:
        return indexing.build_postings_for_terms(self.corpus, self.schema, terms)

    def positions_of(self, terms: DataFrame) -> DataFrame:
        return (
            prefilter(
                indexing.tokenize_fields(self.corpus, self.schema), terms, TERM_KEY
            )
            .groupBy(*POSTING_LIST_KEY, "doc_id")
            .agg(sort_array(collect_list("position")).alias("positions"))
        )

    def scoring_tables(self, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        postings = materialize(
            indexing.build_postings_for_terms(
                self.corpus, self.schema, terms, mark_documents=True
            )
        )
        is_sentinel = col("term") == EVERY_DOCUMENT
        return postings.filter(~is_sentinel), indexing.sum_field_lengths(
            postings.filter(is_sentinel)
        )

    def document_terms(self, documents: DataFrame | None = None) -> DataFrame:
        corpus = (
            self.corpus
            if documents is None
            else semi_join(self.corpus, documents, DOCUMENT_KEY)
        )
        return indexing.document_terms(corpus, self.schema)

    def vocabulary(self) -> DataFrame:
        corpus = (
            repartition_by_range(self.corpus, *DOCUMENT_KEY)
            if estimate_num_partitions(self.corpus)
            else self.corpus
        )
        doc_terms = indexing.extract_distinct_terms(corpus, self.schema)
        return doc_terms.groupBy(*TERM_KEY).agg(count("*").alias("df"))


def _build_term_filter(terms: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a ``prefilter`` for the given terms. Small term sets are pushed down to the term-sorted files."""
    if (term_values := collect_distinct_if_small(terms, "term")) is not None:
        return lambda df: df.filter(isin_expr("term", term_values))
    return lambda df: prefilter(df, terms, TERM_KEY)


def _as_single_index(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"doc_id": struct(*DOCUMENT_KEY), "index_id": lit(ALL_INDEXES)}
    )
