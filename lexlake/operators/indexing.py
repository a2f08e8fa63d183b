"""From documents to tokens, postings and the statistics that scoring needs.

``tf`` counts a term in one field of one document, and ``dl`` is that field's number of tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from lexlake.functions.arrays import value_counts, value_positions
from lexlake.functions.text import tokens, words
from lexlake.operators.inversion import invert
from lexlake.plans.joins import prefilter
from lexlake.schema import DOCUMENT_KEY, POSTING_LIST_KEY, TERM_KEY, IndexSchema

POSTINGS_SCHEMA = (
    "index_id string, field string, term string, doc_id bigint, tf bigint, dl bigint"
)
VERSIONS_SCHEMA = "index_id string, doc_id bigint, seq bigint, live boolean, lengths array<struct<field: string, dl: bigint>>"

# No text yields the empty term. Added to every field, its postings list all documents with their lengths.
EVERY_DOCUMENT = ""


def explode_searchable_fields(
    documents: DataFrame, schema: IndexSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per document and searchable field, with its ``text``."""
    fields = ", ".join(f"'{name}', `{name}`" for name in schema.searchable)
    return documents.selectExpr(
        *DOCUMENT_KEY,
        *keep,
        f"stack({len(schema.searchable)}, {fields}) AS (field, text)",
    )


def tokenize_fields(
    documents: DataFrame,
    schema: IndexSchema,
    keep: Sequence[str] = (),
    mark_documents: bool = False,
) -> DataFrame:
    """One row per token: ``field``, ``position`` (from 0), ``term`` and ``dl``.

    With ``mark_documents`` every field ends in the term ``EVERY_DOCUMENT``, which ``dl`` does not count.
    """
    keys = [*DOCUMENT_KEY, *keep, "field"]
    split = explode_searchable_fields(documents, schema, keep).select(
        *keys, words("text").alias("words")
    )
    # Exploding a bare column would add a filter on its size, for which the text is split again.
    marks = [lit(EVERY_DOCUMENT)] if mark_documents else []
    exploded = split.withColumn("dl", size("words").cast("long")).select(
        *keys,
        "dl",
        posexplode(concat("words", array(*marks))).alias("position", "word"),
    )
    # Known not to be null, the term is not lower-cased a second time for a later join's null check.
    return exploded.selectExpr(
        *keys, "position", "lower(coalesce(word, '')) AS term", "dl"
    )


def build_postings_for_terms(
    documents: DataFrame,
    schema: IndexSchema,
    terms: DataFrame,
    keep: Sequence[str] = (),
    mark_documents: bool = False,
) -> DataFrame:
    """The postings of the ``(index_id, term)`` rows of a table, and of ``EVERY_DOCUMENT`` if asked for.

    The table is a ``prefilter`` on the tokens, so that no other term is counted or shuffled.
    """
    if mark_documents:
        terms = terms.select(
            "index_id", explode(array("term", lit(EVERY_DOCUMENT))).alias("term")
        )
    occurrences = prefilter(
        tokenize_fields(documents, schema, keep, mark_documents), terms, TERM_KEY
    )
    return occurrences.groupBy(*POSTING_LIST_KEY, "doc_id", "dl", *keep).agg(
        count("*").alias("tf")
    )


def build_postings(
    documents: DataFrame, schema: IndexSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """The inverted index, with sorted ``positions`` if the schema asks for them.

    Terms are counted inside each row, so this takes no shuffle and no hash table.
    """
    fields = explode_searchable_fields(documents, schema, keep).select(
        *DOCUMENT_KEY, *keep, "field", tokens("text").alias("tokens")
    )
    positions = ["positions"] if schema.positions else []
    return _count_terms(fields, schema, F.inline).select(
        *POSTING_LIST_KEY, "doc_id", "tf", "dl", *positions, *keep
    )


def build_versions_schema(schema: IndexSchema) -> str:
    return ", ".join(
        [
            VERSIONS_SCHEMA,
            *(f"{each.name} {each.data_type}" for each in schema.fields if each.stored),
        ]
    )


def build_versions_and_postings(
    versions: DataFrame, schema: IndexSchema, in_bulk: bool = False
) -> DataFrame:
    """The tables of a segment from one pass over the texts, told apart by ``table``.

    A version's row has ``live``, the stored fields and the ``lengths`` of the searchable ones. A removal has no text.
    A row that is no version but has something in ``rejected`` goes to the table of that name. ``in_bulk`` the same
    rows come from ``invert``, which pays for its Python workers on large tables, unless positions are wanted.
    """
    inverts = in_bulk and not schema.positions
    split = words if inverts else tokens
    keys = [*DOCUMENT_KEY, "seq"]
    described = ["live", "lengths", "rejected", *schema.stored]
    fields = [
        struct(lit(name).alias("field"), split(name).alias("tokens"))
        for name in schema.searchable
    ]
    parts = (
        versions.withColumn("_fields", when(col("live"), array(*fields)))
        .withColumn(
            "lengths",
            expr(
                "transform(_fields, each -> (each.field, bigint(size(each.tokens)) AS dl))"
            ),
        )
        .select(*keys, *described, inline_outer(array_append("_fields", lit(None))))
    )
    is_version = isnull("field")
    parts = parts.withColumns({name: when(is_version, col(name)) for name in described})
    if inverts:
        rows = invert(parts, "tokens")
    else:
        rows = _count_terms(parts, schema, inline_outer).filter(
            is_version | isnotnull("term")
        )
    table = (
        when(~is_version, "postings")
        .when(isnull("rejected"), "versions")
        .otherwise("rejected")
    )
    return rows.withColumn("table", table)


def _count_terms(
    fields: DataFrame, schema: IndexSchema, inline: Callable[[Column], Column]
) -> DataFrame:
    """Replace the ``tokens`` of each row by rows with ``term, tf, dl``, and ``positions`` if the schema has them."""
    fields = fields.withColumn("dl", array_size("tokens").cast("long"))
    if not schema.positions:
        return fields.select(
            "*", inline(value_counts(col("tokens"))).alias("term", "tf")
        ).drop("tokens")
    placed = fields.select(
        "*", inline(value_positions(col("tokens"))).alias("term", "positions")
    ).drop("tokens")
    return placed.withColumn("tf", array_size("positions").cast("long"))


def document_terms(
    documents: DataFrame, schema: IndexSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per document and distinct ``term``, with ``tf`` counted over all searchable fields."""
    all_tokens = tokens(concat_ws(" ", *schema.searchable))
    return documents.select(
        *DOCUMENT_KEY, *keep, F.inline(value_counts(all_tokens)).alias("term", "tf")
    )


def extract_distinct_terms(
    documents: DataFrame, schema: IndexSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """``document_terms`` without the counts, which saves sorting each document's tokens."""
    terms = array_distinct(tokens(concat_ws(" ", *schema.searchable)))
    return documents.select(*DOCUMENT_KEY, *keep, explode(terms).alias("term"))


def term_stats(postings: DataFrame) -> DataFrame:
    """The term dictionary: in how many documents (``df``) and how often (``cf``) each term occurs."""
    return postings.groupBy(*POSTING_LIST_KEY).agg(
        count("*").alias("df"), F.sum("tf").alias("cf")
    )


def compute_field_stats(documents: DataFrame, schema: IndexSchema) -> DataFrame:
    """``n_docs`` and ``total_tokens`` per index and field. Documents without text count too."""
    return sum_field_lengths(
        explode_searchable_fields(documents, schema).withColumn(
            "dl", size(words("text"))
        )
    )


def sum_field_lengths(lengths: DataFrame) -> DataFrame:
    """Field statistics from one row per document and field."""
    return lengths.groupBy("index_id", "field").agg(
        count("*").alias("n_docs"), F.sum("dl").alias("total_tokens")
    )


def with_average_length(statistics: DataFrame) -> DataFrame:
    return statistics.withColumn("avgdl", try_divide("total_tokens", "n_docs"))
