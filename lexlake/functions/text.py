"""The tokenizer shared by documents and queries.

A word is a maximal run of Unicode letters and numbers, and its token is the lowercased word. Words are
extracted before lowercasing, because lowercasing can introduce combining marks that would split them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from lexlake.functions.arrays import bind

WORD_PATTERN = r"[\p{L}\p{N}]+"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """Extract the words of a text, preserving case. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Return the tokens of a text in order, including duplicates."""
    return transform(words(text), lambda word: lower(word))


def term_set(text: Column | str) -> Column:
    """Return the sorted, distinct tokens of a text, so that equivalent queries compare equal."""
    return sort_array(array_distinct(tokens(text)))


def normalize_query(text: Column | str) -> Column:
    """Join the tokens of a text with single spaces. Text with no tokens yields an empty string."""
    return array_join(tokens(text), " ")


def highlight_terms(
    text: Column | str, terms: Column | str, pre_tag: str, post_tag: str
) -> Column:
    """Wrap each word whose token is in ``terms`` in highlight tags, returning ``struct<text, n_marks>``."""

    def is_term(span: Column) -> Column:
        return array_contains(terms, lower(span))

    def highlight_span(span: Column) -> Column:
        return when(is_term(span), concat(lit(pre_tag), span, lit(post_tag))).otherwise(
            span
        )

    return bind(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}|{SEPARATOR_PATTERN}"), 0),
        lambda spans: struct(
            array_join(transform(spans, highlight_span), "").alias("text"),
            coalesce(array_size(F.filter(spans, is_term)), lit(0))
            .cast("long")
            .alias("n_marks"),
        ),
    )
