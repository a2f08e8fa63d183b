"""Helpers for candidate (``term``, ``synonym``) pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    get,
    greatest,
    inline,
    least,
    size,
    struct,
)

PAIR_COLUMNS = ["term", "synonym"]


def canonical_pair() -> list[Column]:
    """Return the pair columns in sorted order, so that both directions share a grouping key."""
    return [
        least(*PAIR_COLUMNS).alias("term"),
        greatest(*PAIR_COLUMNS).alias("synonym"),
    ]


def explode_both_directions() -> Column:
    """Return a generator expression that emits one row for the pair and one for its reverse."""
    reversed_pair = struct(col("synonym").alias("term"), col("term").alias("synonym"))
    return inline(array(struct(*PAIR_COLUMNS), reversed_pair))


def find_term_substitutions(query_pairs: DataFrame) -> DataFrame:
    """Keep rows where ``terms`` and ``other_terms`` differ by one substitution, added as ``term`` and ``synonym``."""
    left_only = array_except("terms", "other_terms")
    right_only = array_except("other_terms", "terms")
    substitutions = query_pairs.filter((size(left_only) == 1) & (size(right_only) == 1))
    return substitutions.withColumns(
        {"term": get(left_only, 0), "synonym": get(right_only, 0)}
    )
