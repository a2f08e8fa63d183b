"""Wildcard patterns, where ``*`` matches zero or more code points and ``?`` matches exactly one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
)

ANCHOR_LENGTH = 4


def wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regular expression that matches the whole term.

    Each segment between two ``*`` becomes an atomic group that commits to its first match, which prevents
    catastrophic backtracking.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0")
    with_dots = replace(escaped, lit("?"), lit("."))
    with_atomic_groups = regexp_replace(with_dots, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)")
    return concat(
        lit(r"(?s)\A"), replace(with_atomic_groups, lit("*"), lit(".*")), lit(r"\z")
    )


def pattern_anchor(pattern: Column) -> Column:
    """Return a short literal substring of the pattern that appears in the ``term_ngrams`` of every matching term."""
    literals = split(_add_boundary_markers(pattern), r"[*?]+")
    longest = array_max(
        transform(
            literals, lambda literal: struct(F.length(literal), literal.alias("piece"))
        )
    )
    return substring(longest["piece"], 1, ANCHOR_LENGTH)


def term_ngrams(term: Column, lengths: Sequence[int]) -> Column:
    """Return a term's distinct character n-grams of the given lengths, including its start and end markers."""
    ngrams = (
        regexp_extract_all(_add_boundary_markers(term), lit(f"(?=(.{{{length}}}))."))
        for length in lengths
    )
    return array_distinct(concat(array().cast("array<string>"), *ngrams))


def _add_boundary_markers(text: Column) -> Column:
    return concat(lit("^"), text, lit("$"))
