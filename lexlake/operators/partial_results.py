"""Merge partial results. Each strategy can be applied to any consecutive batches and reapplied to its own output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lexlake.operators.search_log import merge_sessions
from lexlake.plans.ranking import latest


def merge_partial_results(rows: DataFrame, merge_rule: Sequence | None) -> DataFrame:
    """Apply a merge rule: a strategy name followed by its arguments. Rules are plain data so tables can store them."""
    return (
        rows
        if merge_rule is None
        else _MERGE_STRATEGIES[merge_rule[0]](rows, *merge_rule[1:])
    )


def _sum_counts(rows: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Sum the counts per key, dropping keys whose counts all net to zero."""
    sums = rows.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in counts))


_MERGE_STRATEGIES = {
    "latest": latest,
    "totals": _sum_counts,
    "sessions": lambda spans, gap_micros: merge_sessions(
        spans, timedelta(microseconds=gap_micros)
    ),
}
