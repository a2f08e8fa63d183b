"""Pushdown filters that restrict the scan of a key-sorted table to the ranges covering a batch's keys."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType

from lexlake.plans.sizing import build_pruning_filter

MAX_RANGES = 16
_NUM_BUCKETS = 4096


def build_key_range_filter(batch: DataFrame, *columns: str) -> Column:
    """Build a filter that matches every non-null key in ``batch`` and lets a Parquet scan skip most other pages.

    It may also match other keys, so use it only to speed up an exact join.
    """

    def build_column_filter(column: str) -> Column:
        if batch.schema[column].dataType != LongType():
            return build_pruning_filter(batch, column)
        predicates = [
            f"`{column}` >= {low} AND `{column}` <= {high}"
            for low, high in compute_covering_ranges(batch, column)
        ]
        return expr(" OR ".join(predicates) or "false")

    return reduce(and_, map(build_column_filter, columns))


def compute_covering_ranges(batch: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover all values of a column, excluding the widest gaps."""
    min_max = F.min(column), F.max(column)
    low, high = batch.agg(*min_max).first()
    if low is None:
        return []
    bucket = expr(f"`{column}` div {(high - low) // _NUM_BUCKETS + 1}")
    bucket_ranges = sorted(
        row[1:]
        for row in batch.dropna(subset=column).groupBy(bucket).agg(*min_max).collect()
    )
    gaps = [
        (left[1], right[0])
        for left, right in pairwise(bucket_ranges)
        if right[0] > left[1] + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [low, *(bound for gap in sorted(widest_gaps) for bound in gap), high]
    return list(zip(bounds[::2], bounds[1::2]))
