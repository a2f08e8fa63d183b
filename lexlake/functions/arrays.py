"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, like a let binding.

    Otherwise, an expression referenced in the lambda of a higher-order function is re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def value_counts(values: Column) -> Column:
    """Count each distinct element of a null-free array in O(n log n), returning ``array<struct<value, count>>``."""
    return bind(
        sort_array(values),
        lambda sorted_values: _map_runs(
            sorted_values,
            lambda item: item,
            lambda start, length: struct(
                sorted_values[start].alias("value"), length.cast("long").alias("count")
            ),
        ),
    )


def value_positions(values: Column) -> Column:
    """Return each distinct element with its sorted, zero-based positions as ``array<struct<value, positions>>``."""
    indexed_values = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("at"))
    )
    return bind(
        sort_array(indexed_values),
        lambda sorted_items: _map_runs(
            sorted_items,
            lambda item: item["value"],
            lambda start, length: struct(
                sorted_items[start]["value"].alias("value"),
                transform(
                    sequence(start, start + length - 1), lambda i: sorted_items[i]["at"]
                ).alias("positions"),
            ),
        ),
    )


def _map_runs(
    sorted_items: Column,
    key: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func(start, length)`` to each run of consecutive elements with the same key."""
    run_boundaries = F.filter(
        sequence(lit(0), size(sorted_items)),
        lambda i: (i == 0)
        | ~key(get(sorted_items, i)).eqNullSafe(key(get(sorted_items, i - 1))),
    )
    return bind(
        run_boundaries,
        lambda offsets: transform(
            F.slice(offsets, 2, size(offsets) - 1),
            lambda end, i: func(offsets[i], end - offsets[i]),
        ),
    )
