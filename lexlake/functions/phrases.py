"""Phrase matching on token positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lexlake.functions.arrays import bind


def phrase_start_positions(position_lists: Column, slop: Column) -> Column:
    """Return the start positions of phrase matches with at most ``slop`` intervening tokens.

    ``position_lists`` holds the sorted positions of each phrase token within one field, in phrase order. The
    shortest match from any start greedily takes the nearest next occurrence, so all starts are advanced together.
    """
    n_steps = size(position_lists) - 1
    end_positions = aggregate(
        F.slice(position_lists, 2, n_steps), position_lists[0], _next_positions
    )
    return bind(
        end_positions,
        lambda ends: F.filter(
            position_lists[0], lambda start, i: get(ends, i) - start - n_steps <= slop
        ),
    )


def _next_positions(reached: Column, positions: Column) -> Column:
    """Map each element of the sorted ``reached`` to its successor in ``positions``, dropping those without one.

    After merging both arrays, an element's merged index minus its index in ``reached`` is the number of
    ``positions`` less than or equal to it.
    """

    def tag_with_source(values: Column, is_reached: bool) -> Column:
        return transform(
            values,
            lambda value: struct(value.alias("at"), lit(is_reached).alias("reached")),
        )

    merged = sort_array(
        concat(tag_with_source(positions, False), tag_with_source(reached, True))
    )
    merged_indices = array_compact(
        transform(merged, lambda item, i: when(item["reached"], i))
    )
    successors = transform(
        merged_indices,
        lambda merged_idx, reached_idx: get(positions, merged_idx - reached_idx),
    )
    return F.filter(successors, lambda position: position.isNotNull())
