"""Running aggregates over ordered groups of any size.

A window function processes an entire group in one task. This module range-partitions the rows by their sort
order instead, splitting a large group into consecutive slices. Each slice is aggregated independently and
then combined with the totals of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
    xxhash64,
)

from lexlake.plans.scratch import materialize

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's rows up to and including, before, or after the current row."""

    aggregate: Literal["sum", "min", "max"]
    value: Column
    span: Literal["through", "before", "after"] = "through"

    def over(self, partition_cols: Sequence[str], order_by: Sequence[str]) -> Column:
        direction = desc if self.span == "after" else asc
        frame_end = Window.currentRow if self.span == "through" else -1
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_by))
        return _AGGREGATE_FUNCTIONS[self.aggregate](self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows on which any number of running aggregates can be chained."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slice_heads: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df``. ``order_by`` must be unique within a group and is sorted ascending, nulls first."""
        hashed = df.withColumn("_group", xxhash64(*keys))
        partitioned = hashed.repartitionByRange("_group", *keys, *order_by)
        # Range bounds come from a sample, so materialize the partition IDs before anything relies on them.
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        num_slices = len(sliced.inputFiles())
        if num_slices <= 1:
            return cls(sliced, keys, order_by, None)
        first_groups = (
            sliced.groupBy("_slice")
            .agg(F.min("_group").alias("_group"))
            .select("_group")
        )
        # Hash partitioning could put several slices of one group in the same task.
        return cls(
            sliced.repartitionById(num_slices, "_slice"), keys, order_by, first_groups
        )

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate. The result is null where the window frame has no non-null values."""
        window_exprs = {
            name: spec.over([*self.keys, "_slice"], self.order)
            for name, spec in columns.items()
        }
        windowed = self.sliced.withColumns(window_exprs)
        if self.slice_heads is None:
            return replace(self, sliced=windowed)

        joined = windowed.withColumn("_keys", struct(*self.keys)).join(
            broadcast(self._carry(columns)), ["_keys", "_slice"], "left"
        )
        combined_exprs = {
            name: _COMBINE_FUNCTIONS[spec.aggregate](col(name), col("_carry")[name])
            for name, spec in columns.items()
        }
        return replace(
            self, sliced=joined.withColumns(combined_exprs).select(windowed.columns)
        )

    def rows(self) -> DataFrame:
        return self.sliced.drop("_group", "_slice")

    def _carry(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the partial aggregates that each slice carries over from other slices of the same group.

        A group can span slices only if it is the first group in one of them, so there are at most two rows per slice.
        """
        totals = (
            self.sliced.join(broadcast(self.slice_heads), "_group", "left_semi")
            .groupBy(struct(*self.keys).alias("_keys"), "_slice")
            .agg(
                *(
                    _AGGREGATE_FUNCTIONS[spec.aggregate](spec.value).alias(name)
                    for name, spec in columns.items()
                )
            )
        )
        carry_exprs = (
            RunningAggregate(
                spec.aggregate, col(name), "after" if spec.span == "after" else "before"
            )
            .over(["_keys"], ["_slice"])
            .alias(name)
            for name, spec in columns.items()
        )
        return totals.select("_keys", "_slice", struct(*carry_exprs).alias("_carry"))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Return ``df`` with one additional column per running aggregate."""
    return OrderedGroups.of(df, keys, order_by).with_running(**columns).rows()
