"""Top-k and latest-record selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit, pmod

from lexlake.plans.sizing import get_shuffle_partitions


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows within each map task, so a skewed group is never shuffled in full. That
    optimization is disabled for large ``k``, in which case the limit is first applied to salted subgroups.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = limit_per_group(
            rows, *keys, pmod(F.hash(*rows.columns), lit(get_shuffle_partitions(spark)))
        )
    return limit_per_group(rows, *keys)


def latest(rows: DataFrame, keys: Sequence[str], version: str = "seq") -> DataFrame:
    """Return the row with the highest ``version`` in each group, treating null as the lowest version."""
    return top_k(rows, keys, [desc_nulls_last(version)], 1, "_rank").drop("_rank")
