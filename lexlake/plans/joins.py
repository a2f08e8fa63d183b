"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lexlake.plans.scratch import materialize
from lexlake.plans.sieve import BloomFilter
from lexlake.plans.sizing import fits_broadcast, get_shuffle_partitions

PAIRS_PER_SPLIT = 100_000
SPLIT_KEYS_PER_TASK = 16


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and no
    later step relies on the join's partitioning. A side that was just grouped by the join key prevents this.
    Adding a join column derived from the key forces dedicated shuffles, so the join can always be split.
    """
    key_hash = expr(f"hash(cast(`{keys[0]}` AS string))")
    joined = rows.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def fetch(
    store: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or semi-join a wide table to ``lookup_df``, which has few rows per key and is read twice.

    A Bloom filter drops nearly all unmatched rows during the scan, keeping them out of the shuffle.
    """
    return lookup(prefilter(store, lookup_df, keys), lookup_df, keys, how)


def anti_join_wide(
    store: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``anti_join`` to a wide table. Both sides are read twice, but nearly all retained rows skip the shuffle."""
    bloom_filter = BloomFilter.of(excluded_df, *keys)
    return bloom_filter.stopped(store, *keys).union(
        anti_join(bloom_filter.passed(store, *keys), excluded_df, keys)
    )


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup_df``."""
    flagged_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, flagged_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``."""
    return lookup(rows, lookup_df.select(*keys).distinct(), keys, "left_semi").select(
        rows.columns
    )


def anti_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``."""
    return lookup(rows, lookup_df.select(*keys).distinct(), keys, "left_anti").select(
        rows.columns
    )


def prefilter(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a Bloom filter of the keys in ``lookup_df`` before an exact join. A few false positives may remain.

    ``rows`` is never shuffled, regardless of the size of ``lookup_df``. Rows with the same key pass or fail together.
    """
    cast_keys = (
        f"cast(`{key}` AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    return BloomFilter.of(lookup_df, *cast_keys).passed(rows, *keys)


def with_counts(rows: DataFrame, key: str, *counts: DataFrame) -> DataFrame:
    """Left-join count tables that have one row per key, filling missing counts with 0."""
    joined = reduce(lambda left, right: left.join(right, key, "left"), counts, rows)
    return joined.fillna(
        0, [name for name in joined.columns if name not in rows.columns]
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def fan_out(
    rows: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    broadcast_probes: bool | None = None,
    rows_are_stored: bool = False,
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed, balancing partitions by output size.

    AQE only sees input bytes, so it would leave a key that is frequent on both sides in one task. If ``probes`` is
    measured to be small, here or by the caller, it is broadcast and the result stays partitioned by ``partition_cols``.
    Otherwise the rows of each skewed key are salted by ``partition_cols`` and its probes are replicated per salt value.
    ``probes`` is read more than once, so it should be cheap to compute or materialized.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if fits_broadcast(probes) if broadcast_probes is None else broadcast_probes:
        return rows.repartition(num_partitions, *partition_cols).join(
            broadcast(probes), list(keys)
        )

    rows = rows if rows_are_stored else materialize(rows)
    skewed_keys = broadcast(_heavy_keys(rows, probes, keys, num_partitions))
    num_splits = coalesce("_splits", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("_key", xxhash64(*keys)).join(skewed_keys, "_key", "left")
        return (
            df.withColumn("_salt", salt)
            .drop("_key", "_splits")
            .repartition(num_partitions, *keys, "_salt")
        )

    salted_rows = add_salt(rows, pmod(F.hash(*partition_cols), num_splits))
    replicated_probes = add_salt(probes, explode(sequence(lit(0), num_splits - 1)))
    return salted_rows.join(replicated_probes.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def _heavy_keys(
    rows: DataFrame, probes: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Return the hashes of the join keys that produce the most output rows, and the number of splits each needs.

    The result has at most ``SPLIT_KEYS_PER_TASK`` rows per task, so it is safe to broadcast. Any other key
    produces only a small fraction of one task's output and is joined without splitting.
    """
    if any(rows.schema[key].dataType != probes.schema[key].dataType for key in keys):
        raise TypeError(f"the join keys {keys} must have the same types on both sides")

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(xxhash64(*keys).alias("_key")).agg(
            count("*").cast("double").alias(count_col)
        )

    num_pairs = col("n_rows") * col("n_probes")
    return (
        count_by_key(rows, "n_rows")
        .join(count_by_key(probes, "n_probes"), "_key")
        .filter(num_pairs > PAIRS_PER_SPLIT)
        .orderBy(num_pairs.desc(), "_key")
        .limit(tasks * SPLIT_KEYS_PER_TASK)
        .select(
            "_key",
            least(ceil(num_pairs / PAIRS_PER_SPLIT), lit(4 * tasks))
            .cast("int")
            .alias("_splits"),
        )
    )
