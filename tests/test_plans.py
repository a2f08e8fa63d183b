"""Optimized plans match their naive equivalents and stay balanced under key skew."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    repeat,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from lexlake.plans import components, joins, sieve
from lexlake.plans.components import connected_components
from lexlake.plans.joins import anti_join_wide, fan_out, lookup, prefilter
from lexlake.plans.key_ranges import MAX_RANGES, compute_covering_ranges
from lexlake.plans.ranking import top_k
from lexlake.plans.running import OrderedGroups, RunningAggregate
from lexlake.plans.scratch import (
    frees_scratch,
    materialize,
    run_concurrently,
    scratch_scope,
)
from lexlake.plans.sizing import MAX_LITERALS, build_pruning_filter, fits_broadcast
from tests.support import (
    get_executed_plan,
    get_plan_metrics,
    collect_sorted_rows,
    settings,
    table,
)


def make_skewed_df(spark, n_rows):
    """Return a DataFrame where half the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 101)
    value = when(col("id") % 5 != 0, F.hash("id") % 1000)
    return spark.range(0, n_rows, numPartitions=8).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_fraction(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_window_and_split_skewed_group(large):
    df = make_skewed_df(large, 3000)
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert max_partition_fraction(groups.sliced, "_slice") < 0.35

    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frames = {"through": (start, 0), "before": (start, -1), "after": (1, end)}
    cases = [(agg, span) for agg in ("sum", "min", "max") for span in frames]
    window = Window.partitionBy("key").orderBy("id")
    actual = groups.with_running(
        **{
            f"{agg}_{span}": RunningAggregate(agg, col("value"), span)
            for agg, span in cases
        }
    )
    expected_df = df.select(
        "*",
        *(
            getattr(F, agg)("value").over(window.rowsBetween(*frames[span]))
            for agg, span in cases
        ),
    )
    assert collect_sorted_rows(actual.rows()) == collect_sorted_rows(expected_df)


def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(large):
    df = make_skewed_df(large, 100_000)
    counts_df = df.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))

    with settings(large, low_skew_thresholds):
        assert "skew=true" not in get_executed_plan(
            aggregate_by_key(df.join(counts_df, "key", "left"))
        )
        assert "skew=true" in get_executed_plan(
            aggregate_by_key(lookup(df, counts_df, ["key"]))
        )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_fan_out_splits_key_skewed_on_both_sides(session, request, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_SPLIT", 1000)
    spark = request.getfixturevalue(session)
    df = make_skewed_df(spark, 1000)
    probes_df = make_skewed_df(spark, 100).select("key", col("id").alias("probe"))
    pairs_df = fan_out(df, probes_df, ["key"], ["id"])
    assert collect_sorted_rows(pairs_df, "id", "probe") == collect_sorted_rows(
        df.join(probes_df, "key"), "id", "probe"
    )
    assert max_partition_fraction(pairs_df, spark_partition_id()) < 0.5


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_keeps_first_rows_per_group(large, k):
    df = make_skewed_df(large, 4000)
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert collect_sorted_rows(
        top_k(df, ["key"], ["value", "id"], k)
    ) == collect_sorted_rows(ranked_df.filter(col("rank") <= k))


def test_prefilter_keeps_all_matches_with_few_false_positives_and_limits_shuffle(large):
    df = large.range(100_000)
    keys_df = large.range(0, 100_000, 10).selectExpr("int(id) AS id")
    assert 10_000 <= prefilter(df, keys_df, ["id"]).count() < 10_010
    unmatched_df = anti_join_wide(df, keys_df.selectExpr("bigint(id) AS id"), ["id"])
    assert (
        max(get_plan_metrics(unmatched_df, "Exchange", "shuffleRecordsWritten"))
        < 10_010
    )
    assert unmatched_df.count() == 90_000


def test_ranges_cover_all_keys_and_exclude_widest_gaps(spark):
    def compute_ranges(values):
        return compute_covering_ranges(
            table(spark, "id bigint", [(value,) for value in values]), "id"
        )

    assert compute_ranges([None]) == [] and compute_ranges(
        [5, None, *range(9000, 9900)]
    ) == [(5, 5), (9000, 9899)]
    sparse_keys = [
        -(2**63),
        2**63 - 1,
        *(random.Random(seed).getrandbits(62) for seed in range(200)),
    ]
    ranges = compute_ranges(sparse_keys)
    assert len(ranges) == MAX_RANGES
    assert all(
        any(low <= value <= high for low, high in ranges) for value in sparse_keys
    )


@pytest.mark.parametrize("links_per_task", [100, 1000])
def test_connected_components_finds_chain_star_and_pair(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = list(range(200))
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1300)),
        (-8, -9),
        (-9, -8),
        (500, 500),
    ]
    random.Random(1).shuffle(edges)
    labels_df = connected_components(
        table(spark, "node bigint, neighbour bigint", edges)
    )
    groups = [
        row[1]
        for row in labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    ]
    assert sorted(groups) == [[-9, -8], [-1, *range(1000, 1300)], chain]


def test_fits_broadcast_uses_uncompressed_size(spark, large):
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(
        spark.range(100).select(repeat(lit("x"), 200_000).alias("text"))
    )
    assert not fits_broadcast(large.range(1))


def test_pruning_filter_keeps_all_rows_above_max_literals(spark):
    df = spark.range(1000)
    assert df.filter(build_pruning_filter(spark.range(3), "id")).count() == 3
    assert (
        df.filter(build_pruning_filter(spark.range(MAX_LITERALS + 1), "id")).count()
        == 1000
    )


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_frees_scratch_keeps_only_tables_referenced_by_result(spark):
    scratch_dfs = []

    @frees_scratch
    def run_job():
        scratch_dfs.extend(materialize(spark.range(3)) for _ in range(3))
        return scratch_dfs[0].filter(
            col("id") < scratch_dfs[1].agg(F.max("id")).scalar()
        )

    with scratch_scope():
        assert run_job().count() == 2
        assert [get_input_dir(df).exists() for df in scratch_dfs] == [True, True, False]
    assert not any(get_input_dir(df).exists() for df in scratch_dfs)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, root):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": root}):
            outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        scratch_dirs = [get_input_dir(df) for df in scoped_dfs]
        assert all(path.exists() for path in scratch_dirs)
    assert not any(path.exists() for path in scratch_dirs)
    assert outer_df.count() == 3
    assert get_input_dir(outer_df).is_relative_to(root)


def test_prefilter_scales_with_key_count_and_falls_back_to_single_scan_above_size_limit(
    large, monkeypatch
):
    monkeypatch.setattr(sieve, "UNCOUNTED_BYTES", 1000)
    monkeypatch.setattr(sieve, "MIN_ROWS", 4)
    df = large.range(200_000)
    keys_df = large.range(0, 200_000, 2)
    assert 100_000 <= prefilter(df, keys_df, ["id"]).count() < 103_000
    monkeypatch.setattr(sieve, "MAX_ROWS", 256)
    unmatched_df = anti_join_wide(df, keys_df, ["id"])
    assert (
        get_executed_plan(unmatched_df).count("Range (0, 200000, step=1") == 1
        and unmatched_df.count() == 100_000
    )
