"""User behavior analytics on the request and fetch logs: sessions, query rewrites, engagement and popular queries."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    unix_date,
)

from lexlake.functions.text import normalize_query
from lexlake.functions.times import epoch_micros, micros_between, to_micros
from lexlake.plans.joins import flag_matches
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.schema import QUERY_KEY

USER_KEY = ["index_id", "user_id"]

# The count error of a frequent-items sketch with m counters is at most this factor times n / m.
_SKETCH_ERROR_FACTOR = 3.5


def normalize_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return requests that have an index and at least one token, with their normalized ``query``. Keeps duplicates."""
    requests_with_index = requests.filter(col("index_id").isNotNull())
    normalized = requests_with_index.select(
        *QUERY_KEY, *extra_cols, normalize_query("query_text").alias("query")
    )
    return normalized.filter(col("query") != "")


def find_query_rewrites(
    requests: DataFrame, fetches: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count rewrites, where a query with no fetch is directly followed by a different query that led to one."""
    user_queries = normalize_requests(
        requests.filter(col("user_id").isNotNull()), "user_id", "requested_at"
    )
    attempts = flag_matches(user_queries.distinct(), fetches, ["query_id"], "succeeded")
    order_cols = ["requested_at", "query_id"]
    attempt = struct(*order_cols, "query", "succeeded")
    attempt_pairs = with_running_aggregates(
        attempts,
        USER_KEY,
        order_cols,
        previous=RunningAggregate("max", attempt, "before"),
    )
    previous = col("previous")
    rewrites = attempt_pairs.filter(
        col("succeeded")
        & ~previous["succeeded"]
        & (col("query") != previous["query"])
        & (
            micros_between(previous["requested_at"], col("requested_at"))
            <= to_micros(max_gap)
        )
    )
    return rewrites.groupBy(
        "index_id",
        previous["query"].alias("from_query"),
        col("query").alias("to_query"),
    ).agg(count("*").alias("n_rewrites"), count_distinct("user_id").alias("n_users"))


def compute_search_engagement(
    requests: DataFrame, fetches: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Compute request, user and fetch counts per index and day, and the share of requests that led to a fetch."""
    fetch_counts = (
        fetches.select("fetch_id", "query_id").distinct().groupBy("query_id").count()
    )
    daily = (
        requests.filter(col("index_id").isNotNull())
        .select(*QUERY_KEY, "user_id", col("requested_at").cast("date").alias("day"))
        .dropDuplicates(["query_id"])
        .join(fetch_counts, "query_id", "left")
        .groupBy("index_id", "day")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("user_id").alias("n_users"),
            coalesce(F.sum("count"), lit(0)).alias("n_fetches"),
            count("count").alias("n_fetched"),
        )
    )
    trailing_window = (
        Window.partitionBy("index_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    rates = {
        "fetch_rate": col("n_fetched") / col("n_requests"),
        f"fetch_rate_{trailing_days}d": F.sum("n_fetched").over(trailing_window)
        / F.sum("n_requests").over(trailing_window),
    }
    return daily.withColumns(rates).drop("n_fetched")


def approx_popular_queries(
    requests: DataFrame, min_share: float = 0.02, max_error: float = 0.002
) -> DataFrame:
    """Find the queries that make up at least ``min_share`` of each index's requests, using a frequent-items sketch.

    Tasks exchange one bounded sketch per index instead of the long tail of queries. ``approx_requests`` is off by at
    most ``max_error`` of the index's requests, so queries up to ``2 * max_error`` below ``min_share`` may also appear.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError(
            f"need 0 < 2 * error < share, got error={max_error} and share={min_share}"
        )
    n_reported = math.ceil(1 / (min_share - 2 * max_error))
    n_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    top_queries = call_function(
        "approx_top_k", col("query"), lit(n_reported), lit(max(n_reported, n_tracked))
    )
    return (
        normalize_requests(requests)
        .distinct()
        .groupBy("index_id")
        .agg(count("*").alias("n_requests"), top_queries.alias("frequent"))
        .select(
            "index_id",
            "n_requests",
            inline("frequent").alias("query", "approx_requests"),
        )
        .filter(col("approx_requests") >= (min_share - max_error) * col("n_requests"))
        .drop("n_requests")
    )


def merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's ``session_start, session_end, n_requests`` spans that are at most ``gap`` apart.

    Spans that start in the same ``gap``-sized time bucket are pre-aggregated. This bounds each user's window
    partition by the number of buckets, regardless of how many requests the user makes.
    """
    gap_micros = to_micros(gap)
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_requests").alias("n_requests"),
    )
    start_micros = epoch_micros(col("session_start"))
    buckets = spans.groupBy(
        *USER_KEY, (start_micros - pmod(start_micros, lit(gap_micros))).alias("cell")
    ).agg(*session_aggs)
    user_window = Window.partitionBy(*USER_KEY).orderBy("cell")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "opens", micros_between(previous_end, col("session_start")) > gap_micros
        )
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy(*USER_KEY, "session")
        .agg(*session_aggs)
        .drop("session")
    )
