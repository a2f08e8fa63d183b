"""Serve and analyze read requests for index files in bulk. Byte ranges are half-open and zero-based."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    substring_index,
    when,
)

from lexlake.functions.object_keys import object_key
from lexlake.functions.times import epoch_micros
from lexlake.operators.manifests import MANAGED_FILES_PATH, MANIFEST_PATH
from lexlake.plans.joins import flag_matches, lookup, union_all
from lexlake.plans.ranking import top_k
from lexlake.plans.running import (
    OrderedGroups,
    RunningAggregate,
    with_running_aggregates,
)
from lexlake.plans.sieve import BloomFilter
from lexlake.schema import FILE_KEY
from lexlake.sources.object_files import get_file_sizes

# A window is a byte range of a file. Windows at the same ``level`` start one stride apart and are two strides long, and
# the stride grows fourfold per level. The header level has a single empty window that only provides the file length.
_WINDOW_KEY = ["object_key", "level", "window"]
_HEADER_LEVEL = -1


def check_paths_exist(
    requests: DataFrame, metadata: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return each request with the ``route`` that serves it and whether its path was ``found`` there.

    The two reserved paths are looked up only in the ``catalog``, and all other paths only in the ``store``.
    """
    is_reserved = col("path").isin(MANIFEST_PATH, MANAGED_FILES_PATH)
    catalog_results = flag_matches(
        requests.filter(is_reserved), metadata.filter(is_reserved), FILE_KEY, "found"
    )
    store_requests = requests.filter(~is_reserved | col("path").isNull()).withColumn(
        "object_key", object_key(*FILE_KEY)
    )
    store_results = flag_matches(
        store_requests, objects.filter("is_file"), ["object_key"], "found"
    ).drop("object_key")
    return catalog_results.withColumn("route", lit("catalog")).unionByName(
        store_results.withColumn("route", lit("store"))
    )


def get_live_path_status(
    requests: DataFrame, metadata: DataFrame, store_root: str
) -> DataFrame:
    """Return ``route, found, n_bytes`` for each distinct non-null file key, checking the live store at ``store_root``.

    Routing matches ``check_paths_exist``. Only the requested keys are checked: nothing is listed and no file is read.
    """
    keys = requests.select(*FILE_KEY).dropna().distinct()
    is_reserved = col("path").isin(MANIFEST_PATH, MANAGED_FILES_PATH)
    entry_sizes = (
        metadata.filter(is_reserved)
        .selectExpr(*FILE_KEY, "bigint(octet_length(content)) AS n_bytes")
        .distinct()
    )
    catalog_results = (
        keys.filter(is_reserved)
        .join(entry_sizes, FILE_KEY, "left")
        .withColumn("route", lit("catalog"))
    )
    store_results = get_file_sizes(keys.filter(~is_reserved), store_root).withColumn(
        "route", lit("store")
    )
    return catalog_results.unionByName(store_results).selectExpr(
        *FILE_KEY, "route", "n_bytes IS NOT NULL AS found", "n_bytes"
    )


def read_object_ranges(
    requests: DataFrame,
    objects: DataFrame,
    block_bytes: int = 1024,
    has_repeats: bool = False,
) -> DataFrame:
    """Return ``request_id, status, bytes`` per distinct range request, with status ``ok``, ``not_found`` or ``bad_range``.

    Every range fits in one window of its file, which is no longer than eight times the range or two blocks, whichever
    is larger. A single join therefore serves it without reassembling chunks. The store is scanned once, and a Bloom
    filter prunes unrequested windows before the shuffle, regardless of file size.

    Set ``has_repeats`` to deduplicate the requests here. Duplicates do not affect the Bloom filter, so the scan does
    not have to wait for the deduplication.
    """
    ranges = requests.select(
        "request_id",
        object_key(*FILE_KEY).alias("object_key"),
        "range_start",
        "range_end",
    )
    stride_sql = f"shiftleft({block_bytes}L, 2 * greatest(level, 0))"
    probes = _build_range_probes(ranges, block_bytes, stride_sql)
    window_bytes_sql = f"substring(content, window * {stride_sql} + 1, least(2 * {stride_sql}, length(content)))"
    windows = _explode_requested_windows(
        objects.filter("is_file").select("object_key", "content"), probes, stride_sql
    ).selectExpr(
        *_WINDOW_KEY,
        "length(content) AS length",
        f"if(level = {_HEADER_LEVEL}, X'', {window_bytes_sql}) AS bytes",
    )
    in_bounds_sql = (
        "0 <= range_start AND range_start <= range_end AND range_end <= length"
    )
    status_sql = f"CASE WHEN length IS NULL THEN 'not_found' WHEN {in_bounds_sql} THEN 'ok' ELSE 'bad_range' END AS status"
    range_bytes_sql = f"substring(bytes, range_start - window * {stride_sql} + 1, range_end - range_start)"
    return (
        lookup(
            (
                _build_range_probes(ranges.distinct(), block_bytes, stride_sql)
                if has_repeats
                else probes
            ),
            windows,
            _WINDOW_KEY,
        )
        .selectExpr("*", status_sql)
        # Keep the data window row for valid, non-empty ranges and the header row for all other requests.
        .filter(
            f"(level != {_HEADER_LEVEL}) = (status = 'ok' AND range_start < range_end)"
        )
        .selectExpr(
            "request_id",
            "status",
            f"if(status = 'ok', {range_bytes_sql}, NULL) AS bytes",
        )
    )


def _build_range_probes(
    ranges: DataFrame, block_bytes: int, stride_sql: str
) -> DataFrame:
    """Return a header probe for each range, plus a probe for its enclosing window if the range can contain bytes."""
    n_blocks_sql = f"(range_end - range_start - 1) div {block_bytes}"
    range_level_sql = (
        f"if({n_blocks_sql} = 0, 0, int(length(conv({n_blocks_sql}, 10, 4))))"
    )
    levels_sql = f"if(0 <= range_start AND range_start < range_end AND range_end < {2**31}, array({range_level_sql}), array())"
    range_levels = ranges.selectExpr(
        "*", f"explode(array_append({levels_sql}, {_HEADER_LEVEL})) AS level"
    )
    return range_levels.selectExpr(
        "*", f"if(level = {_HEADER_LEVEL}, 0, range_start div {stride_sql}) AS window"
    )


def _explode_requested_windows(
    files: DataFrame, probes: DataFrame, stride_sql: str
) -> DataFrame:
    """Return one row per file and requested window, possibly including Bloom filter false positives.

    Falls back to joining whole files if there are too many probes for a Bloom filter.
    """
    bloom_filter = BloomFilter.of(probes, *_WINDOW_KEY)
    if bloom_filter.is_open:
        return lookup(
            files, probes.select(*_WINDOW_KEY).distinct(), ["object_key"], "inner"
        )
    last_window_sql = (
        f"if(level = {_HEADER_LEVEL}, 0, (length(content) - 1) div {stride_sql})"
    )
    windows = (
        bloom_filter.passed(files, "object_key", str(_HEADER_LEVEL), "0L")
        .selectExpr(
            "*",
            f"explode(sequence({_HEADER_LEVEL}, length(conv(length(content), 10, 4)))) AS level",
        )
        .filter(f"level <= 0 OR {stride_sql} < 4L * length(content)")
        .selectExpr(
            "*", f"explode(sequence(0L, greatest({last_window_sql}, 0))) AS window"
        )
    )
    return bloom_filter.passed(windows, *_WINDOW_KEY)


def merge_ranges(requests: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into the fewest spans per file that cover its distinct requests."""
    start = col("range_start")
    end = col("range_end")
    ranges_by_start = (
        _filter_non_empty_ranges(requests)
        .groupBy(*FILE_KEY, "range_start")
        .agg(
            F.max(end).alias("range_end"),
            count("*").alias("n_requests"),
            F.sum(end - start).alias("n_bytes"),
        )
    )
    is_span_start = col("reach").isNull() | (start > col("reach"))
    return (
        OrderedGroups.of(ranges_by_start, FILE_KEY, ["range_start"])
        .with_running(reach=RunningAggregate("max", end, "before"))
        .with_running(span_start=RunningAggregate("max", when(is_span_start, start)))
        .rows()
        .groupBy(*FILE_KEY, "span_start")
        .agg(
            F.max(end).alias("span_end"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_bytes").alias("requested_bytes"),
        )
    )


def find_hot_blocks(
    requests: DataFrame, inventory: DataFrame, k: int = 10, block_bytes: int = 1024
) -> DataFrame:
    """Return each index's top ``k`` blocks by number of valid, distinct requests, with ``n_reads`` and ``bytes_read``.

    Uses a sweep line instead of exploding requests into blocks. Each request emits only start and end events, which are
    aggregated per block. A running sum over a file's events then gives the read count of every interval between them.
    """
    start = col("range_start")
    end = col("range_end")
    requests_with_size = lookup(
        _filter_non_empty_ranges(requests),
        inventory.select(*FILE_KEY, "n_bytes"),
        FILE_KEY,
        "inner",
    )

    def build_event(block: Column, reads_delta: int, unread_bytes: Column) -> Column:
        return struct(
            block.alias("block"),
            lit(reads_delta).alias("more_reads"),
            unread_bytes.alias("unread"),
        )

    last_block = _int_div(end - 1, block_bytes)
    events = array(
        build_event(_int_div(start, block_bytes), 1, start % block_bytes),
        build_event(last_block, 0, pmod(-end, lit(block_bytes))),
        build_event(last_block + 1, -1, lit(0)),
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("block")
    intervals = (
        requests_with_size.filter(end <= col("n_bytes"))
        .select(*FILE_KEY, inline(events))
        .groupBy(*FILE_KEY, "block")
        .agg(F.sum("more_reads").alias("more_reads"), F.sum("unread").alias("unread"))
        .withColumns(
            {
                "n_reads": F.sum("more_reads").over(file_window),
                "until": lead("block").over(file_window),
            }
        )
        .filter(col("n_reads") > 0)
    )
    # All blocks in an interval have the same read count, so only the first k can make the top k.
    candidate_blocks = sequence("block", least("until", col("block") + k) - 1)
    unread = when(col("block_no") == col("block"), col("unread")).otherwise(0)
    blocks = intervals.withColumn("block_no", explode(candidate_blocks)).select(
        *FILE_KEY,
        "block_no",
        "n_reads",
        (col("n_reads") * block_bytes - unread).alias("bytes_read"),
    )
    return top_k(blocks, ["index_id"], [desc("n_reads"), "path", "block_no"], k)


def simulate_ttl_cache(
    requests: DataFrame,
    inventory: DataFrame,
    ttls: Sequence[int],
    block_bytes: int = 1024,
) -> DataFrame:
    """Simulate a block cache over valid, distinct requests for each TTL.

    Returns ``block_reads, misses, bytes_fetched, peak_bytes`` per ``ttl_seconds`` and ``day``. Each read resets the
    block's TTL. A read is a miss unless the block was read within the TTL, and a block is evicted unless it is read
    again within the TTL. The cache size is the running sum of those loads and evictions.
    """
    requests_with_size = lookup(
        _filter_non_empty_ranges(requests),
        inventory.select(*FILE_KEY, "n_bytes"),
        FILE_KEY,
        "inner",
    )
    block_accesses = (
        requests_with_size.filter("range_end <= n_bytes")
        .selectExpr(
            "*",
            f"explode(sequence(range_start div {block_bytes}, (range_end - 1) div {block_bytes})) block",
        )
        .withColumn("at", epoch_micros(col("requested_at")))
        .selectExpr(
            "*",
            f"least(n_bytes - block * {block_bytes}, {block_bytes}) AS size",
            "date(requested_at) AS day",
        )
        .groupBy(*FILE_KEY, "block", "size", "day", "at")
        .agg(count("*").alias("block_reads"))
    )
    lag_lead_aggs = {
        "previous": RunningAggregate("max", col("at"), "before"),
        "next": RunningAggregate("min", col("at"), "after"),
    }
    reads = (
        with_running_aggregates(
            block_accesses, [*FILE_KEY, "block"], ["at"], **lag_lead_aggs
        )
        .withColumn("ttl_seconds", explode(lit(sorted(set(ttls)))))
        .withColumn("ttl", expr("ttl_seconds * 1000000L"))
    )
    read_events = reads.selectExpr(
        "*",
        "if(at - previous < ttl, 0L, 1L) AS misses",
        "misses * size AS bytes_fetched",
    )
    reads_before_eviction = reads.filter("next IS NULL OR next - at >= ttl")
    cache_events = union_all(
        [
            read_events,
            reads_before_eviction.selectExpr(
                "ttl_seconds", "at + ttl AS at", "size AS freed"
            ),
        ]
    )
    sums = [
        F.sum(name).alias(name) for name in ("block_reads", "misses", "bytes_fetched")
    ]
    size_delta = expr("sum(coalesce(bytes_fetched, -freed)) AS growth")
    events_by_time = cache_events.groupBy("ttl_seconds", "at").agg(
        F.max("day").alias("day"), size_delta, *sums
    )
    cache_sizes = with_running_aggregates(
        events_by_time,
        ["ttl_seconds"],
        ["at"],
        held=RunningAggregate("sum", col("growth")),
    )
    return (
        cache_sizes.filter("day IS NOT NULL")
        .groupBy("ttl_seconds", "day")
        .agg(*sums, F.max("held").alias("peak_bytes"))
    )


def approx_read_size_quantiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate size percentiles of distinct range requests per file ``extension``."""
    start = col("range_start")
    end = col("range_end")
    path = col("path")
    extension = when(path.contains("."), substring_index(path, ".", -1)).otherwise("")
    sizes = requests.filter(path.isNotNull() & (start >= 0) & (start <= end)).select(
        extension.alias("extension"), (end - start).alias("size")
    )
    quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    summary = sizes.groupBy("extension").agg(
        count("*").alias("n_reads"),
        quantiles.alias("quantiles"),
        F.max("size").alias("max_bytes"),
    )
    percentile_cols = (
        col("quantiles")[i].alias(f"p{percentile}_bytes")
        for i, percentile in enumerate(percentiles)
    )
    return summary.select("extension", "n_reads", *percentile_cols, "max_bytes")


def _filter_non_empty_ranges(requests: DataFrame) -> DataFrame:
    start = col("range_start")
    return requests.dropna(subset=FILE_KEY).filter(
        (start >= 0) & (start < col("range_end"))
    )


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value.cast("long"), lit(divisor))
