"""Audits for stale readers and concurrent writers, both of which an index's clients are responsible for avoiding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from lexlake.functions.times import epoch_micros, seconds_between
from lexlake.plans.joins import fan_out, lookup, union_all
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.plans.scratch import materialize

# Tie-break order for events with the same timestamp, so that a commit precedes a simultaneous reload or request.
_COMMITTED, _LOADED, _REQUESTED = range(3)


def compute_reader_staleness(requests: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Return each search's ``seen_commit_id``, ``missed_commits`` and ``stale_seconds`` since the first missed commit.

    This is an as-of join. Commits, reloads and requests are unioned into one timeline per index, and each reload and
    request reads the running commit aggregates at its timestamp.
    """
    commits = (
        commit_log.filter(col("committed_at").isNotNull())
        .select(
            "index_id",
            "commit_id",
            col("committed_at").alias("at"),
            lit(_COMMITTED).alias("event"),
        )
        .distinct()
    )
    event_structs = array(
        struct(col("reader_loaded_at").alias("at"), lit(_LOADED).alias("event")),
        struct(col("requested_at").alias("at"), lit(_REQUESTED).alias("event")),
    )
    reader_events = requests.select(
        "index_id", "query_id", inline(event_structs)
    ).distinct()

    def when_event(event: int, value: Column) -> Column:
        return when(col("event") == event, value)

    timeline = with_running_aggregates(
        union_all([commits, reader_events]),
        ["index_id"],
        ["at", "event", "commit_id", "query_id"],
        n_commits=RunningAggregate("sum", (col("event") == _COMMITTED).cast("long")),
        last_commit=RunningAggregate(
            "max", when_event(_COMMITTED, struct("at", "commit_id"))
        ),
        next_commit_at=RunningAggregate(
            "min", when_event(_COMMITTED, col("at")), "after"
        ),
    )

    def value_at(event: int, column: str) -> Column:
        return F.max(when_event(event, col(column)))

    lag_seconds = seconds_between(
        value_at(_LOADED, "next_commit_at"), value_at(_REQUESTED, "at")
    )
    return (
        timeline.filter(col("event") != _COMMITTED)
        .groupBy("query_id")
        .agg(
            value_at(_LOADED, "last_commit.commit_id").alias("seen_commit_id"),
            greatest(
                value_at(_REQUESTED, "n_commits") - value_at(_LOADED, "n_commits"),
                lit(0),
            ).alias("missed_commits"),
            greatest(lag_seconds, lit(0.0)).alias("stale_seconds"),
        )
    )


def find_writer_overlaps(commit_log: DataFrame) -> DataFrame:
    """Find pairs of commits that different writers had open concurrently on one index, with ``overlap_seconds``.

    This is a binned range join: two intervals overlap if one starts inside the other. Each interval is assigned to a
    time grid whose cell size is its length rounded up to a power of two, so it spans at most two cells regardless of
    length. Each start time is then joined to the cell that contains it in every grid used by its index.
    """
    start, end = col("start"), col("end")
    intervals = materialize(
        commit_log.filter(
            col("writer_id").isNotNull() & (col("committed_at") > col("started_at"))
        )
        .select(
            "index_id",
            "commit_id",
            "writer_id",
            epoch_micros(col("started_at")).alias("start"),
            epoch_micros(col("committed_at")).alias("end"),
        )
        .distinct()
        .withColumn("grid", ceil(log2(end - start)).cast("int"))
    )

    def to_cell(micros: Column) -> Column:
        return call_function("shiftright", micros, col("grid"))

    interval = struct("start", "commit_id", "end", "writer_id")
    binned_intervals = intervals.select(
        "index_id",
        "grid",
        explode(sequence(to_cell(start), to_cell(end - 1))).alias("cell"),
        interval.alias("first"),
    )
    grids = intervals.select("index_id", "grid").distinct()
    binned_starts = lookup(intervals.drop("grid"), grids, ["index_id"], "inner").select(
        "index_id", "grid", to_cell(start).alias("cell"), interval.alias("second")
    )
    first, second = col("first"), col("second")
    return (
        fan_out(
            binned_starts, binned_intervals, ["index_id", "grid", "cell"], ["second"]
        )
        .filter(
            (first < second)
            & (second["start"] < first["end"])
            & (first["writer_id"] != second["writer_id"])
        )
        .select(
            "index_id",
            least(first["commit_id"], second["commit_id"]).alias("commit_id"),
            greatest(first["commit_id"], second["commit_id"]).alias("other_commit_id"),
            ((least(first["end"], second["end"]) - second["start"]) / 1e6).alias(
                "overlap_seconds"
            ),
        )
    )
