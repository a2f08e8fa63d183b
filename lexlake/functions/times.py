"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and shift
values around daylight saving transitions. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, hour, lit, make_dt_interval


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 1e6


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def start_of_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
