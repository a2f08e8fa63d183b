"""Built-in jobs that run on a directory containing the tables defined in ``lexlake.sources.tables``.

A job is a function ``(spark, data_dir, ...)`` that returns its result as a DataFrame. Jobs that persist data
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``*_sql`` module with reference queries in plain DuckDB SQL, which the tests compare the jobs against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from lexlake.jobs import (
    behaviour,
    files,
    history,
    indexing,
    learning,
    lifecycle,
    matching,
    ranking,
    streams,
)

JOB_MODULES = (
    indexing,
    lifecycle,
    ranking,
    matching,
    history,
    behaviour,
    files,
    streams,
    learning,
)


def collect_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
