"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import importlib.util
import math
import os
import shutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexlake.sources.tables import SCHEMAS
from lexlake.storage.commits import CommitLog

if "TEST_DATA_DIR" not in os.environ:
    raise RuntimeError(
        "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    )
DATA_DIR = Path(os.environ["TEST_DATA_DIR"])

# Force large-scale execution plans on small inputs: no broadcast joins, and multiple tasks per stage.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_reference_sql(job: Callable) -> str | None:
    """Return the DuckDB reference query from the job's companion ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(sql: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame as a local relation, so scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def changes(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(
        spark,
        "seq bigint, op string, index_id string, doc_id bigint, title string, body string",
        rows,
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark, "index_id string, doc_id bigint, title string, body string", rows
    )


def queries(
    spark: SparkSession, index_id: str, texts: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame with one query per text and query IDs starting at 0."""
    rows = [(query_id, index_id, text) for query_id, text in enumerate(texts)]
    return table(spark, "query_id bigint, index_id string, query_text string", rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_metrics(
    df: DataFrame, node_prefix: str, metric: str, carrying: str = ""
) -> list[int]:
    """Execute ``df`` and return ``metric`` for each final plan node whose name starts with ``node_prefix``.

    ``carrying`` restricts the result to nodes whose output includes that column name.
    """

    def walk(plan) -> Iterator[int]:
        if (
            plan.nodeName().startswith(node_prefix)
            and carrying in plan.output().toString()
        ):
            yield plan.metrics().apply(metric).value()
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk(plan.plan())
        for child_index in range(plan.children().size()):
            yield from walk(plan.children().apply(child_index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter filled on exit with the block's ``rows_read`` (from files), ``rows_shuffled`` and ``bytes_written``."""
    jvm_context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield totals
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    stages = {}
    for job in filter(
        None,
        map(
            tracker.getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
        ),
    ):
        # Long-running sessions evict skipped stages immediately. Those ran no tasks, but all others must be counted.
        retained_stages = {
            stage_id: stage
            for stage_id in job.stageIds
            if (stage := _get_stage_or_none(status_store, stage_id)) is not None
        }
        n_complete = sum(
            stage.status().name() == "COMPLETE" for stage in retained_stages.values()
        )
        assert n_complete >= status_store.job(job.jobId).numCompletedStages()
        stages |= retained_stages
    for stage in stages.values():
        totals.update(
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_written=stage.outputBytes(),
        )


def get_commit_labels(spark: SparkSession, root: str) -> list[str]:
    return CommitLog(spark, root).labels()


def copy_with_truncated_logs(
    data_dir: str, target_dir: Path, log_names: list[str]
) -> str:
    """Copy the tables to ``target_dir``, truncating each named log to the first 10% of its rows."""
    shutil.copytree(data_dir, target_dir, dirs_exist_ok=True)
    for name in log_names:
        log_table = pq.read_table(target_dir / f"{name}.parquet")
        pq.write_table(
            log_table.slice(0, len(log_table) // 10), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def read_files_recursively(directory: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def _get_stage_or_none(status_store: JavaObject, stage_id: int) -> JavaObject | None:
    """Return the stage's last attempt or None, using a single lookup to avoid racing with background eviction."""
    try:
        return status_store.lastStageAttempt(stage_id)
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getName()
            != "java.util.NoSuchElementException"
        ):
            raise
        return None


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_values = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [exact_values, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
