from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lexlake import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import DATA_DIR, LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # Disable the optimizing JIT compiler, which does not pay off for the many short queries in the tests.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Return a session that uses large-data query plans for small tables, in a time zone with daylight saving time."""
    session = spark.newSession()
    for name, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
