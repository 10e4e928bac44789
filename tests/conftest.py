"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorebook.plans.season import Season
from scorebook.session import build_session
from scorebook.sources.raw_tables import read_season
from scorebook.sources.warehouse import Warehouse
from tests import unruly_season, worked_example
from tests.support import make_season


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone far from UTC, to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample seasons ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """A realistic season of about 700 games."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small season of dirty data, with many nulls, duplicates, stale snapshots and malformed files."""
    data_dir = tmp_path_factory.mktemp("unruly")
    unruly_season.write(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    unruly_season.write(data_dir, seed=1, games=0, feeds=0)
    return str(data_dir)


@pytest.fixture
def unruly(spark: SparkSession, unruly_dir: str) -> Season:
    return read_season(spark, unruly_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def example(spark: SparkSession) -> Season:
    return make_season(spark, *worked_example.SOURCE_ROWS)
