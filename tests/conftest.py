"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import build_session
from playmart.storage.warehouse import Warehouse
from tests.awkward import write_edge_case_snapshot
from tests.settings import TEST_SPARK_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = TEST_SPARK_CONF | {
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a sample snapshot with edge-case rows added and return its path."""
    output_dir = tmp_path_factory.mktemp("snapshot")
    write_edge_case_snapshot(output_dir, data_root / "sf0.01")
    return str(output_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)
