"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stratiform.session import build_session
from tests.odd_rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session that uses a daylight saving time zone to catch time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample tables, with one subdirectory per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """A directory of sample tables large enough to train models on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of the smallest sample tables with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"), data_root / "sf0.001", keep_samples=True
    )


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of tables containing only edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), data_root / "sf0.001", keep_samples=False
    )


@pytest.fixture
def database() -> str:
    """A unique name for a database that does not exist yet."""
    return f"test_{uuid.uuid4().hex}"
