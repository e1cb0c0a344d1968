"""Shared fixtures: one local Spark session for the suite and a fresh warehouse per test."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayside.streaming.run import StreamRun
from quayside.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session with a large, fractional-hour UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config(
            "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("default-warehouse"))
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def db() -> str:
    """Return a unique namespace name for each test."""
    return f"db_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), drain=True)
