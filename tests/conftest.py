"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillwatch.session import build_session
from tillwatch.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a deliberately non-UTC time zone, so every test checks time zone independence."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillwatch tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Return the path to the smallest landed dataset."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a landed dataset with every kind of data quality issue and enough fraud cases for training."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    """Create an empty data lake."""
    return Lake(str(tmp_path / "lake"))


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
