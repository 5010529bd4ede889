"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_flora


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # These settings only reduce the overhead of running many small jobs.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def damaged_tables() -> str:
    """Return the path of the optional dataset with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    if not Path(get_test_data_path("odd")).is_dir():
        pytest.skip("the data folder has no tables named odd")
    return get_test_data_path("odd")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return odd_flora.write(tmp_path_factory.mktemp("odd"), odd_flora.generate_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write a dataset in which only the lookup tables have rows, and return its path."""
    tables = {
        name: (
            table
            if name in ("state_list", "state_names", "nation")
            else table.slice(0, 0)
        )
        for name, table in odd_flora.generate_tables().items()
    }
    return odd_flora.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)
