"""Fixtures for the shared local Spark session and the sample data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import write_tables
from tests.support import TINY_TASK_CONF, configured


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session with a non-UTC time zone, to expose expressions that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample data at each scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder of the sample data."
    )


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with hot keys and every kind of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("messy"), events=900)


@pytest.fixture(params=["whole", "split"])
def any_task_size(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test with the default config, and again with thresholds so low that a few rows count as a hot key."""
    with configured(spark, TINY_TASK_CONF if request.param == "split" else {}):
        yield
