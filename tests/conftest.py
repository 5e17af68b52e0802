"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tests.support import write_dataset
from ticketlake.session import build_session
from ticketlake.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a daylight saving time zone, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Test tables are tiny, so large memory pages and full JIT compilation only add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseSerialGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
        ),
        "spark.driver.memory": "3g",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample datasets, one per scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled_data(tmp_path_factory):
    """Write a small dataset with nulls, duplicates, ties and boundary values."""
    return write_dataset(
        tmp_path_factory.mktemp("tangled"), made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
