from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayside.session import create_session
from tests.unruly import write_dirty_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session that retries tasks once and uses a non-UTC zone to expose time zone bugs."""
    session = create_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to sample tables with realistic volumes and patterns."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    """Path to a 10x larger sample, big enough to check the models against their thresholds."""
    return _get_test_data_dir("sf0.1")


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def unruly_data(tmp_path_factory) -> str:
    """Path to small tables and feeds with many dirty rows and edge cases."""
    return write_dirty_data(tmp_path_factory.mktemp("unruly"), seed=1)
