"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dockcast import build_session
from dockcast.session import session_settings
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.support import DST_TIMEZONE_CONF, NO_BROADCAST_CONF


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession tuned for running many small jobs."""
    settings = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def daylight_saving(spark) -> Iterator[None]:
    with session_settings(spark, DST_TIMEZONE_CONF):
        yield


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
