from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pairscope.runtime.session import create_session
from tests.helpers import BROADCAST_THRESHOLD_SETTING, session_settings
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Start Spark in a temp directory so Python workers cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = create_session(
            "tests", 4, {"spark.stage.maxConsecutiveAttempts": "20"}
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables."""
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "-1"}):
        yield
