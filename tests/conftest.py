"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ordermart.session import build_session, session_settings
from ordermart.warehouse import Warehouse
from tests.odd_marketplace import write_edge_case_marketplace
from tests.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with task retries, in a time zone with historical DST gaps at midnight."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast, partition coalescing and cross joins to mimic large-scale plans."""
    settings = {
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.isolated(spark)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_marketplace(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
