"""Shared fixtures: a small session-scoped SparkSession and the test directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablegate.operators.skew import HOT_GROUP_ROWS_SETTING
from tablegate.session import SMALL_BYTES_SETTING, get_session
from tablegate.sources.csv_reader import WHOLE_FILE_BYTES_SETTING
from tablegate.sources.scratch import CHECKPOINT_SETTING
from tablegate.sources.store import Store
from tests.support import configured

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
JVM_FAST_COMPILE_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=300m"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.001", help="the folder in TEST_DATA_DIR to use"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": JVM_FAST_COMPILE_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--tables')}"


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: no broadcast joins, sliced windows and split files."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        SMALL_BYTES_SETTING: "0",
        HOT_GROUP_ROWS_SETTING: "0",
        WHOLE_FILE_BYTES_SETTING: "0",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
