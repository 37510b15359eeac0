"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from aerowake.anomaly.forest import Model
from aerowake.anomaly.store import ModelStore
from aerowake.session import build_session, session_defaults
from aerowake.workspace import SMALL_TABLE_BYTES_KEY
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session with a fractional-hour UTC offset, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The tables are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Dataset with half a day of realistic flight traffic."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with a tenth of the traffic in ``sample_dir``."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Small dataset with nulls, ties, duplicates, malformed records and boundary values."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Dataset with stored models and empty input tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), small_dir, empty=True)


@pytest.fixture(scope="session")
def model(spark: SparkSession, small_dir: str) -> Model:
    return ModelStore(spark, small_dir).required()


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Set the small-table threshold to zero to force the large-table strategies."""
    with session_defaults(spark, {SMALL_TABLE_BYTES_KEY: "0"}):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-table and large-table strategies."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
