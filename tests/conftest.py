import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tideway import Output, local_session
from tideway.patterns.lookup import BROADCAST_BYTES_SETTING

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = local_session(memory="6g", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


@pytest.fixture
def salted_joins(spark) -> Iterator[None]:
    """Force salted joins by setting the lookup broadcast threshold to zero."""
    yield from _override_conf(spark, BROADCAST_BYTES_SETTING, "0")


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones would."""
    yield from _override_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
