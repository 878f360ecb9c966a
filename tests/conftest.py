import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.operators.skew import HOT_KEY_SETTING
from riskloom.session import build_session
from tests.builders import Workspace, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "riskloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # An offset of 5:45 exposes any result that depends on the session's time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path)


@pytest.fixture
def finely_split(spark) -> Iterator[None]:
    """Treat a key with over 20 rows as hot, and stop AQE from coalescing small shuffle partitions."""
    with settings(
        spark,
        {
            HOT_KEY_SETTING: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=[1000, 150, 20], ids=["no hot key", "hot keys", "hot hours"])
def any_layout(request, spark, finely_split) -> Iterator[None]:
    """Exercise each skew-handling strategy, assuming about 900 rows of which one key holds half."""
    with settings(spark, {HOT_KEY_SETTING: str(request.param)}):
        yield
