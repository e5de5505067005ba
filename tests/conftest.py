import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import small_fleet
from wearline.operators.skew import MIN_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Exercise large-table code paths with a few hundred rows: skew splitting, tiny Arrow batches, no auto-broadcast joins.
LARGE_SCALE_CONF = {
    MIN_ROWS_SETTING: 2,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd-fleet"))
    small_fleet.write_tables(data_dir, small_fleet.make_edge_case_tables())
    return data_dir
