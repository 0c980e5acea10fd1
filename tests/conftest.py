from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_shop
from tests.support import settings, write_shop
from tillroll.operators.skew import HOT_KEY_ROWS_SETTING
from tillroll.sources.layer import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Root directory of the generated tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(test_data) -> Path:
    """Directory of generated shop tables with about 8,000 order lines."""
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def generated_large(test_data) -> Path:
    """Directory of generated shop tables with about 80,000 order lines."""
    return test_data / "sf0.1"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Path:
    return write_shop(tmp_path_factory.mktemp("odd"), **generate_edge_case_shop(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop_with(tmp_path_factory):
    """Factory that writes a shop dataset containing only the given rows and returns its path."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def hot_from_three_rows(spark):
    """Lower the hot-key threshold to three rows so that small inputs exercise skew handling."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        yield


@pytest.fixture
def daylight_saving(spark):
    """Use a session time zone in which some edge-case shop timestamps fall in a DST gap."""
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield
