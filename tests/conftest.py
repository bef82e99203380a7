from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.skew import ROWS_PER_SPLIT_SETTING
from linkloom.session import build_session, session_settings
from linkloom.sources.versioned import ROWS_PER_PART_SETTING
from tests.made_up import arrow_table, odd_wiki, write_wiki

# These settings force small test inputs through the same code paths as a hot key with billions of rows.
LARGE_INPUT_CONF = {
    ROWS_PER_SPLIT_SETTING: "4",
    ROWS_PER_PART_SETTING: "15",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("linkloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_wiki(tmp_path_factory.mktemp("odd-wiki"), **odd_wiki())


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples or dictionaries."""
    return lambda rows, schema: spark.createDataFrame(arrow_table(list(rows), schema))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield
