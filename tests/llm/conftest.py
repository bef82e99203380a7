from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.lookups import HEAD_KEYS_SETTING
from linkloom.session import session_settings
from tests.conftest import LARGE_INPUT_CONF
from tests.llm.made_up import documents, make_edge_case_texts, add_input_noise


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return make_edge_case_texts()


@pytest.fixture
def odd_docs(spark: SparkSession, texts: dict) -> DataFrame:
    return add_input_noise(documents(spark, texts))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, {})


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force nearly all keys through salted joins, and split each task's input into many Arrow batches."""
    overrides = {
        HEAD_KEYS_SETTING: "40",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, LARGE_INPUT_CONF | overrides):
        yield
