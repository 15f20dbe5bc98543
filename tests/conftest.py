"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from spark_valuation.operators.bounded import small_table
from spark_valuation.session import get_session
from spark_valuation.storage import OutputFolder
from tests import variants


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", conf)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from records and a DDL schema."""
    return partial(small_table, spark)


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    return variants.write_edge_case_dataset(
        data_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return variants.write_without_sales(small_dir, tmp_path_factory.mktemp("empty"))
