"""Shared fixtures for the SparkSession and source table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.messy import generate_messy_tables
from tests.support.receivers import RequestRecorder
from tests.support.rows import write_sources
from tests.support.worked_example import build_example_tables
from vouchline.session import get_spark_session
from vouchline.sources.folders import Folder
from vouchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a SparkSession with a large UTC offset and DST to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_spark_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("example"), build_example_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path_factory) -> RequestRecorder:
    return RequestRecorder(tmp_path_factory.mktemp("inbox"))
