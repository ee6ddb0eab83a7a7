"""Shared fixtures for the local Spark session and test data."""

from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from frostline.runtime import build_session
from tests import building
from tests.comparing import DuckDBReference, get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return ``building.frame`` bound to the shared Spark session."""
    return partial(building.frame, spark)


@pytest.fixture(scope="session")
def snapshot_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture
def statements(snapshot_dir: str) -> DuckDBReference:
    return DuckDBReference(snapshot_dir)
