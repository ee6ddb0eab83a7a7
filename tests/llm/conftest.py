"""Shared fixtures for the corpus tests. All text in these tests is synthetic."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.llm import bloom
from frostline.operators import placement


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
        fields = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
        )

    return create_df


@pytest.fixture(scope="session")
def docs(table) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a DataFrame factory for (doc_id, text, lang, source) tuples. ``lang`` and ``source`` are optional."""
    return lambda rows=(): table(
        "doc_id bigint, text string, lang string, source string", rows
    ).coalesce(2)


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def beyond_broadcast(spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
    """Force large-corpus query plans by disabling broadcast joins and undersizing Bloom filters."""
    monkeypatch.setattr(placement, "BROADCAST_ROW_BYTES", 0)
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default and the large-corpus query plans."""
    if request.param == "large":
        request.getfixturevalue("beyond_broadcast")
