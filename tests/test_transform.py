import pytest

from frostline.layers import LandedLayers
from frostline.operators.operations import get_recent_transform_runs
from frostline.queries.context import RuleViolationError
from frostline.queries.core import weather_code_dim
from frostline.settings import PartitionLayout
from frostline.sources import tables
from frostline.sources.warehouse import Warehouse
from tests.building import WEATHER_CODE_ROWS, NOW, append_to_bundle, values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, tmp_path, PartitionLayout(station_buckets=4, period_months=1)
    )


def test_duplicate_weather_codes_block_publishing(spark, tmp_path, warehouse):
    append_to_bundle(tmp_path, tables.WEATHER_CODES, WEATHER_CODE_ROWS * 2)
    with pytest.raises(RuleViolationError, match="twice"):
        weather_code_dim(spark, tmp_path, warehouse.root)
    assert not warehouse.holds(tables.CODE_DIM)


def test_using_rejects_unknown_relation_names(spark, warehouse):
    with pytest.raises(ValueError, match="daily_fats"):
        LandedLayers(warehouse, NOW).using(daily_fats=spark.range(1))
