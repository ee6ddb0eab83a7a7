"""Tests for the pooled model, which is shared by all stations and evaluated on held-out days."""

import json

import pytest
from frostline.settings import PooledBoostingConfig, Settings
from tests.building import values, generate_weather_facts

SMALL_MODEL_SETTINGS = Settings(
    horizon=1, pooling=PooledBoostingConfig(max_depth=3, max_trees=4)
)
SHORT_HISTORY_FACTS = generate_weather_facts("young", "2022-12-01", "2022-12-31", 1)


def test_pooled_config_rejects_zero_learning_rate():
    with pytest.raises(ValueError, match="learning_rate"):
        PooledBoostingConfig(learning_rate=0)
