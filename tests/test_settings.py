from datetime import UTC, date, datetime

import pytest

from frostline import Boosting, Settings


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"time_zone": "Nowhere/Town"}, "time zone"),
        ({"heating_days": 0}, "heating_days"),
        ({"horizon": 15}, "horizon"),
        ({"grid_overlap_days": 61}, "grid_overlap_days"),
        ({"norm_from_year": 2021}, "norm period"),
        ({"bias_to": date(2019, 1, 1)}, "leaks"),
        ({"test_from": date(2019, 1, 1)}, "ascend"),
        ({"alpha_candidates": (0.0,)}, "positive"),
    ],
)
def test_rejects_invalid_settings(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**changes)


def test_boosting_requires_at_least_two_leaves():
    with pytest.raises(ValueError, match="two leaves"):
        Boosting(leaf_candidates=(1, 7))


def test_today_returns_local_date():
    assert Settings().today(datetime(2023, 2, 10, 21, tzinfo=UTC)) == date(2023, 2, 11)
    with pytest.raises(ValueError, match="time zone"):
        Settings().today(datetime(2023, 2, 10))


def test_from_toml_overrides_only_specified_keys(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "heating_days = 3\ntest_from = 2021-01-01\n[boosting]\nleaf_candidates = [7, 15]\n"
    )
    expected = Settings(
        heating_days=3,
        test_from=date(2021, 1, 1),
        boosting=Boosting(leaf_candidates=(7, 15)),
    )
    assert Settings.from_toml(config_path) == expected
