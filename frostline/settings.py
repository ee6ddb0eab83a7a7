"""Business parameters of the warehouse. Jobs take the current time as an argument and never read the system clock."""

import re
import tomllib
from dataclasses import astuple, dataclass
from datetime import date, datetime
from math import ceil
from typing import Self
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

OWN_MODELS = ("persistence", "climatology", "ridge", "boosted")
PROVIDER, POOLED = "provider", "pooled"

_CODE_PATTERN = re.compile("[a-z][a-z0-9_]*")


def _check_requirements(requirements: dict[str, bool]) -> None:
    errors = [message for message, is_met in requirements.items() if not is_met]
    if errors:
        raise ValueError("; ".join(errors))


def _freeze_lists(values: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }


def _is_time_zone(name: str) -> bool:
    try:
        ZoneInfo(name)
    except (ZoneInfoNotFoundError, ValueError):
        return False
    return True


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees. The first three are the defaults for untuned stations.

    Features are discretized into ``bins`` quantile bins. A tree grows level-wise until it reaches its leaf limit, has
    no splits left, or reaches ``max_depth``, which defaults to the depth of a balanced tree with that many leaves.
    """

    num_leaves: int = 15
    learning_rate: float = 0.03
    trees: int = 400
    min_leaf_rows: int = 20
    bins: int = 32
    max_depth: int | None = None
    sample_share: float = 0.8
    seed: int = 42
    leaf_candidates: tuple[int, ...] = (7, 15, 31)
    max_trees: int = 3000
    patience: int = 100

    def __post_init__(self) -> None:
        _check_requirements(
            {
                "a tree needs at least two leaves": min(
                    (self.num_leaves, *self.leaf_candidates)
                )
                >= 2,
                "leaf_candidates must not be empty": bool(self.leaf_candidates),
                "bins must be at least 2": self.bins >= 2,
                "max_depth must be at least 1": self.max_depth is None
                or self.max_depth >= 1,
                "learning_rate must lie in (0, 1]": 0 < self.learning_rate <= 1,
                "sample_share must lie in (0, 1]": 0 < self.sample_share <= 1,
                "counts must be positive": min(
                    self.trees, self.max_trees, self.patience, self.min_leaf_rows
                )
                >= 1,
            }
        )


@dataclass(frozen=True)
class PooledBoostingConfig:
    """Hyperparameters for the gradient-boosted model shared by all stations.

    Training stops when a tree's relative improvement in validation squared error is below ``tolerance``, or at
    ``max_trees``. Each tree level scans the data of all stations, so the defaults use few trees and a high learning rate.
    """

    max_depth: int = 4
    learning_rate: float = 0.3
    max_trees: int = 200
    tolerance: float = 0.002
    min_leaf_rows: int = 20
    bins: int = 32
    seed: int = 42  # logged with the run; training uses no random sampling

    def __post_init__(self) -> None:
        _check_requirements(
            {
                "learning_rate must lie in (0, 1]": 0 < self.learning_rate <= 1,
                "tolerance must not be negative": self.tolerance >= 0,
                "bins must be at least 2": self.bins >= 2,
                "counts must be positive": min(
                    self.max_depth, self.max_trees, self.min_leaf_rows
                )
                >= 1,
            }
        )


@dataclass(frozen=True)
class PartitionLayout:
    """Partition sizing for large tables. Updates rewrite whole partitions, each one period of one station bucket."""

    station_buckets: int
    period_months: int

    def __post_init__(self) -> None:
        _check_requirements(
            {
                "station_buckets and period_months must be positive": min(astuple(self))
                >= 1
            }
        )

    @classmethod
    def sized_for(
        cls,
        num_stations: int,
        days_per_partition: int = 2_000_000,
        max_months: int = 60,
    ) -> Self:
        """Cap partitions at roughly ``days_per_partition`` station-days, shortening periods before adding buckets."""
        station_days_per_month = 31 * max(num_stations, 1)
        return cls(
            ceil(station_days_per_month / days_per_partition),
            min(max(days_per_partition // station_days_per_month, 1), max_months),
        )


@dataclass(frozen=True)
class Settings:
    """Thresholds, periods and model defaults, shared by all stations. Temperatures are in degrees Celsius."""

    time_zone: str = "Etc/GMT-3"  # UTC+3: the sign of the Etc zones is inverted
    history_start: date = date(1991, 1, 1)
    grid_overlap_days: int = 10
    station_overlap_days: int = 30
    model_tag: str = "nwp_model"

    heating_threshold: float = 8.0
    heating_days: int = 5
    ice_threshold: float = 0.0

    norm_from_year: int = 1991
    norm_to_year: int = 2020
    bias_from: date = date(1991, 1, 1)
    bias_to: date = date(2018, 12, 31)

    models: tuple[str, ...] = OWN_MODELS
    added_models: tuple[
        "Model", ...
    ] = ()  # custom models, which can then be listed in ``models``
    horizon: int = 7
    validation_from: date = date(2019, 1, 1)
    test_from: date = date(2022, 1, 1)
    min_split_rows: int = 30
    ridge_alpha: float = 10.0
    alpha_candidates: tuple[float, ...] = (1.0, 10.0, 100.0, 1000.0)
    boosting: Boosting = Boosting()
    pooling: PooledBoostingConfig = PooledBoostingConfig()

    layout: PartitionLayout | None = (
        None  # by default, sized from the station count when a table is first written
    )

    def __post_init__(self) -> None:
        model_codes = (*OWN_MODELS, *(model.code for model in self.added_models))
        _check_requirements(
            {
                f"unknown time zone {self.time_zone!r}": _is_time_zone(self.time_zone),
                "grid_overlap_days must lie in 0..60": 0
                <= self.grid_overlap_days
                <= 60,
                "station_overlap_days must lie in 0..366": 0
                <= self.station_overlap_days
                <= 366,
                "heating_days must lie in 1..30": 1 <= self.heating_days <= 30,
                f"models must be some of {', '.join(model_codes)}, each once": (
                    0 < len(self.models) == len(set(self.models) & set(model_codes))
                ),
                "an added model needs a code of its own, in lower-case letters, digits and underscores": (
                    len({*model_codes, PROVIDER, POOLED}) == len(model_codes) + 2
                    and all(map(_CODE_PATTERN.fullmatch, model_codes))
                ),
                "horizon must lie in 1..14": 1 <= self.horizon <= 14,
                "the norm period is reversed": self.norm_from_year <= self.norm_to_year,
                "the bias period is reversed": self.bias_from <= self.bias_to,
                "the bias period must end before validation_from, or it leaks into the scores": (
                    self.bias_to < self.validation_from
                ),
                "history_start, validation_from and test_from must ascend": (
                    self.history_start < self.validation_from < self.test_from
                ),
                "alpha_candidates must not be empty": bool(self.alpha_candidates),
                "ridge penalties must be positive": min(
                    (self.ridge_alpha, *self.alpha_candidates)
                )
                > 0,
            }
        )

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Load settings from a TOML file, overriding the defaults. Each nested config is a TOML table."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        config_classes = {
            "boosting": Boosting,
            "pooling": PooledBoostingConfig,
            "layout": PartitionLayout,
        }
        nested_configs = {
            name: config_cls(**_freeze_lists(overrides[name]))
            for name, config_cls in config_classes.items()
            if name in overrides
        }
        return cls(**_freeze_lists(overrides) | nested_configs)

    @property
    def of_transform(self) -> str:
        """The settings that affect the transformed tables, serialized as a string."""
        field_names = """time_zone history_start model_tag heating_threshold heating_days ice_threshold norm_from_year
            norm_to_year bias_from bias_to horizon"""
        return ", ".join(
            f"{name}={getattr(self, name)}" for name in field_names.split()
        )

    @property
    def horizons(self) -> range:
        """The forecast horizons of the in-house models, in days."""
        return range(1, self.horizon + 1)

    def today(self, now: datetime) -> date:
        """Return the date of ``now`` in the configured time zone."""
        if now.tzinfo is None:
            raise ValueError("now must carry a time zone")
        return now.astimezone(ZoneInfo(self.time_zone)).date()


DEFAULT_SETTINGS = Settings()
