import json
import re
import tracemalloc
from dataclasses import replace
from itertools import compress

import numpy as np
import pytest
from pyspark.sql.functions import expr

from frostline.models import features, params
from frostline.operators.norms import compute_seasonal_norm
from frostline.runtime import checkpoint
from frostline.settings import DEFAULT_SETTINGS, Settings
from frostline.sources import tables
from tests.building import make_daily_facts, values, generate_weather_facts
from tests.comparing import assert_same_rows

TWO_DAY_HORIZON_SETTINGS = Settings(horizon=2)


@pytest.fixture(scope="module")
def days(frame):
    """Build daily facts with years of training data for station A, six cold weeks for 'winter', and none for 'young'."""
    stations = [("A", "2014-01-01"), ("winter", "2018-11-15"), ("young", "2022-12-01")]
    facts = [
        fact
        for seed, (station, start) in enumerate(stations)
        for fact in generate_weather_facts(station, start, "2022-12-31", seed)
    ]
    return checkpoint(frame(tables.DAILY_FACTS, facts))


def build_horizon_examples(facts_df):
    return features.horizon_examples(
        features.dense_history(facts_df),
        compute_seasonal_norm(facts_df, DEFAULT_SETTINGS.validation_from),
        DEFAULT_SETTINGS,
    )


def test_lags_and_labels_are_offset_by_days_not_rows(frame):
    examples_df = build_horizon_examples(
        frame(tables.DAILY_FACTS, make_daily_facts("2018-12-29", [1, 2, None, 4]))
    )
    assert values(
        examples_df,
        "obs_date",
        "horizon",
        "split",
        "label",
        "temp_0",
        "temp_1",
        "mean_3",
        "norm_target",
    ) == [
        ("2018-12-29", 1, "train", 2, 1, None, 1.0, 1.5),
        ("2018-12-29", 3, "validation", 4, 1, None, 1.0, 1.5),
        ("2018-12-30", 2, "validation", 4, 2, 1, 1.5, 1.5),
        ("2018-12-31", 1, "validation", 4, None, 2, 1.5, 1.5),
    ]


def test_features_do_not_leak_future_data(days):
    def build_features_up_to_cutoff(facts_df):
        return (
            build_horizon_examples(facts_df)
            .filter("obs_date <= '2020-06-01'")
            .drop("label")
        )

    perturbed_df = days.withColumn(
        "temp_mean", expr("temp_mean + if(obs_date > '2020-06-01', 25, 0)")
    )
    assert_same_rows(
        build_features_up_to_cutoff(perturbed_df),
        build_features_up_to_cutoff(days),
        tolerance=0,
    )


def reference_tree_predictions(x, y, depth, min_rows):
    """Return the predictions of a regression tree fitted by exhaustive split search."""
    splits = [
        x[:, column] <= threshold
        for column in range(x.shape[1])
        for threshold in np.unique(x[:, column])
    ]
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_rows]
    predictions = np.full(len(y), y.mean())
    if depth and splits:
        left = min(
            splits,
            key=lambda left: y[left].var() * left.sum()
            + y[~left].var() * (~left).sum(),
        )
        for mask in (left, ~left):
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], depth - 1, min_rows
            )
    return predictions


def test_model_params_default_individually_and_malformed_params_are_stale(frame):
    raw_params = [
        "",
        "[]",
        '{"models": {"ridge": {"alpha": 3}, "boosted": {"n_estimators": {"2": 50}}}}',
    ]
    runs = [
        {"station_id": str(index), "params": params_json}
        for index, params_json in enumerate(raw_params)
    ]
    runs = frame(
        tables.MODEL_RUNS,
        [*runs, runs[2] | {"params": "{}", "status": "failed"}],
        kind="evaluate",
        status="success",
    )
    resolved_df = params.model_params(
        runs.select("station_id").distinct(), runs, TWO_DAY_HORIZON_SETTINGS
    )
    assert values(
        resolved_df, "ridge_alpha", "num_leaves", "trees", "is_stale", by="station_id"
    ) == [
        (10, 15, [400, 400], True),
        (10, 15, [400, 400], True),
        (3, 15, [400, 50], True),
    ]
