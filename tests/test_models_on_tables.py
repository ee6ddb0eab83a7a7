"""Test trained models on the test tables: ridge against a brute-force reference, boosted trees on held-out accuracy."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from frostline.models.features import FEATURES, MEASURES
from frostline.queries import modelling, sql
from frostline.sources import tables
from frostline.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import HORIZONS
from tests.building import values
from tests.comparing import DuckDBReference, assert_same_rows


@pytest.fixture(scope="module")
def histories(snapshot_dir):
    return dict(brute_force.iter_station_histories(DuckDBReference(snapshot_dir)))


@pytest.fixture(scope="module")
def validation_errors(histories):
    return {
        station: brute_force.compute_validation_errors(history)
        for station, history in histories.items()
    }


@pytest.fixture(scope="module")
def baselines(snapshot_dir):
    return DuckDBReference(snapshot_dir).result("baseline_backtest")


def compute_pooled_mae(metrics, model, split):
    """Return a model's MAE per horizon across all stations, weighted by sample count."""
    rows = metrics[(metrics["model_code"] == model) & (metrics["split"] == split)]
    return (rows["mae"] * rows["n"]).groupby(rows["horizon"]).sum() / rows.groupby(
        "horizon"
    )["n"].sum()


def assert_beats_persistence(test_mae, baselines):
    assert (
        test_mae[1]
        < compute_pooled_mae(baselines.to_pandas(), "climatology", "test")[1]
    )
    assert (
        test_mae.mean()
        < compute_pooled_mae(baselines.to_pandas(), "persistence", "test").mean()
    )


def read_stored_params(spark, warehouse_dir):
    runs_df = (
        Warehouse(spark, warehouse_dir)
        .read(tables.MODEL_RUNS)
        .where("status = 'success'")
    )
    return {
        station: json.loads(params_json)
        for station, params_json in values(runs_df, "station_id", "params")
    }


def test_approximate_medians_are_within_one_percent_rank_error(spark, statements):
    history_pdf = (
        statements.result("dense_history")
        .to_pandas(date_as_object=False)
        .query("obs_date < '2022-01-01'")
    )
    medians = modelling.approximate_feature_medians(spark, statements.folder).collect()
    assert len(medians) == history_pdf["station_id"].nunique() * len(MEASURES)
    for station, measure, count, median in medians:
        non_null_values = history_pdf.loc[
            history_pdf["station_id"] == station, measure
        ].dropna()
        assert count == len(non_null_values)
        assert (
            max((non_null_values < median).sum(), (non_null_values > median).sum())
            <= 0.51 * count
            if count
            else median == 0
        )


def test_ridge_predictions_match_brute_force(spark, snapshot_dir, histories):
    expected_pdf = pd.concat(
        {
            (station, horizon): brute_force.backtest_ridge(
                history, "test", horizon, 10
            )[0]
            for station, history in histories.items()
            for horizon in HORIZONS
        },
        names=["station_id", "horizon", "target_date"],
    )
    assert_same_rows(
        modelling.ridge_forecast(spark, snapshot_dir),
        pa.Table.from_pandas(expected_pdf.reset_index()),
        1e-7,
    )


def test_ridge_importance_matches_brute_force_and_is_stored(
    spark, snapshot_dir, histories, tmp_path
):
    importance_pdf = (
        modelling.ridge_feature_importance(spark, snapshot_dir, tmp_path)
        .toPandas()
        .sort_values("place")
    )
    stored_params = read_stored_params(spark, tmp_path)
    for station, history in histories.items():
        weights_by_horizon = [
            brute_force.backtest_ridge(history, "test", horizon, 10)[1]
            for horizon in HORIZONS
        ]
        mean_weights = sum(weights_by_horizon) / len(weights_by_horizon)
        top_weights = mean_weights.sort_values(key=abs, ascending=False).head(10)
        station_pdf = importance_pdf[importance_pdf["station_id"] == station]
        assert list(station_pdf["feature"]) == list(top_weights.index)
        np.testing.assert_allclose(station_pdf["importance"], top_weights, atol=1e-7)
        assert [
            entry["importance"]
            for entry in stored_params[station]["importance"]["ridge"]
        ] == list(top_weights.round(4))


def test_tuned_ridge_alpha_matches_brute_force_and_is_stored(
    spark, snapshot_dir, validation_errors, tmp_path
):
    trials = modelling.tune_ridge(spark, snapshot_dir, tmp_path).collect()
    best_alphas = {
        station: min(errors, key=errors.get)
        for station, errors in validation_errors.items()
    }
    assert len(trials) == 4 * len(best_alphas)
    for trial in trials:
        assert trial.mean_mae == pytest.approx(
            validation_errors[trial.station_id][trial.alpha], abs=1e-12
        )
        assert trial.chosen == (trial.alpha == best_alphas[trial.station_id])
    assert {
        station: run["models"]["ridge"]["alpha"]
        for station, run in read_stored_params(spark, tmp_path).items()
    } == best_alphas


def test_boosted_predictions_beat_baselines(spark, snapshot_dir, histories, baselines):
    forecast_pdf = modelling.boosted_forecast(spark, snapshot_dir).toPandas()
    test_day_count = sum(
        history.loc["2022":, "temp_mean"].count() for history in histories.values()
    )
    assert (
        len(forecast_pdf) == len(HORIZONS) * test_day_count
        and np.isfinite(forecast_pdf["prediction"]).all()
    )
    assert_beats_persistence(
        (forecast_pdf["prediction"] - forecast_pdf["actual"])
        .abs()
        .groupby(forecast_pdf["horizon"])
        .mean(),
        baselines,
    )


def test_boosted_tuning_stores_best_tree_size_and_beats_climatology(
    spark, snapshot_dir, histories, baselines, tmp_path
):
    trials_pdf = (
        modelling.tune_boosted(spark, snapshot_dir, tmp_path)
        .toPandas()
        .sort_values("horizon")
    )
    stored_params = read_stored_params(spark, tmp_path)
    assert (
        len(trials_pdf) == 3 * len(HORIZONS) * len(histories)
        and trials_pdf["trees"].between(1, 3000).all()
    )
    for station, station_pdf in trials_pdf.groupby("station_id"):
        best_num_leaves = (
            station_pdf.groupby("num_leaves")["mae"].sum().round(3).idxmin()
        )
        assert list(station_pdf["chosen"]) == list(
            station_pdf["num_leaves"] == best_num_leaves
        )
        boosted_params = stored_params[station]["models"]["boosted"]
        assert (
            boosted_params["num_leaves"],
            list(boosted_params["n_estimators"].values()),
        ) == (best_num_leaves, list(station_pdf.query("chosen")["trees"]))
    chosen_pdf = trials_pdf.query("chosen and horizon == 1")
    climatology_mae = compute_pooled_mae(
        baselines.to_pandas(), "climatology", "validation"
    )
    assert np.average(chosen_pdf["mae"], weights=chosen_pdf["n"]) < climatology_mae[1]


def test_boosted_importance_is_normalised_and_ranks_top_ten_features(
    spark, snapshot_dir, histories
):
    importance_pdf = (
        modelling.boosted_feature_importance(spark, snapshot_dir)
        .toPandas()
        .sort_values("place")
    )
    assert set(importance_pdf["station_id"]) == set(histories)
    for _, station_pdf in importance_pdf.groupby("station_id"):
        assert (
            list(station_pdf["place"]) == list(range(1, 11))
            and len(set(station_pdf["feature"]) & set(FEATURES)) == 10
        )
        assert (
            station_pdf["importance"].is_monotonic_decreasing
            and 10 / len(FEATURES) <= station_pdf["importance"].sum() <= 1.001
        )
