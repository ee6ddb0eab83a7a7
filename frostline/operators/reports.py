"""Read-only reporting views over the marts, supporting heating and road treatment decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.functions.numbers import exact_average, round_measure
from frostline.operators.decisions import get_latest_station_days
from frostline.operators.forecasts import IS_PROVIDER
from frostline.operators.rows import summarise, top_n_per_key
from frostline.settings import OWN_MODELS, PROVIDER, Settings
from frostline.sources.tables import DAY_KEY


def get_recent_days(mart: DataFrame, count: int = 7) -> DataFrame:
    """Return each station's recent observations alongside the norm; ``recency`` 1 is the latest."""
    return top_n_per_key(
        mart, ["station_id"], "obs_date DESC", count, "recency"
    ).selectExpr(
        *DAY_KEY,
        "recency",
        "temp_mean",
        "temp_norm",
        "temp_anomaly",
        "temp_source",
        "cold_streak_days",
        "heating_condition_met",
        "precip_mm",
        "weather_description",
    )


def build_timeline(
    mart: DataFrame,
    forecasts: DataFrame,
    settings: Settings,
    lookback_days: int = 14,
    models: Sequence[str] = (PROVIDER, "boosted"),
) -> DataFrame:
    """Combine recent observations, norms and selected forecasts into a long-format series per station for charting."""
    last_dates = summarise(mart, ["station_id"], "max(obs_date) AS last_date")
    observed = (
        mart.selectExpr(
            "*", "max(obs_date) OVER (PARTITION BY station_id) AS last_date"
        )
        .filter(f"obs_date > last_date - {lookback_days}")
        .selectExpr(
            "station_id",
            "obs_date AS series_date",
            "stack(2, 'actual', temp_mean, 'norm', temp_norm) AS (series, value)",
        )
    )
    predicted = (
        forecasts.filter(f"model_code IN ({sql_literal_list(models)})")
        .join(last_dates, "station_id")
        .filter(f"datediff(target_date, last_date) BETWEEN 1 AND {settings.horizon}")
        .selectExpr(
            "station_id",
            "target_date AS series_date",
            "model_code AS series",
            "temp_mean AS value",
        )
    )
    return observed.unionByName(predicted)


def compare_forecasts(
    forecasts: DataFrame, models: Sequence[str] = (PROVIDER, *OWN_MODELS)
) -> DataFrame:
    """Pivot the latest mean temperature forecasts into one column per model."""
    return summarise(
        forecasts.filter(f"model_code IN ({sql_literal_list(models)})"),
        ["station_id", "target_date"],
        *(
            f"max(temp_mean) FILTER (WHERE model_code = {sql_literal(model)}) AS `{model}`"
            for model in models
        ),
    )


def compute_live_accuracy(errors: DataFrame) -> DataFrame:
    """Compute the mean absolute error of issued forecasts per station and model."""
    mae = round_measure(exact_average("abs_error"), 2)
    return summarise(
        errors, ["station_id", "model_code"], "count(*) AS n", f"{mae} AS mae"
    )


def pivot_mae_by_horizon(
    metrics: DataFrame, settings: Settings, split: str = "test"
) -> DataFrame:
    """Pivot each model's backtest MAE into one column per horizon, with unweighted averages across horizons."""
    return summarise(
        metrics.filter(f"split = {sql_literal(split)}"),
        ["station_id", "model_code"],
        *(
            f"max(mae) FILTER (WHERE horizon = {horizon}) AS mae_{horizon}"
            for horizon in settings.horizons
        ),
        f"CAST({exact_average('mae')} AS double) AS mean_mae",
        f"CAST({exact_average('threshold_accuracy')} AS double) AS mean_threshold_accuracy",
    )


def select_best_models(metrics: DataFrame, split: str = "test") -> DataFrame:
    """Select the model with the lowest average MAE for each station, breaking ties by ascending model code."""
    split_metrics = metrics.filter(f"split = {sql_literal(split)}")
    averages = summarise(
        split_metrics,
        ["station_id", "model_code"],
        f"{exact_average('mae')} AS mean_mae",
    )
    return summarise(
        averages, ["station_id"], "min(struct(mean_mae, model_code)) AS best"
    ).selectExpr(
        "station_id", "best.model_code", "CAST(best.mean_mae AS double) AS mean_mae"
    )


def build_decision_outlook(
    mart: DataFrame, forecasts: DataFrame, best_models: DataFrame
) -> DataFrame:
    """Return each station's heating status, the provider's and best model's heating dates, and ice risk dates."""
    per_model = summarise(
        forecasts,
        ["station_id", "model_code"],
        "min(target_date) FILTER (WHERE heating_condition_met) AS heating_date",
        "sort_array(collect_list(target_date) FILTER (WHERE ice_risk)) AS ice_dates",
    )
    joined = (
        get_latest_station_days(mart, "cold_streak_days", "heating_condition_met")
        .join(
            best_models.selectExpr("station_id", "model_code AS best_model"),
            "station_id",
            "left",
        )
        .join(per_model, "station_id", "left")
    )
    return summarise(
        joined,
        ["station_id", "last_date", "cold_streak_days", "heating_condition_met"],
        f"min(heating_date) FILTER (WHERE {IS_PROVIDER}) AS provider_heating_date",
        "min(best_model) AS best_model",
        "min(heating_date) FILTER (WHERE model_code = best_model) AS best_heating_date",
        f"coalesce(min(ice_dates) FILTER (WHERE {IS_PROVIDER}), array()) AS ice_dates",
    )
