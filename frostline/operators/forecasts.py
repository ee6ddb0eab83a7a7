"""Build the ledger of issued provider and in-house forecasts, and the marts derived from it."""

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.functions.numbers import round_measure
from frostline.functions.weather import same_side_of_threshold
from frostline.operators.decisions import (
    get_latest_station_days,
    with_cold_streak,
    with_ice_risk,
)
from frostline.operators.dimensions import (
    nullify_unknown_codes,
    with_weather_description,
)
from frostline.operators.fusion import TEMPERATURES, with_bias
from frostline.operators.norms import with_anomaly
from frostline.operators.rows import first_per_key
from frostline.settings import PROVIDER, Settings
from frostline.sources import tables
from frostline.sources.tables import FORECAST_KEY, AUDIT_COLUMNS

IS_PROVIDER = f"(model_code = {sql_literal(PROVIDER)})"


def issued_forecasts(model_forecasts_df: DataFrame) -> DataFrame:
    """Deduplicate model forecasts, keeping the earliest run per key. Reruns can add targets but not overwrite them."""
    return first_per_key(model_forecasts_df, FORECAST_KEY, "model_run_id")


def build_ledger_entries(
    provider_df: DataFrame, model_forecasts_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Union provider and in-house forecasts, without bias correction. In-house models predict only ``temp_mean``."""
    provider_entries_df = nullify_unknown_codes(provider_df, codes_df).selectExpr(
        "*", f"{sql_literal(PROVIDER)} AS model_code"
    )
    model_entries_df = issued_forecasts(model_forecasts_df.filter(f"NOT {IS_PROVIDER}"))
    columns = [name for name in tables.LEDGER.columns if name not in AUDIT_COLUMNS]
    return provider_entries_df.unionByName(
        model_entries_df, allowMissingColumns=True
    ).selectExpr(*columns)


def apply_bias_correction(ledger_df: DataFrame, bias_df: DataFrame) -> DataFrame:
    """Adjust provider forecasts from grid to station level by adding the bias for the target date's month."""
    correction_exprs = {
        name: f"coalesce(CASE WHEN {IS_PROVIDER} THEN {name}_bias END, 0)"
        for name in TEMPERATURES
    }
    excluded_columns = ", ".join(f"{name}, {name}_bias" for name in TEMPERATURES)
    return with_bias(ledger_df, bias_df, "target_date").selectExpr(
        f"* EXCEPT ({excluded_columns})",
        *(
            f"{round_measure(f'{name} + {correction}', 1)} AS {name}"
            for name, correction in correction_exprs.items()
        ),
        f"{correction_exprs['temp_mean']} AS bias_correction",
    )


def get_latest_issues(forecasts_df: DataFrame) -> DataFrame:
    """Return all rows with the latest issue date for each station and model."""
    rank_expr = (
        "rank() OVER (PARTITION BY station_id, model_code ORDER BY issue_date DESC)"
    )
    return (
        forecasts_df.selectExpr("*", f"{rank_expr} AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


def get_upcoming_forecasts(
    latest_forecasts_df: DataFrame, observed_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the forecasts for dates after each station's last observation, with cold streak columns added.

    The observed streak carries over only if the forecast starts on the day after the last observation.
    """
    last_observed_df = get_latest_station_days(
        observed_df, "cold_streak_days"
    ).selectExpr("station_id", "last_date", "cold_streak_days AS so_far")
    upcoming_df = latest_forecasts_df.join(
        last_observed_df, "station_id", "left"
    ).filter("last_date IS NULL OR target_date > last_date")
    window_spec = "PARTITION BY station_id, model_code ORDER BY target_date"
    initial_streak_expr = (
        f"if(min(target_date) OVER ({window_spec}) = last_date + 1, so_far, 0)"
    )
    return with_cold_streak(
        upcoming_df, settings, window_spec, initial_streak_expr
    ).drop("last_date", "so_far")


def forecast_mart(
    ledger_df: DataFrame,
    bias_df: DataFrame,
    daily_mart_df: DataFrame,
    norm_df: DataFrame,
    codes_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each model's latest forecast for the upcoming days, with the same anomaly and flags as the daily mart."""
    upcoming_df = get_upcoming_forecasts(
        apply_bias_correction(get_latest_issues(ledger_df), bias_df),
        daily_mart_df,
        settings,
    )
    enriched_df = with_anomaly(
        with_ice_risk(upcoming_df, settings), norm_df, "target_date"
    )
    return with_weather_description(enriched_df, codes_df).selectExpr(
        *tables.FORECAST_MART.columns
    )


def join_actuals(forecasts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Inner-join non-null mean temperature forecasts to observations, as ``prediction`` and ``actual``."""
    actuals_df = daily_df.selectExpr(
        "station_id", "obs_date AS target_date", "temp_mean AS actual"
    )
    predictions_df = forecasts_df.filter("temp_mean IS NOT NULL").withColumnRenamed(
        "temp_mean", "prediction"
    )
    return predictions_df.join(actuals_df.hint("merge"), ["station_id", "target_date"])


def forecast_errors(
    ledger_df: DataFrame, bias_df: DataFrame, daily_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each issued forecast's error against the observed value, after bias correction."""
    error_expr = round_measure("prediction - actual", 1)
    return join_actuals(apply_bias_correction(ledger_df, bias_df), daily_df).selectExpr(
        *FORECAST_KEY,
        "lead_days",
        "prediction AS forecast_temp",
        "actual AS actual_temp",
        f"{error_expr} AS error",
        f"abs({error_expr}) AS abs_error",
        f"{same_side_of_threshold('prediction', 'actual', settings)} AS threshold_correct",
    )
