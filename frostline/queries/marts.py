"""Mart queries: climate norms, anomalies and decisions for observations and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import decisions, forecasts
from frostline.operators.fusion import TEMPERATURES
from frostline.quality.checks import find_conflicting_issues
from frostline.queries.context import open_layers, rebuilt, require_no_violations
from frostline.sources import tables
from frostline.sources.tables import FACT_VALUE_COLUMNS, FORECAST_KEY


def climate_norm(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each station's climate norm for every day of the year."""
    return rebuilt(
        open_layers(spark, data_dir).by_station(), tables.CLIMATE_NORM, warehouse_dir
    ).drop("period")


def daily_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the main mart: every station day with its anomaly, cold streak, heating decision and ice risk."""
    mart_columns = (
        name for name in FACT_VALUE_COLUMNS if name in tables.DAILY_MART.columns
    )
    return rebuilt(
        open_layers(spark, data_dir).by_station(*mart_columns),
        tables.DAILY_MART,
        warehouse_dir,
    )


def heating_rule_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold spells that met the heating rule, with the date on which each first met it."""
    layers = open_layers(spark, data_dir).by_station()
    return decisions.heating_spells(layers.current_days, layers.settings)


def ice_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which roads needed treatment for ice, with the reason."""
    layers = open_layers(spark, data_dir)
    return decisions.ice_risk_days(layers.current_days, layers.settings)


def bias_corrected_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issued forecasts, with station bias correction applied to the provider's."""
    layers = open_layers(spark, data_dir)
    corrected = forecasts.apply_bias_correction(layers.ledger, layers.monthly_bias)
    return corrected.selectExpr(*FORECAST_KEY, *TEMPERATURES, "bias_correction")


def forecast_cold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each station's observed cold streak into the latest in-house model forecasts."""
    layers = open_layers(spark, data_dir).by_station()
    observations = decisions.with_cold_streak(layers.current_days, layers.settings)
    upcoming_forecasts = forecasts.get_upcoming_forecasts(
        forecasts.get_latest_issues(layers.issued_forecasts),
        observations,
        layers.settings,
    )
    return upcoming_forecasts.selectExpr(
        *FORECAST_KEY, "temp_mean", "cold_streak_days", "heating_condition_met"
    )


def forecast_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the forecast mart: each model's latest forecast with its anomaly, heating decision and ice risk."""
    mart = rebuilt(
        open_layers(spark, data_dir).by_station(), tables.FORECAST_MART, warehouse_dir
    )
    require_no_violations(
        find_conflicting_issues(mart),
        "a model has several issues or a target twice in the forecast mart",
    )
    return mart


def forecast_errors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the error mart, which compares every issued forecast with the actual temperature."""
    return rebuilt(open_layers(spark, data_dir), tables.FORECAST_ERRORS, warehouse_dir)


def model_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the model quality mart: each station's latest evaluation, with the periods it used."""
    return rebuilt(open_layers(spark, data_dir), tables.MODEL_QUALITY, warehouse_dir)
