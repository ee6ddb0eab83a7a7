"""Reports for decision makers and warehouse operators."""

from pyspark.sql import DataFrame, SparkSession

from frostline.layers import Layers
from frostline.operators import landing, marks, operations, reports
from frostline.queries.context import open_layers


def decision_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per station, whether the heating rule is met, when it is forecast to be, and the days with ice risk."""
    layers = open_layers(spark, data_dir).by_station()
    return reports.build_decision_outlook(
        layers.daily_mart,
        layers.forecast_mart,
        reports.select_best_models(layers.model_quality),
    )


def recent_days(spark: SparkSession, data_dir: str, count: int = 7) -> DataFrame:
    """Return each station's most recent daily observations, compared with the norm."""
    layers = open_layers(spark, data_dir).by_station(
        "temp_source", "precip_mm", "weather_code"
    )
    return reports.get_recent_days(layers.daily_mart, count)


def timeline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of observations and norms plus the week-ahead forecast, as a long-format series per station."""
    layers = open_layers(spark, data_dir).by_station("weather_code")
    return reports.build_timeline(
        layers.daily_mart, layers.forecast_mart, layers.settings
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest forecasts of the provider and the four in-house models side by side."""
    return reports.compare_forecasts(
        open_layers(spark, data_dir).by_station().forecast_mart
    )


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the provider and the in-house models on their issued forecasts."""
    return reports.compute_live_accuracy(open_layers(spark, data_dir).forecast_errors)


def mae_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test MAE by horizon, from the station's latest evaluation."""
    layers = open_layers(spark, data_dir)
    return reports.pivot_mae_by_horizon(layers.model_quality, layers.settings)


def best_model(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Return each station's most accurate model in its latest evaluation."""
    return reports.select_best_models(open_layers(spark, data_dir).model_quality, split)


def temperature_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observed versus grid-filled temperatures per station and year."""
    return operations.summarise_temperature_provenance(
        open_layers(spark, data_dir).current_days
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall status of each ingest run and the sources that had problems."""
    return landing.compute_run_statuses(open_layers(spark, data_dir).load_log)


def _get_source_health(layers: Layers) -> DataFrame:
    return operations.get_source_health(
        layers.stations, layers.load_log, marks.logged_marks(layers.load_log)
    )


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load and the watermark for each source and listed station."""
    return _get_source_health(open_layers(spark, data_dir))


def recent_loads(
    spark: SparkSession, data_dir: str, count: int = 15, source: str | None = None
) -> DataFrame:
    """Return each station's latest load log entries in local time, optionally filtered by source."""
    layers = open_layers(spark, data_dir)
    return operations.get_recent_loads(layers.load_log, layers.settings, count, source)


def recent_transform_runs(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each station's latest transform runs in local time, with their step totals."""
    layers = open_layers(spark, data_dir)
    return operations.get_recent_transform_runs(
        layers.transform_runs, layers.transform_steps, layers.settings, count
    )


def latest_check_results(
    spark: SparkSession, data_dir: str, violations_only: bool = False
) -> DataFrame:
    """Return the latest result for each quality rule and station, most severe first."""
    return operations.get_latest_check_results(
        open_layers(spark, data_dir).check_results, violations_only
    )


def operations_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for each listed station: healthy sources, violated rules and latest observation date."""
    layers = open_layers(spark, data_dir)
    latest_results = operations.get_latest_check_results(layers.check_results)
    return operations.compute_station_kpis(
        _get_source_health(layers), latest_results, layers.daily_facts
    )
