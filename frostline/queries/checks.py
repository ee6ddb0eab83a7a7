"""Individual data quality checks that return violating rows, and reports that run whole rule suites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.dates import local_date
from frostline.operators import history
from frostline.operators.rows import union_all
from frostline.plans.quality import (
    run_quality_checks,
    materialise_for_final_rules,
    materialise_marts,
    materialise_staging,
)
from frostline.quality import checks, results, rules
from frostline.queries.context import DEFAULT_NOW, open_layers, open_warehouse
from frostline.sources.tables import DAY_KEY

START_OF_MONTH = DEFAULT_NOW.replace(day=1, hour=0)


def check_grid_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed stations that have no clean grid records."""
    layers = open_layers(spark, data_dir)
    return checks.find_stations_without_days(
        layers.stations, layers.clean_grid, layers.grid_responses
    )


def check_json_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells of valid grid responses that are neither numeric nor null."""
    return checks.find_non_numeric_json_cells(
        open_layers(spark, data_dir).validated_grid
    )


def check_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-numeric cells in the numeric columns of the latest station files."""
    return checks.find_non_numeric_csv_cells(open_layers(spark, data_dir).newest_files)


def check_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean grid records whose weather code isn't in the code list."""
    layers = open_layers(spark, data_dir)
    return checks.find_unknown_weather_codes(layers.clean_grid, layers.weather_codes)


def check_feed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean records of either feed with out-of-range humidity, cloud, wind, precipitation, snow or pressure."""
    layers = open_layers(spark, data_dir)
    feeds = {
        "grid": (layers.clean_grid, checks.GRID_BOUNDS),
        "station": (layers.clean_station, checks.STATION_BOUNDS),
    }
    return union_all(
        checks.find_out_of_range_rows(df, bounds).selectExpr(
            f"'{feed}' AS feed", *DAY_KEY, "bad_columns"
        )
        for feed, (df, bounds) in feeds.items()
    )


def check_schema_changed(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return sources that began sending a new schema within the last week."""
    return checks.find_recent_schema_changes(
        open_layers(spark, data_dir).keeping("schema_registry").schema_registry, now
    )


def check_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return listed stations with stale observations, provider forecasts or loads."""
    layers = open_layers(spark, data_dir, now)
    stale_actuals = checks.find_stale_actuals(
        layers.stations, layers.daily_facts, layers.today
    )
    stale_forecasts = checks.find_stale_forecasts(
        layers.stations, layers.forecast_receipts, layers.today
    )
    stale_loads = checks.find_stale_loads(layers.stations, layers.load_log, now)
    return (
        stale_actuals.selectExpr(
            "station_id",
            "'fresh_actual' AS rule_code",
            "'facts' AS subject",
            "last_date",
        )
        .union(
            stale_forecasts.selectExpr(
                "station_id", "'fresh_forecast'", "'provider'", "last_date"
            )
        )
        .unionByName(
            stale_loads.selectExpr(
                "station_id",
                "'fresh_loads' AS rule_code",
                "source_code AS subject",
                "last_success",
            ),
            allowMissingColumns=True,
        )
    )


def check_forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts issued by the in-house models with an out-of-range temperature."""
    return checks.find_out_of_range_forecasts(
        open_layers(spark, data_dir).issued_forecasts
    )


def check_single_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily batches of submitted forecasts where a model has multiple forecast issues or duplicate targets."""
    layers = open_layers(spark, data_dir)
    batch_date_expr = (
        f"{local_date('created_at', layers.settings.time_zone)} AS batch_date"
    )
    return checks.find_conflicting_issues(
        layers.model_forecasts.selectExpr("*", batch_date_expr), ["batch_date"]
    )


def check_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station days that have more than one current version."""
    return checks.find_multiple_current_versions(
        open_layers(spark, data_dir).daily_facts
    )


def check_fact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current facts with a null mean temperature, and invalid temperature source values."""
    facts = open_layers(spark, data_dir).daily_facts
    null_temps = checks.find_null_values(
        history.get_current_versions(facts), "temp_mean", DAY_KEY
    ).selectExpr(
        "station_id",
        "'fact_temp_present' AS rule_code",
        "CAST(obs_date AS string) AS subject",
        "row_count",
    )
    invalid_sources = checks.find_unaccepted_values(
        facts, "temp_source", checks.TEMP_SOURCES
    ).selectExpr(
        "station_id",
        "'fact_temp_source_allowed' AS rule_code",
        "temp_source AS subject",
        "row_count",
    )
    return null_temps.unionByName(invalid_sources)


def check_station_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact versions that reference a missing station version."""
    layers = open_layers(spark, data_dir)
    return checks.find_unknown_station_keys(layers.daily_facts, layers.station_dim)


def check_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each station's daily series since the start of history."""
    layers = open_layers(spark, data_dir)
    return checks.find_date_gaps(layers.daily_facts, layers.settings)


def check_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current facts that can't be traced to a valid delivery."""
    layers = open_layers(spark, data_dir)
    return checks.find_broken_lineage(
        layers.daily_facts, layers.grid_receipts, layers.station_receipts
    )


def check_mart_matches_core(
    spark: SparkSession, data_dir: str, published_at: datetime = START_OF_MONTH
) -> DataFrame:
    """Return unmatched station days between the current facts and a daily mart as of ``published_at``."""
    facts = open_layers(spark, data_dir).daily_facts
    return checks.find_unmatched_days(
        history.get_current_versions(facts),
        history.get_versions_as_of(facts, published_at),
    )


def check_sources_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed days where station and grid differ by more than 5 °C after monthly bias correction."""
    layers = open_layers(spark, data_dir)
    return checks.find_source_mismatches(layers.current_days, layers.monthly_bias)


def check_temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose mean temperature differs from the previous day's by more than 15 °C."""
    return checks.find_temperature_jumps(open_layers(spark, data_dir).current_days)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise logged check results per station and transform run, including whether they block publication."""
    run_results = open_layers(spark, data_dir).check_results.filter(
        "transform_run_id IS NOT NULL"
    )
    return results.summarise_results(
        run_results, ["station_id", "transform_run_id"]
    ).drop("quarantine_rules")


def staging_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run and log the twelve rules on raw and staging data; return per-rule totals across all stations."""
    layers = materialise_staging(open_layers(spark, data_dir, now))
    return run_quality_checks(
        layers, open_warehouse(spark, warehouse_dir), rules.STAGING_RULES
    ).by_rule()


def warehouse_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run and log the twenty rules on facts, marts and log tables; return per-rule totals across all stations."""
    layers = materialise_for_final_rules(open_layers(spark, data_dir, now))
    return run_quality_checks(
        layers, open_warehouse(spark, warehouse_dir), rules.FINAL_RULES
    ).by_rule()


def quality_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run and log all rules; return the totals and blocking status for each listed station."""
    layers = materialise_marts(open_layers(spark, data_dir, now))
    station_summary = run_quality_checks(
        layers, open_warehouse(spark, warehouse_dir)
    ).by_station()
    return station_summary.join(layers.stations, "station_id", "left_semi").selectExpr(
        "station_id",
        *(
            f"CAST({name} AS int) AS {name}"
            for name in ("passed", "warnings", "critical", "quarantine_rules")
        ),
        "quarantined_rows",
        "blocking",
    )
