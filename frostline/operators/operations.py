"""Read-only views over the audit logs for operational monitoring of the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from frostline.functions.dates import local_minute
from frostline.functions.literals import sql_literal
from frostline.operators.history import get_current_versions
from frostline.operators.marks import station_sources
from frostline.operators.rows import first_per_key, summarise, top_n_per_key, union_all
from frostline.settings import Settings
from frostline.sources.feeds import Feed
from frostline.sources.tables import SOURCE_KEY


def summarise_quarantine(quarantine: DataFrame) -> DataFrame:
    """Return the count and date range of quarantined rows per station, rule and feed."""
    return summarise(
        quarantine,
        ["station_id", "rule_code", "feed"],
        "count(*) AS row_count",
        "min(obs_date) AS first_date",
        "max(obs_date) AS last_date",
    )


def summarise_temperature_provenance(days: DataFrame) -> DataFrame:
    """Count observed means and means filled from the bias-corrected grid (by reason) per station and year."""
    is_filled = "temp_source = 'grid_adjusted'"
    return summarise(
        days,
        ["station_id", "year(obs_date) AS year"],
        "count(*) AS days",
        "count_if(temp_source = 'station') AS observed",
        f"count_if({is_filled} AND temp_mean_station IS NULL) AS filled_for_gap",
        f"count_if({is_filled} AND temp_mean_station IS NOT NULL) AS filled_for_model_value",
    )


def summarise_raw_stores(
    stores: Mapping[Feed, DataFrame], watermarks: DataFrame
) -> DataFrame:
    """Return the stored and invalid payload counts and the watermark for each source and station."""
    stored = union_all(
        df.selectExpr(
            f"{sql_literal(feed.code)} AS source_code", "station_id", "is_valid"
        )
        for feed, df in stores.items()
    )
    counts = summarise(
        stored,
        SOURCE_KEY,
        "count(*) AS payloads_stored",
        "count_if(NOT is_valid) AS payloads_invalid",
    )
    return counts.join(
        watermarks.selectExpr(*SOURCE_KEY, "loaded_until"), list(SOURCE_KEY), "left"
    )


def get_source_health(
    stations: DataFrame, loads: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the latest load and watermark for each source and station, or nulls if it has never been loaded."""
    return (
        station_sources(stations)
        .join(
            first_per_key(loads, SOURCE_KEY, "load_id DESC"), list(SOURCE_KEY), "left"
        )
        .join(watermarks.select(*SOURCE_KEY, "loaded_until"), list(SOURCE_KEY), "left")
        .selectExpr(
            "station_id",
            "source_code",
            "load_id",
            "status",
            "finished_at",
            "loaded_until",
        )
    )


def get_recent_loads(
    loads: DataFrame, settings: Settings, count: int = 15, source: str | None = None
) -> DataFrame:
    """Return each station's recent loads in local time, optionally for one source; ``recency`` 1 is the latest."""
    filtered_loads = (
        loads
        if source is None
        else loads.filter(f"source_code = {sql_literal(source)}")
    )
    return top_n_per_key(
        filtered_loads, ["station_id"], "load_id DESC", count, "recency"
    ).selectExpr(
        "load_id",
        "station_id",
        "recency",
        "run_id",
        "source_code",
        f"{local_minute('started_at', settings.time_zone)} AS started_local",
        "status",
        "period_from",
        "period_to",
        "requests",
        "retries",
        "error_message",
    )


def get_recent_transform_runs(
    runs: DataFrame, steps: DataFrame, settings: Settings, count: int = 10
) -> DataFrame:
    """Return each station's recent transform runs in local time, with totals over their deduplicated steps.

    Runs that covered all stations have a null ``station_id`` and are ranked as a separate group.
    """
    totals = {
        "steps": "count(*)",
        "steps_succeeded": "count_if(status = 'success')",
        "steps_failed": "count_if(status = 'failed')",
        "steps_skipped": "count_if(status = 'skipped')",
        "total_rows": "sum(rows_after)",
        "total_duration_ms": "sum(duration_ms)",
    }
    run_totals = summarise(
        steps.distinct(),
        ["transform_run_id"],
        *(f"{aggregate} AS {name}" for name, aggregate in totals.items()),
    )
    recent_runs = top_n_per_key(
        runs, ["station_id"], "transform_run_id DESC", count, "recency"
    )
    return recent_runs.join(run_totals, "transform_run_id", "left").selectExpr(
        "transform_run_id",
        "station_id",
        "recency",
        f"{local_minute('started_at', settings.time_zone)} AS started_local",
        "status",
        "error_message",
        *(f"coalesce({name}, 0) AS {name}" for name in totals),
    )


def get_latest_check_results(
    results: DataFrame, violations_only: bool = False
) -> DataFrame:
    """Return the latest check result for each station and rule; ``place`` 1 has the station's most failed rows."""
    latest = first_per_key(
        results, ["station_id", "rule_code"], "result_id DESC"
    ).selectExpr(
        "station_id",
        "rule_code",
        "result_id",
        "target_table",
        "severity",
        "status",
        "failed_rows",
        "status IN ('failed', 'error') AS is_violation",
    )
    filtered_results = latest.filter("is_violation") if violations_only else latest
    return filtered_results.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY station_id ORDER BY failed_rows DESC, rule_code) AS place",
    )


def compute_station_kpis(
    source_health: DataFrame, latest_results: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute each station's healthy source count, violated rule count and latest observation date."""
    source_counts = summarise(
        source_health,
        ["station_id"],
        "CAST(count_if(status IN ('success', 'skipped')) AS int) AS sources_ok",
        "CAST(count(*) AS int) AS sources_total",
    )
    violation_counts = summarise(
        latest_results,
        ["station_id"],
        "CAST(count_if(is_violation) AS int) AS rules_violated",
    )
    observed = get_current_versions(facts).filter("temp_mean IS NOT NULL")
    last_dates = summarise(observed, ["station_id"], "max(obs_date) AS last_actual")
    return (
        source_counts.join(violation_counts, "station_id", "left")
        .join(last_dates, "station_id", "left")
        .fillna(0, "rules_violated")
    )
