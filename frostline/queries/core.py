"""Queries for dimensions, the golden record, the fact history and the forecast ledger."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import dimensions, history
from frostline.plans.replay import replay_facts
from frostline.plans.transform import TransformRun
from frostline.quality.checks import find_duplicate_keys
from frostline.queries.context import (
    DEFAULT_NOW,
    open_layers,
    open_warehouse,
    rebuilt,
    require_no_violations,
)
from frostline.sources import tables
from frostline.sources.tables import DAY_KEY, AUDIT_COLUMNS

WEEKLY_RUN_TIMES = tuple(DEFAULT_NOW - timedelta(weeks=weeks) for weeks in (2, 1, 0))


def weather_code_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the weather code dimension. Raise on duplicate codes, which would cause join fan-out."""
    layers = open_layers(spark, data_dir)
    require_no_violations(
        find_duplicate_keys(layers.weather_codes, tables.CODE_DIM.key),
        "a weather code is listed twice",
    )
    return rebuilt(layers, tables.CODE_DIM, warehouse_dir)


def calendar_dim(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild the calendar dimension so that it spans all observations and forecasts."""
    return rebuilt(open_layers(spark, data_dir, now), tables.CALENDAR, warehouse_dir)


def station_dim_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the listings into the station dimension (SCD Type 2), adding a version whenever attributes change."""
    warehouse = open_warehouse(spark, warehouse_dir)
    listings = open_layers(spark, data_dir).station_listings
    merged = dimensions.merge_station_versions(
        warehouse.read(tables.STATION_DIM), listings
    )
    return warehouse.replace(tables.STATION_DIM, merged).rows


def monthly_source_bias(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of temperature bias (station minus grid) per station and calendar month."""
    return rebuilt(
        open_layers(spark, data_dir), tables.MONTHLY_BIAS, warehouse_dir
    ).drop("period_from", "period_to")


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per station day from both history feeds, with provenance and lineage."""
    return (
        open_layers(spark, data_dir)
        .keeping("clean_grid", "clean_station")
        .golden_record
    )


def merge_daily_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Merge the golden records into the fact history; return all versions, each with its merge action."""
    layers = open_layers(spark, data_dir, now).keeping(
        "clean_grid", "clean_station", "station_dim"
    )
    with TransformRun(layers, open_warehouse(spark, warehouse_dir)) as run:
        run.publish(tables.DAILY_FACTS)
    return history.build_audit_trail(run.layers.daily_facts, run.run_id)


def fact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of source revisions, flagging those that moved a day across the heating threshold."""
    layers = open_layers(spark, data_dir)
    return history.build_change_log(layers.daily_facts, layers.settings)


def replay_fact_revisions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = WEEKLY_RUN_TIMES,
) -> DataFrame:
    """Rebuild the fact history from the deliveries alone by replaying runs at the given times."""
    facts = replay_facts(
        open_layers(spark, data_dir), open_warehouse(spark, warehouse_dir), run_times
    )
    return facts.selectExpr(
        *DAY_KEY,
        "valid_from",
        "valid_to",
        "temp_mean",
        "temp_source",
        "temp_mean_station",
        "temp_mean_grid",
        "precip_mm",
        "response_id",
        "file_id",
    )


def forecast_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Append new provider and in-house model forecasts to the ledger and return the full ledger."""
    with TransformRun(
        open_layers(spark, data_dir, now), open_warehouse(spark, warehouse_dir)
    ) as run:
        run.publish(tables.LEDGER)
    return run.layers.ledger.drop(*AUDIT_COLUMNS)
