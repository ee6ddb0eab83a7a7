"""Queries on deliveries: validation results, watermarks, reload windows and schema drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import drift, landing, marks
from frostline.operators.rows import union_all
from frostline.plans.ingest import register_schemas
from frostline.queries.context import DEFAULT_NOW, open_layers, open_warehouse
from frostline.runtime import checkpoint
from frostline.sources import tables
from frostline.sources.feeds import GRID_FEED, STATION_FEED


def validate_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of each JSON payload, with its first error if any."""
    layers = open_layers(spark, data_dir)
    return layers.grid_receipts.unionByName(layers.forecast_receipts).selectExpr(
        "source_code",
        "delivery_id AS response_id",
        "station_id",
        "is_valid",
        "validation_error",
        "records",
    )


def validate_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each yearly CSV file's header, field counts and dates, accepting or rejecting the file as a whole."""
    return open_layers(spark, data_dir).validated_files.selectExpr(
        "file_id",
        "station_id",
        "file_year",
        "is_valid",
        "validation_error",
        "header",
        "row_count",
    )


def last_observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date with a temperature value in each valid history delivery."""
    layers = open_layers(spark, data_dir)
    valid_receipts = layers.grid_receipts.unionByName(layers.station_receipts).filter(
        "is_valid"
    )
    return valid_receipts.selectExpr(
        "source_code", "delivery_id", "load_id", "station_id", "last_date"
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicate deliveries by content fingerprint to show where polling is redundant."""
    layers = open_layers(spark, data_dir)
    deliveries_by_feed = {
        GRID_FEED: layers.grid_responses,
        STATION_FEED: layers.station_files,
    }
    return union_all(
        landing.summarise_duplicate_content(feed, feed.inspect(df, layers.settings))
        for feed, df in deliveries_by_feed.items()
    )


def advance_watermarks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Advance the watermarks from the load log and the warehouse using valid deliveries, and store the result."""
    layers = open_layers(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    existing_watermarks = marks.logged_marks(layers.load_log).unionByName(
        warehouse.read(tables.MARKS).drop("previous_mark")
    )
    return warehouse.replace(
        tables.MARKS,
        marks.advance_marks(
            existing_watermarks, marks.mark_candidates(layers.receipts)
        ),
    ).rows


def reload_windows(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the date range to request next for each listed station and source."""
    layers = open_layers(spark, data_dir, now)
    watermarks = marks.logged_marks(layers.load_log)
    return marks.reload_windows(
        layers.stations,
        watermarks,
        layers.validated_grid,
        layers.today,
        layers.settings,
    )


def request_year_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each history load into calendar-year requests."""
    chunks = marks.year_chunks(open_layers(spark, data_dir).load_log)
    return chunks.selectExpr(
        "load_id", "source_code", "station_id", "chunk_year", "chunk_from", "chunk_to"
    )


def schema_registry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the stored schema registry from the snapshot and return it in full. Each delivery is counted only once."""
    warehouse = open_warehouse(spark, warehouse_dir)
    register_schemas(warehouse, open_layers(spark, data_dir).sightings)
    return warehouse.read(tables.SCHEMA_REGISTRY).drop(
        "first_delivery_id", "last_delivery_id", "landing_no"
    )


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field additions, removals, reorderings and unit changes introduced by each new source schema."""
    return drift.detect_schema_changes(
        checkpoint(open_layers(spark, data_dir).sightings)
    )


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly file versions whose columns differ from the previous version's."""
    return drift.detect_header_drift(
        checkpoint(drift.valid_headers(open_layers(spark, data_dir).validated_files))
    )
