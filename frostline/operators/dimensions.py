"""Dimension tables: weather codes, the calendar, and stations (SCD Type 2)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from frostline.functions.dates import season
from frostline.functions.literals import sql_literal
from frostline.functions.numbers import round_measure
from frostline.functions.weather import FIRST_PRECIPITATION_CODE, is_freezing
from frostline.operators.placement import broadcast_if_small
from frostline.operators.rows import (
    first_per_key,
    summarise,
    with_following,
    with_previous,
)
from frostline.settings import Settings
from frostline.sources import tables

_CALENDAR_LEAD = timedelta(days=31)
_STATION_ATTRIBUTES = ("wmo_id", "station_name", "latitude", "longitude", "elevation_m")


def code_dim(codes_df: DataFrame) -> DataFrame:
    """Build the weather code dimension with its precipitation and freezing flags."""
    return codes_df.selectExpr(
        "*",
        f"code >= {FIRST_PRECIPITATION_CODE} AS is_precipitation",
        f"{is_freezing('code')} AS is_freezing",
    )


def _with_code_lookup(
    df: DataFrame, codes_df: DataFrame, lookup_expr: str
) -> DataFrame:
    """Add ``lookup_expr`` from the weather code lookup with a left join.

    The lookup is broadcast if small, to avoid shuffling daily rows on the low-cardinality ``weather_code``.
    """
    lookup_df = broadcast_if_small(codes_df).selectExpr(
        "try_cast(code AS int) AS weather_code", lookup_expr
    )
    return df.join(lookup_df, "weather_code", "left")


def with_weather_description(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add ``weather_description``, null for a ``weather_code`` that isn't in the lookup."""
    return _with_code_lookup(df, codes_df, "description AS weather_description")


def nullify_unknown_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Set ``weather_code`` to null where it isn't in the lookup."""
    return _with_code_lookup(df, codes_df, "true AS _is_known").selectExpr(
        "* EXCEPT (weather_code, _is_known)",
        "CASE WHEN _is_known THEN weather_code END AS weather_code",
    )


def calendar(
    observed_df: DataFrame, forecast_df: DataFrame, today: date, settings: Settings
) -> DataFrame:
    """Build the date dimension from the start of history to a month after ``today``.

    The range is extended to cover any earlier ``obs_date`` or later ``target_date``.
    """
    start = sql_literal(settings.history_start)
    end = sql_literal(today + _CALENDAR_LEAD)
    before_start_df = observed_df.filter(f"obs_date < {start}").select("obs_date")
    after_end_df = forecast_df.filter(f"target_date > {end}").select("target_date")
    bounds_df = summarise(
        before_start_df.unionByName(after_end_df, allowMissingColumns=True),
        [],
        f"least(min(obs_date), {start}) AS first_date",
        f"greatest(max(target_date), {end}) AS last_date",
    )
    return bounds_df.selectExpr(
        "explode(sequence(first_date, last_date)) AS date_value"
    ).selectExpr(
        "date_value",
        "year(date_value) AS year",
        "quarter(date_value) AS quarter",
        "month(date_value) AS month",
        "lower(date_format(date_value, 'MMMM')) AS month_name",
        "day(date_value) AS day",
        "dayofyear(date_value) AS day_of_year",
        "weekofyear(date_value) AS iso_week",
        "weekday(date_value) + 1 AS day_of_week",
        "weekday(date_value) >= 5 AS is_weekend",
        f"{season('date_value')} AS season",
    )


def station_versions(listings_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version for each listing whose attributes differ from the station's previous listing."""
    deduplicated_df = first_per_key(
        listings_df, ["station_id", "listed_at"], "listing_id DESC"
    ).selectExpr(
        "listing_id AS station_key",
        "station_id",
        "wmo_id",
        "station_name",
        f"{round_measure('latitude', 4)} AS latitude",
        f"{round_measure('longitude', 4)} AS longitude",
        f"{round_measure('elevation_m', 1)} AS elevation_m",
        "listed_at AS valid_from",
    )
    lagged_df = with_previous(
        deduplicated_df,
        ["station_id"],
        "valid_from",
        "station_key",
        _STATION_ATTRIBUTES,
    )
    changes_df = lagged_df.filter(
        f"NOT previous <=> struct({', '.join(_STATION_ATTRIBUTES)})"
    )
    versions_df = with_following(
        changes_df, ["station_id"], "valid_from", "station_key", ["valid_from"]
    )
    return versions_df.selectExpr("*", "following.valid_from AS valid_to").selectExpr(
        *tables.STATION_DIM.columns
    )


def merge_station_versions(existing_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Merge listings newer than each station's current version into the existing versions.

    Facts reference the existing versions, so late-arriving listings never rewrite them.
    """
    current_df = existing_df.filter("valid_to IS NULL")
    new_listings_df = (
        listings_df.join(
            current_df.select("station_id", "valid_from"), "station_id", "left"
        )
        .filter("valid_from IS NULL OR listed_at > valid_from")
        .drop("valid_from")
    )
    current_listings_df = current_df.selectExpr(
        "station_key AS listing_id",
        "station_id",
        "valid_from AS listed_at",
        *_STATION_ATTRIBUTES,
    )
    return existing_df.filter("valid_to IS NOT NULL").unionByName(
        station_versions(new_listings_df.unionByName(current_listings_df))
    )


def with_station_key(df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add the ``station_key`` of the station's current version, null for a station that isn't in the dimension."""
    return df.join(
        versions_df.filter("valid_to IS NULL").select("station_id", "station_key"),
        "station_id",
        "left",
    )
