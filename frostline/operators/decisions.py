"""Business rules for daily observations: when the heating condition is met and when roads need treating for ice."""

from pyspark.sql import DataFrame

from frostline.functions.dates import season
from frostline.functions.weather import ice_risk, is_cold, is_freezing, zero_crossing
from frostline.operators.dimensions import with_weather_description
from frostline.operators.norms import with_anomaly
from frostline.operators.rows import summarise
from frostline.settings import Settings
from frostline.sources import tables
from frostline.sources.tables import DAY_KEY

STATION_SERIES = "PARTITION BY station_id ORDER BY obs_date"


def with_cold_streak(
    daily_df: DataFrame,
    settings: Settings,
    window_spec: str = STATION_SERIES,
    head_start: str = "0",
) -> DataFrame:
    """Add ``row_no``, ``below_heating_threshold``, ``cold_streak_days`` and ``heating_condition_met``.

    A streak is the number of rows since the last non-cold row, so a missing date neither extends nor resets it.
    ``head_start`` is the number of days carried over into a streak that starts on the first row of a window partition.
    """
    last_reset_expr = f"max(if(below_heating_threshold, NULL, row_no)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        daily_df.selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS row_no",
            f"{is_cold('temp_mean', settings)} AS below_heating_threshold",
        )
        .selectExpr(
            "*",
            f"row_no - coalesce({last_reset_expr}, -({head_start})) AS cold_streak_days",
        )
        .selectExpr(
            "*", f"cold_streak_days >= {settings.heating_days} AS heating_condition_met"
        )
    )


def with_ice_risk(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``zero_crossing`` and ``ice_risk``; missing temperatures can leave them null."""
    return daily_df.selectExpr(
        "*",
        f"{zero_crossing(settings)} AS zero_crossing",
        f"{ice_risk(settings)} AS ice_risk",
    )


def daily_mart(
    daily_df: DataFrame,
    norm_df: DataFrame,
    codes_df: DataFrame,
    settings: Settings,
    head_start: str = "0",
) -> DataFrame:
    """Build the daily mart: each station day with its calendar attributes, anomaly, and heating and ice risk flags.

    If ``daily_df`` holds only the end of a series, ``head_start`` is the cold streak length on the preceding day.
    """
    flagged_df = with_ice_risk(
        with_cold_streak(daily_df, settings, head_start=head_start), settings
    )
    enriched_df = with_weather_description(
        with_anomaly(flagged_df, norm_df, "obs_date"), codes_df
    )
    return enriched_df.selectExpr(
        "*",
        "year(obs_date) AS year",
        "month(obs_date) AS month",
        "dayofyear(obs_date) AS day_of_year",
        f"{season('obs_date')} AS season",
    ).selectExpr(*tables.DAILY_MART.columns)


def get_latest_station_days(mart_df: DataFrame, *columns: str) -> DataFrame:
    """Return each station's row count as ``days``, its ``last_date``, and the values of ``columns`` on that date."""
    return summarise(
        mart_df,
        ["station_id"],
        "count(*) AS days",
        "max(obs_date) AS last_date",
        *(f"max_by({name}, obs_date) AS {name}" for name in columns),
    )


def heating_spells(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the cold spells that meet the heating rule. A spell is open if it includes the station's latest day."""
    streaks_df = with_cold_streak(daily_df, settings).selectExpr(
        "*", f"lead(obs_date) OVER ({STATION_SERIES}) IS NULL AS is_last_day"
    )
    spells_df = summarise(
        streaks_df.filter("below_heating_threshold"),
        ["station_id", "row_no - cold_streak_days AS began_after_row"],
        "min(obs_date) AS spell_from",
        "max(obs_date) AS spell_to",
        "min(obs_date) FILTER (WHERE heating_condition_met) AS met_on",
        "max(cold_streak_days) AS cold_days",
        "bool_or(is_last_day) AS is_open",
    )
    return spells_df.filter("met_on IS NOT NULL").drop("began_after_row")


def ice_risk_days(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the days with a risk of road ice, with flags for the cause."""
    return daily_df.filter(ice_risk(settings)).selectExpr(
        *DAY_KEY,
        "temp_min",
        "temp_max",
        "precip_mm",
        "weather_code",
        f"{zero_crossing(settings)} AS zero_crossing",
        f"{is_freezing('weather_code')} AS is_freezing",
    )
