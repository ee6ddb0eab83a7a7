"""Mappings from source variables to warehouse columns for the three built-in feeds."""

from typing import NamedTuple

from frostline.functions.numbers import (
    KMH_TO_MS,
    METRES_TO_CM,
    TO_WHOLE,
    UNCHANGED,
    Conversion,
)


class Variable(NamedTuple):
    """A source variable name, its target warehouse column and the conversion applied to its values."""

    name: str
    column: str
    conversion: Conversion = UNCHANGED


# Variable names of the two JSON feeds. A payload is unusable without the daily mean temperature.
MEAN_VARIABLE = "temperature_2m_mean"
MEAN_UNIT = "°C"
_SHARED_VARIABLES = (
    Variable("weather_code", "weather_code", TO_WHOLE),
    Variable(MEAN_VARIABLE, "temp_mean"),
    Variable("temperature_2m_min", "temp_min"),
    Variable("temperature_2m_max", "temp_max"),
    Variable("precipitation_sum", "precip_mm"),
    Variable("rain_sum", "rain_mm"),
    Variable("snowfall_sum", "snowfall_cm"),
    Variable("wind_speed_10m_max", "wind_speed_ms", KMH_TO_MS),
    Variable("wind_gusts_10m_max", "wind_gust_ms", KMH_TO_MS),
    Variable("wind_direction_10m_dominant", "wind_dir_deg", TO_WHOLE),
    Variable("relative_humidity_2m_mean", "humidity_pct", TO_WHOLE),
    Variable("pressure_msl_mean", "pressure_hpa"),
    Variable("cloud_cover_mean", "cloud_cover_pct", TO_WHOLE),
)
GRID_VARIABLES = (
    *_SHARED_VARIABLES,
    Variable("apparent_temperature_mean", "apparent_temp_mean"),
    Variable("precipitation_hours", "precip_hours"),
    Variable("shortwave_radiation_sum", "radiation_mj_m2"),
    Variable("dew_point_2m_mean", "dew_point_c"),
    Variable("snow_depth_max", "snow_depth_cm", METRES_TO_CM),
)
FORECAST_VARIABLES = (
    *_SHARED_VARIABLES,
    Variable("precipitation_probability_max", "precip_prob_pct", TO_WHOLE),
)
GRID_REQUIRED_VARIABLES = tuple(variable.name for variable in GRID_VARIABLES)
FORECAST_REQUIRED_VARIABLES = tuple(variable.name for variable in FORECAST_VARIABLES)

# Header names of the station feed's CSV files.
STATION_REQUIRED_COLUMNS = ("year", "month", "day", "temp", "tmin", "tmax", "prcp")
STATION_VARIABLES = (
    Variable("temp", "temp_mean"),
    Variable("tmin", "temp_min"),
    Variable("tmax", "temp_max"),
    Variable("prcp", "precip_mm"),
    Variable("snwd", "snow_depth_cm"),
    Variable("wspd", "wind_speed_ms", KMH_TO_MS),
    Variable("pres", "pressure_hpa"),
    Variable("rhum", "humidity_pct", TO_WHOLE),
    Variable("cldc", "cloud_cover_okta", TO_WHOLE),
)
STATION_SOURCE_COLUMNS = {"temp_source": "temp_source", "prcp_source": "precip_source"}
