"""SQL predicates for deciding when to start the heating and when to treat the roads for ice."""

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.settings import Settings

# WMO weather codes. Precipitation codes start at light drizzle; rime fog, freezing drizzle and freezing rain cause ice.
FIRST_PRECIPITATION_CODE = 51
FREEZING_CODES = (48, 56, 57, 66, 67)


def is_freezing(code: str) -> str:
    """Check whether the weather code indicates icing; false for unknown and null codes."""
    return f"coalesce({code} IN ({sql_literal_list(FREEZING_CODES)}), false)"


def is_cold(temperature: str, settings: Settings) -> str:
    """Check whether a daily mean temperature is strictly below the heating threshold."""
    return f"({temperature} < {sql_literal(settings.heating_threshold)})"


def same_side_of_threshold(forecast: str, actual: str, settings: Settings) -> str:
    """Check whether the forecast would have led to the correct heating decision."""
    return f"({is_cold(forecast, settings)} = {is_cold(actual, settings)})"


def zero_crossing(settings: Settings) -> str:
    """Check whether ``temp_min`` is below the ice threshold and ``temp_max`` is above it; null if undetermined."""
    threshold = sql_literal(settings.ice_threshold)
    return f"(temp_min < {threshold} AND temp_max > {threshold})"


def ice_risk(settings: Settings) -> str:
    """Check whether the day has a zero crossing with precipitation, or a freezing ``weather_code``."""
    return f"(({zero_crossing(settings)} AND coalesce(precip_mm, 0) > 0) OR {is_freezing('weather_code')})"
