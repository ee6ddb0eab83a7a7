"""Quarantine days with invalid temperatures. Every parsed day is either clean or quarantined, never both."""

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.sources.feeds import Feed

# Violation conditions, in degrees Celsius. Boundary values and comparisons with null pass validation.
TEMPERATURE_RULES = {
    "temp_range": "temp_mean NOT BETWEEN -50 AND 45 OR temp_min < -55 OR temp_max > 50",
    "temp_order": "temp_min > temp_mean + 0.5 OR temp_mean > temp_max + 0.5",
}
_VIOLATES_ANY_RULE = " OR ".join(TEMPERATURE_RULES.values())


def filter_clean_days(days: DataFrame) -> DataFrame:
    """Return the days that pass all temperature rules."""
    return days.filter(f"({_VIOLATES_ANY_RULE}) IS NOT TRUE")


def get_quarantined_days(feed: Feed, days: DataFrame) -> DataFrame:
    """Return one row per day and violated rule, including the full rejected record as JSON."""
    violated_rules = ", ".join(
        f"CASE WHEN {rule} THEN '{feed.code}_{name}' END"
        for name, rule in TEMPERATURE_RULES.items()
    )
    return days.filter(_VIOLATES_ANY_RULE).selectExpr(
        f"{sql_literal(feed.code)} AS feed",
        "station_id",
        "obs_date",
        f"explode(array_compact(array({violated_rules}))) AS rule_code",
        "temp_mean",
        "temp_min",
        "temp_max",
        "to_json(struct(*), map('ignoreNullFields', 'false', 'timeZone', 'UTC')) AS row_data",
    )
