"""Data quality rule catalogue, grouped by the layer that must be built before the rules can run.

A failed 'critical' rule blocks publication for a station, a 'quarantine' rule counts quarantined days, and a 'warning'
is informational. To add a rule, wrap any function that takes ``Layers`` and returns violating rows in a ``Rule``.
``RowCheck`` rules on the same table share a single scan.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from frostline.layers import Layers
from frostline.operators.fusion import with_bias
from frostline.operators.history import get_current_versions
from frostline.quality import checks
from frostline.quality.checks import RowCondition
from frostline.sources import tables
from frostline.sources.feeds import GRID_FEED, STATION_FEED
from frostline.sources.tables import DAY_KEY, Table


@dataclass(frozen=True)
class Rule:
    """A data quality check and the metadata logged with its results.

    Violations without a ``station_id`` column count against every station. ``weight`` is an expression for the
    number of failed rows that one violation represents. The rule is skipped if its ``target``, or any table in
    ``needs``, wasn't built.
    """

    code: str
    severity: str
    check_type: str
    target: Table
    violations: Callable[[Layers], DataFrame]
    weight: str = "1"
    needs: tuple[Table, ...] = ()

    @property
    def phase(self) -> str:
        """'staging' for rules on raw or staging tables, 'final' for rules on all other tables."""
        return "staging" if self.target.layer in ("raw", "staging") else "final"


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A row-level ``condition`` on a ``relation`` of ``Layers``. ``prepare`` may add required columns, but not rows."""

    relation: str
    condition: RowCondition
    prepare: Callable[[DataFrame, Layers], DataFrame] = lambda df, _: df

    def __call__(self, layers: Layers) -> DataFrame:
        return self.condition.violating(
            self.prepare(getattr(layers, self.relation), layers)
        )


def _make_unique_key_rule(code: str, table: Table) -> Rule:
    return Rule(
        code,
        "critical",
        "uniqueness",
        table,
        RowCheck(table.name, checks.duplicate_key_condition(table.key)),
    )


def _make_quarantine_rule(code: str, check_type: str) -> Rule:
    condition = RowCondition(
        f"rule_code = '{code}'", [*DAY_KEY, "temp_mean", "temp_min", "temp_max"]
    )
    return Rule(
        code,
        "quarantine",
        check_type,
        tables.QUARANTINE,
        RowCheck("quarantine", condition),
    )


STAGING_RULES = (
    Rule(
        "grid_not_empty",
        "critical",
        "completeness",
        tables.CLEAN_GRID,
        lambda layers: checks.find_stations_without_days(
            layers.stations, layers.clean_grid, layers.grid_responses
        ),
    ),
    _make_unique_key_rule("grid_daily_key", tables.CLEAN_GRID),
    _make_unique_key_rule("station_daily_key", tables.CLEAN_STATION),
    Rule(
        "raw_grid_types",
        "warning",
        "type",
        tables.RAW_GRID,
        lambda layers: checks.find_non_numeric_json_cells(layers.validated_grid),
    ),
    Rule(
        "raw_station_types",
        "warning",
        "type",
        tables.RAW_STATION,
        lambda layers: checks.find_non_numeric_csv_cells(layers.newest_files),
    ),
    Rule(
        "weather_code_known",
        "warning",
        "reference",
        tables.CLEAN_GRID,
        RowCheck(
            "clean_grid",
            checks.UNKNOWN_CODE_CONDITION,
            lambda df, layers: checks.with_listed_flag(df, layers.weather_codes),
        ),
        needs=(tables.WEATHER_CODES,),
    ),
    Rule(
        "grid_values_allowed",
        "warning",
        "validity",
        tables.CLEAN_GRID,
        RowCheck(
            "clean_grid",
            checks.outside(checks.GRID_BOUNDS, [*DAY_KEY, *checks.GRID_BOUNDS]),
        ),
    ),
    Rule(
        "station_values_allowed",
        "warning",
        "validity",
        tables.CLEAN_STATION,
        RowCheck(
            "clean_station",
            checks.outside(checks.STATION_BOUNDS, [*DAY_KEY, *checks.STATION_BOUNDS]),
        ),
    ),
    _make_quarantine_rule("grid_temp_range", "range"),
    _make_quarantine_rule("grid_temp_order", "validity"),
    _make_quarantine_rule("station_temp_range", "range"),
    _make_quarantine_rule("station_temp_order", "validity"),
)

CODE_LIST_RULES = (_make_unique_key_rule("weather_code_unique", tables.CODE_DIM),)

DIMENSION_RULES = (
    _make_unique_key_rule("dim_date_key", tables.CALENDAR),
    Rule(
        "station_one_current_version",
        "critical",
        "uniqueness",
        tables.STATION_DIM,
        lambda layers: checks.find_duplicate_keys(
            get_current_versions(layers.station_dim), ["station_id"]
        ),
    ),
)

_IS_CURRENT_VERSION = "valid_to IS NULL"
_CURRENT_VERSION_RULES = (
    Rule(
        "fact_one_current_version",
        "critical",
        "uniqueness",
        tables.DAILY_FACTS,
        RowCheck(
            "daily_facts",
            checks.duplicate_key_condition(
                DAY_KEY, "versions", among=_IS_CURRENT_VERSION
            ),
        ),
    ),
    Rule(
        "fact_temp_present",
        "critical",
        "completeness",
        tables.DAILY_FACTS,
        RowCheck(
            "daily_facts",
            checks.null_value_condition(
                "temp_mean", DAY_KEY, among=_IS_CURRENT_VERSION
            ),
        ),
    ),
)
_TEMP_SOURCE_RULE = Rule(
    "fact_temp_source_allowed",
    "critical",
    "validity",
    tables.DAILY_FACTS,
    RowCheck(
        "daily_facts",
        checks.unaccepted_value_condition("temp_source", checks.TEMP_SOURCES),
    ),
)

# Fact rules that gate the marts. Marts expose only current versions, so immutable closed versions never block them.
MART_GATE_RULES = (
    *_CURRENT_VERSION_RULES,
    replace(
        _TEMP_SOURCE_RULE,
        violations=RowCheck(
            "daily_facts",
            checks.unaccepted_value_condition(
                "temp_source", checks.TEMP_SOURCES, among=_IS_CURRENT_VERSION
            ),
        ),
    ),
)

FACT_RULES = (
    *_CURRENT_VERSION_RULES,
    _TEMP_SOURCE_RULE,
    Rule(
        "fact_station_ref",
        "critical",
        "reference",
        tables.DAILY_FACTS,
        lambda layers: checks.find_unknown_station_keys(
            layers.daily_facts, layers.station_dim
        ),
    ),
    Rule(
        "fact_raw_ref",
        "critical",
        "reference",
        tables.DAILY_FACTS,
        lambda layers: checks.find_broken_lineage(
            layers.daily_facts,
            layers.verdicts_on_cited(GRID_FEED),
            layers.verdicts_on_cited(STATION_FEED),
        ),
    ),
    Rule(
        "fact_dates_complete",
        "warning",
        "completeness",
        tables.DAILY_FACTS,
        lambda layers: checks.find_date_gaps(
            layers.daily_facts, layers.settings, layers.expected_from
        ),
        weight="days",
    ),
    Rule(
        "sources_agree",
        "warning",
        "agreement",
        tables.DAILY_FACTS,
        RowCheck(
            "current_days",
            checks.source_mismatch_condition(),
            lambda df, layers: with_bias(df, layers.monthly_bias, "obs_date"),
        ),
    ),
    Rule(
        "temp_jump",
        "warning",
        "range",
        tables.DAILY_FACTS,
        RowCheck(
            "current_days",
            checks.temperature_jump_condition(),
            lambda df, _: checks.with_previous_day(df),
        ),
    ),
    Rule(
        "fresh_actual",
        "warning",
        "freshness",
        tables.DAILY_FACTS,
        lambda layers: checks.find_stale_actuals(
            layers.stations, layers.daily_facts, layers.today
        ),
    ),
)

DAILY_MART_RULES = (
    _make_unique_key_rule("climate_norm_key", tables.CLIMATE_NORM),
    _make_unique_key_rule("weather_daily_key", tables.DAILY_MART),
    Rule(
        "mart_matches_core",
        "critical",
        "reference",
        tables.DAILY_MART,
        lambda layers: checks.find_unmatched_days(
            get_current_versions(layers.daily_facts).filter("temp_mean IS NOT NULL"),
            layers.daily_mart,
        ),
    ),
)

FORECAST_RULES = (
    Rule(
        "forecast_one_issue",
        "critical",
        "uniqueness",
        tables.FORECAST_MART,
        lambda layers: checks.find_conflicting_issues(layers.forecast_mart),
    ),
    Rule(
        "model_forecast_range",
        "warning",
        "range",
        tables.MODEL_FORECASTS,
        lambda layers: checks.find_out_of_range_forecasts(layers.issued_forecasts),
    ),
)

LOADING_RULES = (
    Rule(
        "fresh_forecast",
        "warning",
        "freshness",
        tables.LEDGER,
        lambda layers: checks.find_stale_forecasts(
            layers.stations, layers.forecast_receipts, layers.today
        ),
    ),
    Rule(
        "fresh_loads",
        "warning",
        "freshness",
        tables.LOAD_JOURNAL,
        lambda layers: checks.find_stale_loads(
            layers.stations, layers.load_log, layers.now
        ),
    ),
    Rule(
        "source_schema_changed",
        "warning",
        "type",
        tables.SCHEMA_REGISTRY,
        lambda layers: checks.find_recent_schema_changes(
            layers.schema_registry, layers.now
        ),
    ),
)

# These rules read small tables or detect stations with no data, so they cover all stations even in incremental runs.
NETWORK_RULES = (*CODE_LIST_RULES, *DIMENSION_RULES, *LOADING_RULES)

FINAL_RULES = (
    *CODE_LIST_RULES,
    *DIMENSION_RULES,
    *FACT_RULES,
    *DAILY_MART_RULES,
    *FORECAST_RULES,
    *LOADING_RULES,
)
ALL_RULES = (*STAGING_RULES, *FINAL_RULES)


def get_rules_by_code(codes: Iterable[str]) -> list[Rule]:
    """Return the rules for the given codes, without duplicates."""
    rules_by_code = {rule.code: rule for rule in ALL_RULES}
    unique_codes = list(dict.fromkeys(codes))
    unknown_codes = [code for code in unique_codes if code not in rules_by_code]
    if unknown_codes:
        raise ValueError(f"unknown rules: {', '.join(unknown_codes)}")
    return [rules_by_code[code] for code in unique_codes]
