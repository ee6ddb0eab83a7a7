"""Data quality checks. Each returns its violating rows, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.functions.numbers import MEASURE, is_number
from frostline.operators.decisions import STATION_SERIES
from frostline.operators.documents import get_document_field
from frostline.operators.fusion import with_bias
from frostline.operators.history import get_current_versions
from frostline.operators.placement import skew_safe_left_join, broadcast_if_small
from frostline.operators.rows import summarise
from frostline.operators.station_files import explode_data_lines
from frostline.runtime import checkpoint
from frostline.settings import Settings
from frostline.sources.tables import DAY_KEY, FORECAST_KEY, SOURCE_KEY

Bounds = Mapping[str, tuple[int, int | None]]

# Inclusive range of plausible values for each measure; None means no upper bound.
GRID_BOUNDS: Bounds = {
    "humidity_pct": (0, 100),
    "pressure_hpa": (940, 1070),
    "cloud_cover_pct": (0, 100),
    "wind_dir_deg": (0, 360),
    "precip_mm": (0, None),
    "snowfall_cm": (0, None),
    "wind_speed_ms": (0, None),
}
STATION_BOUNDS: Bounds = {
    "humidity_pct": (0, 100),
    "pressure_hpa": (940, 1070),
    "cloud_cover_okta": (0, 8),
    "precip_mm": (0, 300),
    "snow_depth_cm": (0, 150),
}
FORECAST_BOUNDS: Bounds = {"temp_mean": (-50, 45)}

TEMP_SOURCES = ("station", "grid_adjusted")

# Match the end of a JSON document whose last member is "daily", with only numbers and nulls in all arrays but "time".
_WELL_TYPED_VARIABLE_PATTERN = r'\s*+(?:"time"\s*+:\s*+\[(?:[\s,]|"[-0-9]*+")*+\]|"\w++"\s*+:\s*+\[[-+0-9.,eEnul\s]*+\])\s*+'
_WELL_TYPED_DAILY_PATTERN = rf'[{{,]\s*+"daily"\s*+:\s*+\{{{_WELL_TYPED_VARIABLE_PATTERN}(?:,{_WELL_TYPED_VARIABLE_PATTERN})*+\}}\s*+\}}\s*+\z'
_PLAIN_CELL = r"(?:-?[0-9]++(?:\.[0-9]++)?+)?+"
_ANY_CELL = r"[^,\n]*+"


@dataclass(frozen=True)
class RowCondition:
    """A check expressed as a row predicate, so that several checks can share one table scan.

    Rows matching ``where`` are violations, projected to the ``shown`` expressions. If ``count`` is set, ``shown``
    lists the grouping columns and ``count`` names the row count column. Each group with more than ``more_than`` rows
    is then one violation.
    """

    where: str
    shown: Sequence[str]
    count: str | None = None
    more_than: int = 0

    def violating(self, df: DataFrame) -> DataFrame:
        """Return the violations in ``df``."""
        if not self.count:
            return df.filter(self.where).selectExpr(*self.shown)
        counts_df = summarise(
            df.filter(self.where), self.shown, f"count(*) AS {self.count}"
        )
        return counts_df.filter(f"{self.count} > {self.more_than}")


def duplicate_key_condition(
    key_columns: Sequence[str], count_column: str = "row_count", among: str = "true"
) -> RowCondition:
    """Build a condition that flags duplicate keys."""
    return RowCondition(among, key_columns, count_column, more_than=1)


def null_value_condition(
    column: str, group_by: Sequence[str], among: str = "true"
) -> RowCondition:
    """Build a condition that counts nulls in ``column`` per group."""
    return RowCondition(f"{among} AND {column} IS NULL", group_by, "row_count")


def unaccepted_value_condition(
    column: str, accepted_values: Sequence[str], among: str = "true"
) -> RowCondition:
    """Build a condition that counts each unaccepted value of ``column`` per station. Nulls are ignored."""
    return RowCondition(
        f"{among} AND {column} NOT IN ({sql_literal_list(accepted_values)})",
        ["station_id", column],
        "row_count",
    )


def outside(bounds: Bounds, output_columns: Sequence[str]) -> RowCondition:
    """Build a condition that flags out-of-range values, listing their columns in ``bad_columns``. Nulls are ignored."""
    predicates = {
        name: (
            f"{name} < {low}"
            if high is None
            else f"{name} NOT BETWEEN {low} AND {high}"
        )
        for name, (low, high) in sorted(bounds.items())
    }
    bad_column_exprs = ", ".join(
        f"CASE WHEN {predicate} THEN '{name}' END"
        for name, predicate in predicates.items()
    )
    return RowCondition(
        " OR ".join(predicates.values()),
        [*output_columns, f"array_compact(array({bad_column_exprs})) AS bad_columns"],
    )


# Generic checks


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], count_column: str = "row_count"
) -> DataFrame:
    """Return duplicate keys with their row counts."""
    return duplicate_key_condition(key_columns, count_column).violating(df)


def find_null_values(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Return groups that have nulls in ``column``, with their null counts."""
    return null_value_condition(column, group_by).violating(df)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return each station's unaccepted values of ``column`` with their row counts. Nulls are ignored."""
    return unaccepted_value_condition(column, accepted_values).violating(df)


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose foreign key ``column`` has no match in ``parent_df``. Nulls are ignored."""
    parent_keys_df = parent_df.selectExpr(f"{parent_column} AS {column}")
    return df.filter(f"{column} IS NOT NULL").join(parent_keys_df, column, "left_anti")


def find_out_of_range_rows(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Return rows that have a value outside ``bounds``, with all their columns plus ``bad_columns``."""
    return outside(bounds, ["*"]).violating(df)


# Raw and staging data


def find_stations_without_days(
    stations_df: DataFrame, days_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return stations that have no usable daily records, with the number of ``responses`` received for each."""
    return (
        stations_df.join(
            days_df.selectExpr("station_id").distinct(), "station_id", "left_anti"
        )
        .join(
            summarise(deliveries_df, ["station_id"], "count(*) AS responses"),
            "station_id",
            "left",
        )
        .selectExpr("station_id", "coalesce(responses, 0) AS responses")
    )


def find_non_numeric_json_cells(validated_df: DataFrame) -> DataFrame:
    """Return cells of valid documents that are neither JSON numbers nor null, including numeric strings like "5".

    A regex pre-filter avoids parsing payloads that have no such cells.
    """
    if "payload" in validated_df.columns:
        validated_df = validated_df.filter(
            f"NOT payload RLIKE {sql_literal(_WELL_TYPED_DAILY_PATTERN)}"
        )
    arrays_df = validated_df.filter("is_valid").selectExpr(
        "response_id",
        "station_id",
        f"explode({get_document_field('daily', 'map<string, array<variant>>')}) AS (variable, cells)",
    )
    cells_df = arrays_df.filter("variable != 'time'").selectExpr(
        "response_id",
        "station_id",
        "variable",
        "posexplode(cells) AS (cell_index, cell)",
    )
    json_type_expr = """try_element_at(map('S', 'string', 'A', 'array', 'O', 'object', 'BOOLEAN', 'boolean'),
        if(sql_type = 'BOOLEAN', sql_type, left(sql_type, 1)))"""
    return (
        cells_df.selectExpr("*", "explode(array(schema_of_variant(cell))) AS sql_type")
        .selectExpr("* EXCEPT (sql_type)", f"{json_type_expr} AS json_type")
        .filter("json_type IS NOT NULL")
        .selectExpr(
            "* EXCEPT (cell)",
            "CASE WHEN json_type IN ('string', 'boolean') THEN cell::string END AS value",
        )
    )


def find_non_numeric_csv_cells(latest_files_df: DataFrame) -> DataFrame:
    """Return non-empty, non-numeric cells of the given files, excluding source tag columns.

    A file is split into cells only if its full content doesn't match a regex built from its header.
    """
    metadata_columns = ["file_id", "station_id", "file_year"]
    cell_patterns_expr = f"transform(header, name -> if(endswith(name, '_source'), {sql_literal(_ANY_CELL)}, {sql_literal(_PLAIN_CELL)}))"
    pattern_prefix = sql_literal(r"\A[^\n]*+(?:\n(?:")
    pattern_suffix = sql_literal(r")?+(?:\r(?=\n))?+)*+\z")
    candidates_df = latest_files_df.filter(
        f"NOT content RLIKE concat({pattern_prefix}, array_join({cell_patterns_expr}, ','), {pattern_suffix})"
    )
    return (
        explode_data_lines(
            candidates_df.selectExpr(*metadata_columns, "header", "content")
        )
        .selectExpr(
            *metadata_columns,
            "line_no",
            "header",
            "posexplode_outer(cells) AS (place, value)",
        )
        .selectExpr(
            *metadata_columns,
            "line_no",
            "place + 1 AS column_no",
            "header[place] AS column_name",
            "value",
        )
        .filter(
            f"value != '' AND NOT endswith(column_name, '_source') AND NOT {is_number('value')}"
        )
    )


UNKNOWN_CODE_CONDITION = RowCondition(
    "weather_code IS NOT NULL AND is_listed IS NULL",
    [*DAY_KEY, "weather_code", "response_id"],
)


def with_listed_flag(grid_days_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add ``is_listed`` for ``UNKNOWN_CODE_CONDITION``: true for known weather codes, otherwise null."""
    lookup_df = broadcast_if_small(codes_df).selectExpr(
        "try_cast(code AS int) AS weather_code", "true AS is_listed"
    )
    return grid_days_df.join(lookup_df.distinct(), "weather_code", "left")


def find_unknown_weather_codes(
    grid_days_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Return daily grid records whose weather code isn't in the lookup table."""
    return UNKNOWN_CODE_CONDITION.violating(with_listed_flag(grid_days_df, codes_df))


def find_recent_schema_changes(
    registry_df: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(days=7),
    grace_period: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return schemas first seen within ``lookback``, excluding each source's initial load, which spans many years."""
    elapsed_micros_expr = "unix_micros(first_seen_at) - unix_micros(source_seen_at)"
    return (
        registry_df.filter(f"first_seen_at > {sql_literal(now - lookback)}")
        .join(
            summarise(registry_df, SOURCE_KEY, "min(first_seen_at) AS source_seen_at"),
            list(SOURCE_KEY),
        )
        .filter(f"{elapsed_micros_expr} > {grace_period // timedelta(microseconds=1)}")
        .selectExpr(*SOURCE_KEY, "fields", "first_seen_at")
    )


# Facts


def find_multiple_current_versions(facts_df: DataFrame) -> DataFrame:
    """Return station days with more than one current version."""
    return find_duplicate_keys(get_current_versions(facts_df), DAY_KEY, "versions")


def find_unknown_station_keys(
    facts_df: DataFrame, station_dim_df: DataFrame
) -> DataFrame:
    """Return fact versions whose key is missing from the station dimension. Each distinct key is looked up once."""
    unknown_keys_df = find_orphan_rows(
        facts_df.select("station_key").distinct(),
        "station_key",
        station_dim_df,
        "station_key",
    )
    flagged_df = skew_safe_left_join(
        facts_df,
        checkpoint(unknown_keys_df.selectExpr("*", "true AS is_unknown")),
        ["station_key"],
        "version_id",
    )
    return flagged_df.filter("is_unknown").selectExpr(
        "version_id", *DAY_KEY, "station_key"
    )


def find_date_gaps(
    facts_df: DataFrame, settings: Settings, since: str = "NULL"
) -> DataFrame:
    """Return date ranges with no current version.

    Checks from the later of the history start and ``since`` up to each station's last date.
    """
    start_expr = f"greatest({sql_literal(settings.history_start)}, {since}) AS start"
    dates_df = (
        get_current_versions(facts_df)
        .selectExpr(*DAY_KEY, start_expr)
        .filter("obs_date >= start")
        .distinct()
    )
    return (
        dates_df.selectExpr(
            "*",
            f"coalesce(lag(obs_date) OVER ({STATION_SERIES}) + 1, start) AS gap_from",
        )
        .filter("gap_from < obs_date")
        .selectExpr(
            "station_id",
            "gap_from",
            "obs_date - 1 AS gap_to",
            "datediff(obs_date, gap_from) AS days",
        )
    )


def find_broken_lineage(
    facts_df: DataFrame, grid_receipts_df: DataFrame, station_receipts_df: DataFrame
) -> DataFrame:
    """Return current versions that reference no delivery, an unknown delivery or an invalid one.

    The join keys can be heavily skewed towards one ID or null, so the distinct IDs are validated first and only the
    bad ones are joined back to the facts.
    """
    versions_df = flagged_df = get_current_versions(facts_df).select(
        "version_id", *DAY_KEY, "response_id", "file_id"
    )
    for id_column, receipts_df in (
        ("response_id", grid_receipts_df),
        ("file_id", station_receipts_df),
    ):
        validity_df = receipts_df.selectExpr(f"delivery_id AS {id_column}", "is_valid")
        referenced_ids_df = (
            versions_df.select(id_column)
            .dropna()
            .distinct()
            .join(validity_df, id_column, "left")
        )
        bad_ids_df = referenced_ids_df.filter("is_valid IS NOT TRUE").selectExpr(
            id_column, f"is_valid IS NULL AS {id_column}_dangles"
        )
        flagged_df = skew_safe_left_join(
            flagged_df, checkpoint(bad_ids_df), [id_column], "version_id"
        )
    problem_expr = """
        CASE WHEN response_id IS NULL AND file_id IS NULL THEN 'no_lineage'
             WHEN response_id_dangles OR file_id_dangles THEN 'dangling'
             WHEN NOT response_id_dangles OR NOT file_id_dangles THEN 'invalid_payload'
        END"""
    return flagged_df.selectExpr(
        *versions_df.columns, f"{problem_expr} AS problem"
    ).filter("problem IS NOT NULL")


def find_unmatched_days(core_df: DataFrame, mart_df: DataFrame) -> DataFrame:
    """Return station days present in either the core table or the mart, but not both."""
    combined_df = core_df.selectExpr(*DAY_KEY, "true AS in_core").unionByName(
        mart_df.selectExpr(*DAY_KEY, "false AS in_core")
    )
    problem_expr = "CASE WHEN bool_and(in_core) THEN 'missing_in_mart' WHEN NOT bool_or(in_core) THEN 'missing_in_core' END"
    return summarise(combined_df, DAY_KEY, f"{problem_expr} AS problem").filter(
        "problem IS NOT NULL"
    )


def source_mismatch_condition(tolerance: float = 5) -> RowCondition:
    """Build a condition that flags observed means differing from the bias-adjusted grid by more than ``tolerance``.

    Requires the columns added by ``with_bias``.
    """
    residual_expr = "temp_mean_station - temp_mean_grid - temp_mean_bias"
    output_columns = [
        "temp_mean_station",
        "temp_mean_grid",
        "temp_mean_bias",
        f"try_cast({residual_expr} AS {MEASURE}) AS residual",
    ]
    return RowCondition(
        f"temp_source = 'station' AND abs({residual_expr}) > {tolerance}",
        [*DAY_KEY, *output_columns],
    )


def find_source_mismatches(
    days_df: DataFrame, bias_df: DataFrame, tolerance: float = 5
) -> DataFrame:
    """Return observed days whose station and bias-adjusted grid means differ by more than ``tolerance``."""
    return source_mismatch_condition(tolerance).violating(
        with_bias(days_df, bias_df, "obs_date")
    )


def with_previous_day(days_df: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``prev_temp`` from the station's previous record, regardless of any date gap."""
    return days_df.selectExpr(
        "*",
        f"lag(obs_date) OVER ({STATION_SERIES}) AS prev_date",
        f"lag(temp_mean) OVER ({STATION_SERIES}) AS prev_temp",
    )


def temperature_jump_condition(threshold: float = 15) -> RowCondition:
    """Build a condition that flags mean temperature changes above ``threshold``. Requires ``with_previous_day``."""
    return RowCondition(
        f"abs(temp_mean - prev_temp) > {threshold}",
        [*DAY_KEY, "prev_date", "prev_temp", "temp_mean"],
    )


def find_temperature_jumps(days_df: DataFrame, threshold: float = 15) -> DataFrame:
    """Return days whose mean temperature differs from the previous record's by more than ``threshold``."""
    return temperature_jump_condition(threshold).violating(with_previous_day(days_df))


# Freshness


def find_stale_stations(
    stations_df: DataFrame, df: DataFrame, date_column: str, cutoff_date: date
) -> DataFrame:
    """Return stations whose latest ``date_column`` in ``df``, output as ``last_date``, is null or before the cutoff."""
    latest_df = stations_df.join(
        summarise(df, ["station_id"], f"max({date_column}) AS last_date"),
        "station_id",
        "left",
    )
    return latest_df.filter(
        f"last_date IS NULL OR last_date < {sql_literal(cutoff_date)}"
    )


def find_stale_actuals(
    stations_df: DataFrame, facts_df: DataFrame, today: date, max_lag_days: int = 2
) -> DataFrame:
    """Return stations whose latest observation is missing or more than ``max_lag_days`` old."""
    return find_stale_stations(
        stations_df,
        get_current_versions(facts_df),
        "obs_date",
        today - timedelta(days=max_lag_days),
    )


def find_stale_forecasts(
    stations_df: DataFrame, forecast_receipts_df: DataFrame, today: date
) -> DataFrame:
    """Return stations without a valid provider forecast issued today."""
    return find_stale_stations(stations_df, forecast_receipts_df, "last_date", today)


def find_stale_loads(
    stations_df: DataFrame,
    loads_df: DataFrame,
    now: datetime,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return each station's sources that have load attempts but no successful or skipped load within ``max_age``."""
    last_success_expr = "max(finished_at) FILTER (WHERE status IN ('success', 'skipped')) AS last_success"
    return (
        summarise(loads_df, SOURCE_KEY, last_success_expr)
        .filter(f"last_success IS NULL OR last_success < {sql_literal(now - max_age)}")
        .join(stations_df, "station_id", "left_semi")
    )


# Forecasts


def find_out_of_range_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return forecasts issued by in-house models that have an implausible mean temperature."""
    return find_out_of_range_rows(forecasts_df, FORECAST_BOUNDS).selectExpr(
        *FORECAST_KEY, "temp_mean", "model_run_id"
    )


def find_conflicting_issues(
    forecasts_df: DataFrame, batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Return models with multiple issue dates or duplicate target dates for the same station and batch."""
    # Pre-aggregate so that each model's row count is bounded by the calendar and is safe to collect in one task.
    target_counts_df = summarise(
        forecasts_df, [*batch_columns, *FORECAST_KEY], "count(*) AS copies"
    )
    return summarise(
        target_counts_df,
        ["station_id", "model_code", *batch_columns],
        "CAST(size(collect_set(issue_date)) AS bigint) AS issues",
        "sum(copies) AS row_count",
        "CAST(size(collect_set(target_date)) AS bigint) AS targets",
    ).filter("issues > 1 OR row_count != targets")
