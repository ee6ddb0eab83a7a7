"""The data dictionary: every table that is read or written, with its declared schema and key."""

import re
from dataclasses import dataclass

from frostline.functions.numbers import MEASURE
from frostline.settings import PartitionLayout


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by station hash bucket and, optionally, by period of the ``time`` column.

    ``month`` is a SQL template that converts that column to a month index. A partition ID modulo the bucket count is
    its bucket. Rows with a non-null ``archive`` expression are partitioned by that value instead, with negative IDs.
    """

    time: str | None = None
    month: str = "year({0}) * 12 + month({0}) - 1"
    archive: str | None = None

    def part(self, layout: PartitionLayout, time: str | None) -> str:
        """Return SQL for a non-archived row's partition ID, or just its bucket if no ``time`` column is given."""
        bucket_expr = f"pmod(xxhash64(station_id), {layout.station_buckets})"
        if not time:
            return bucket_expr
        period_expr = (
            f"coalesce({self.month.format(time)}, 0) DIV {layout.period_months}"
        )
        return f"{period_expr} * {layout.station_buckets} + {bucket_expr}"

    def of_row(self, layout: PartitionLayout) -> str:
        """Return SQL for the partition ID of a full table row, archived or not."""
        if not self.archive:
            return self.part(layout, self.time)
        archive_partition_expr = f"{self.part(layout, None)} - ({self.archive} + 1) * {layout.station_buckets}"
        return f"coalesce({archive_partition_expr}, {self.part(layout, self.time)})"


@dataclass(frozen=True)
class Table:
    """A table definition in a warehouse layer. ``partition`` defines partitions that are overwritten independently."""

    layer: str
    name: str
    schema: str
    key: tuple[str, ...]
    partition: PartitionSpec | None = None

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to SQL type, in schema order."""
        return _parse_column_types(self.schema)

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)


def _parse_column_types(schema: str) -> dict[str, str]:
    return dict(column.split() for column in re.split(r",\s+", schema.strip()))


def _measure_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} {MEASURE}" for name in names)


def _sum_columns_ddl(sum_type: str, *names: str) -> str:
    return ", ".join(f"{name}_sum {sum_type}, {name}_count bigint" for name in names)


DAY_KEY = ("station_id", "obs_date")
FORECAST_KEY = ("station_id", "model_code", "issue_date", "target_date")
SOURCE_KEY = ("source_code", "station_id")

_TEMPERATURES_DDL = _measure_columns_ddl("temp_mean", "temp_min", "temp_max")
_SCORES_DDL = _measure_columns_ddl("mae", "rmse", "bias", "threshold_accuracy")
_VALIDATION_DDL = "is_valid boolean, validation_error string"
_AUDIT_DDL = "transform_run_id bigint, recorded_at timestamp"
_DECISIONS_DDL = """below_heating_threshold boolean, cold_streak_days int, heating_condition_met boolean,
    zero_crossing boolean, ice_risk boolean"""
_FACT_VALUES_DDL = f"""{_TEMPERATURES_DDL}, temp_source string, {_measure_columns_ddl("temp_mean_station", "temp_mean_grid", "precip_mm")},
    precip_source string, {_measure_columns_ddl("rain_mm", "snowfall_cm", "snow_depth_cm", "wind_speed_ms", "wind_gust_ms")},
    wind_dir_deg int, {_measure_columns_ddl("pressure_hpa")}, humidity_pct int, cloud_cover_pct int,
    {_measure_columns_ddl("dew_point_c", "radiation_mj_m2")}, weather_code int"""

_PARTITION_BY_STATION = PartitionSpec()
_PARTITION_BY_OBS_DATE = PartitionSpec("obs_date")
_TIMESTAMP_MONTH_TEMPLATE = "unix_seconds({}) DIV (30 * 24 * 3600)"

AUDIT_COLUMNS = tuple(_parse_column_types(_AUDIT_DDL))
FACT_VALUE_COLUMNS = tuple(
    _parse_column_types(_FACT_VALUES_DDL)
)  # SCD Type 2 tracked columns: any change creates a new version

# Inbox: input written by the downloader

GRID_RESPONSES = Table(
    "inbox",
    "grid_responses",
    """response_id bigint, load_id bigint, station_id string, period_from date, period_to date, fetched_at timestamp,
    payload string""",
    ("response_id",),
)
FORECAST_RESPONSES = Table(
    "inbox",
    "forecast_responses",
    "response_id bigint, load_id bigint, station_id string, issue_date date, fetched_at timestamp, payload string",
    ("response_id",),
)
STATION_FILES = Table(
    "inbox",
    "station_files",
    "file_id bigint, load_id bigint, station_id string, file_year int, fetched_at timestamp, content string",
    ("file_id",),
)
STATION_DOWNLOADS = Table(
    "inbox",
    "station_downloads",
    "file_id bigint, load_id bigint, station_id string, file_year int, fetched_at timestamp, gzip_bytes binary",
    ("file_id",),
)
LOAD_LOG = Table(
    "inbox",
    "load_log",
    """load_id bigint, run_id bigint, source_code string, station_id string, started_at timestamp,
    finished_at timestamp, status string, period_from date, period_to date, requests int, retries int,
    watermark_before date, error_message string""",
    ("load_id",),
)

# Raw: all deliveries, deduplicated

RAW_GRID = Table(
    "raw",
    "grid",
    f"{GRID_RESPONSES.schema}, {_VALIDATION_DDL}, payload_sha256 string",
    ("response_id",),
)
RAW_FORECAST = Table(
    "raw",
    "forecast",
    f"{FORECAST_RESPONSES.schema}, {_VALIDATION_DDL}",
    ("response_id",),
)
RAW_STATION = Table(
    "raw",
    "station",
    f"{STATION_FILES.schema}, {_VALIDATION_DDL}, header array<string>, row_count int, content_sha256 string",
    ("file_id",),
)
STATION_LISTINGS = Table(
    "raw",
    "station_listings",
    f"""listing_id bigint, station_id string, listed_at timestamp, wmo_id string, station_name string,
    {_measure_columns_ddl("latitude", "longitude", "elevation_m")}""",
    ("listing_id",),
)
WEATHER_CODES = Table(
    "raw",
    "weather_codes",
    "code bigint, description string, category string",
    ("code",),
)

# Staging: the latest parsed and typed records from each feed

CLEAN_GRID = Table(
    "staging",
    "clean_grid",
    f"""station_id string, obs_date date, response_id bigint, fetched_at timestamp, weather_code int, {_TEMPERATURES_DDL},
    {_measure_columns_ddl("apparent_temp_mean", "precip_mm", "rain_mm", "snowfall_cm", "precip_hours")},
    {_measure_columns_ddl("wind_speed_ms", "wind_gust_ms")}, wind_dir_deg int, {_measure_columns_ddl("radiation_mj_m2")}, humidity_pct int,
    {_measure_columns_ddl("pressure_hpa")}, cloud_cover_pct int, {_measure_columns_ddl("dew_point_c", "snow_depth_cm")}""",
    DAY_KEY,
    _PARTITION_BY_OBS_DATE,
)
LIVE_GRID = Table(
    "staging", "live_grid", CLEAN_GRID.schema, DAY_KEY, _PARTITION_BY_OBS_DATE
)
CLEAN_STATION = Table(
    "staging",
    "clean_station",
    f"""station_id string, obs_date date, file_id bigint, fetched_at timestamp, {_TEMPERATURES_DDL},
    {_measure_columns_ddl("precip_mm", "snow_depth_cm", "wind_speed_ms", "pressure_hpa")}, humidity_pct int, cloud_cover_okta int,
    temp_source string, precip_source string, is_model_temp boolean""",
    DAY_KEY,
    _PARTITION_BY_OBS_DATE,
)
FILE_DAYS = Table(
    "staging",
    "file_days",
    f"{CLEAN_STATION.schema}, file_year int",
    ("station_id", "file_year", "obs_date"),
    PartitionSpec("file_year", "{} * 12L"),
)
WINNERS = Table(
    "staging",
    "winners",
    "source_code string, station_id string, slot int, fetched_at timestamp, delivery_id bigint",
    (*SOURCE_KEY, "slot"),
    PartitionSpec("slot", "{} DIV 30"),
)
PROVIDER_FORECASTS = Table(
    "staging",
    "provider_forecasts",
    f"""station_id string, issue_date date, target_date date, lead_days int, response_id bigint, weather_code int,
    {_TEMPERATURES_DDL}, {_measure_columns_ddl("precip_mm")}, precip_prob_pct int, {_measure_columns_ddl("wind_speed_ms", "wind_gust_ms")},
    humidity_pct int, {_measure_columns_ddl("pressure_hpa")}, cloud_cover_pct int""",
    ("station_id", "issue_date", "target_date"),
    PartitionSpec("issue_date"),
)
QUARANTINE = Table(
    "staging",
    "quarantine",
    f"feed string, station_id string, obs_date date, rule_code string, {_TEMPERATURES_DDL}, row_data string, {_AUDIT_DDL}",
    (*DAY_KEY, "rule_code"),
    _PARTITION_BY_STATION,
)

# Core: dimensions and history

CODE_DIM = Table(
    "core",
    "code_dim",
    f"{WEATHER_CODES.schema}, is_precipitation boolean, is_freezing boolean",
    ("code",),
)
CALENDAR = Table(
    "core",
    "calendar",
    """date_value date, year int, quarter int, month int, month_name string, day int, day_of_year int, iso_week int,
    day_of_week int, is_weekend boolean, season string""",
    ("date_value",),
)
STATION_DIM = Table(
    "core",
    "station_dim",
    f"""station_key bigint, station_id string, wmo_id string, station_name string,
    {_measure_columns_ddl("latitude", "longitude", "elevation_m")}, valid_from timestamp, valid_to timestamp""",
    ("station_key",),
)
MONTHLY_BIAS = Table(
    "core",
    "monthly_bias",
    f"""station_id string, month int, {_measure_columns_ddl("temp_mean_bias", "temp_min_bias", "temp_max_bias")}, days bigint,
    period_from date, period_to date""",
    ("station_id", "month"),
    _PARTITION_BY_STATION,
)
BIAS_SUMS = Table(
    "core",
    "bias_sums",
    f"""station_id string, month int, {_sum_columns_ddl("decimal(19,6)", "temp_mean", "temp_min", "temp_max")},
    change_no bigint""",
    MONTHLY_BIAS.key,
    _PARTITION_BY_STATION,
)
NORM_SUMS = Table(
    "core",
    "norm_sums",
    f"""station_id string, own_day int, first_year int,
    {_sum_columns_ddl("decimal(28,0)", "temp_mean", "temp_min", "temp_max", "precip_mm")}, squares decimal(38,0), year_bits bigint,
    change_no bigint""",
    ("station_id", "own_day", "first_year"),
    _PARTITION_BY_STATION,
)
DAILY_FACTS = Table(
    "core",
    "daily_facts",
    f"""version_id bigint, station_id string, station_key bigint, obs_date date, {_FACT_VALUES_DDL}, response_id bigint,
    file_id bigint, valid_from timestamp, valid_to timestamp, opened_by_run bigint, closed_by_run bigint""",
    ("version_id",),
    # Versions closed by a run are archived in separate partitions that later runs never rewrite.
    PartitionSpec(
        "obs_date", archive="if(valid_to IS NULL, NULL, coalesce(closed_by_run, 0))"
    ),
)
MODEL_FORECASTS = Table(
    "core",
    "model_forecasts",
    f"""model_run_id bigint, station_id string, model_code string, issue_date date, target_date date, lead_days int,
    {_measure_columns_ddl("temp_mean")}, created_at timestamp""",
    FORECAST_KEY,
)
LEDGER = Table(
    "core",
    "ledger",
    f"""station_id string, model_code string, issue_date date, target_date date, lead_days int, {_TEMPERATURES_DDL},
    {_measure_columns_ddl("precip_mm")}, precip_prob_pct int, weather_code int, response_id bigint, model_run_id bigint,
    {_AUDIT_DDL}""",
    FORECAST_KEY,
)

# Marts: reporting tables

CLIMATE_NORM = Table(
    "mart",
    "climate_norm",
    f"""station_id string, day_of_year int,
    {_measure_columns_ddl("temp_mean_norm", "temp_min_norm", "temp_max_norm", "temp_mean_std", "precip_norm_mm")}, years int,
    period string""",
    ("station_id", "day_of_year"),
    _PARTITION_BY_STATION,
)
DAILY_MART = Table(
    "mart",
    "daily_mart",
    f"""station_id string, obs_date date, year int, month int, day_of_year int, season string, {_TEMPERATURES_DDL},
    temp_source string, {_measure_columns_ddl("temp_norm", "temp_anomaly", "precip_mm", "snowfall_cm", "snow_depth_cm")},
    {_measure_columns_ddl("wind_speed_ms", "wind_gust_ms", "pressure_hpa")}, humidity_pct int, cloud_cover_pct int,
    weather_code int, weather_description string, {_DECISIONS_DDL}""",
    DAY_KEY,
    _PARTITION_BY_OBS_DATE,
)
FORECAST_MART = Table(
    "mart",
    "forecast_mart",
    f"""station_id string, model_code string, issue_date date, target_date date, lead_days int, {_TEMPERATURES_DDL},
    {_measure_columns_ddl("bias_correction", "temp_norm", "temp_anomaly", "precip_mm")}, precip_prob_pct int,
    weather_description string, {_DECISIONS_DDL}""",
    ("station_id", "model_code", "target_date"),
    _PARTITION_BY_STATION,
)
FORECAST_ERRORS = Table(
    "mart",
    "forecast_errors",
    f"""station_id string, model_code string, issue_date date, target_date date, lead_days int,
    {_measure_columns_ddl("forecast_temp", "actual_temp", "error", "abs_error")}, threshold_correct boolean""",
    FORECAST_KEY,
    PartitionSpec("target_date"),
)
MODEL_QUALITY = Table(
    "mart",
    "model_quality",
    f"""station_id string, model_code string, split string, horizon int, n int, {_SCORES_DDL}, model_run_id bigint,
    evaluated_at timestamp, validation_from date, test_from date, data_until date""",
    ("station_id", "model_code", "split", "horizon"),
)

# Meta: watermarks and run logs

RECEIPTS = Table(
    "meta",
    "receipts",
    f"""source_code string, delivery_id bigint, load_id bigint, station_id string, fetched_at timestamp,
    period_from date, {_VALIDATION_DDL}, records int, last_date date, fields string""",
    ("source_code", "delivery_id"),
)
PARSED_PAYLOADS = Table(
    "meta",
    "parsed_payloads",
    RECEIPTS.schema,
    (*RECEIPTS.key, "station_id", "fetched_at"),
    PartitionSpec("fetched_at", _TIMESTAMP_MONTH_TEMPLATE),
)
DISPLACED = Table(
    "meta", "displaced", "source_code string, delivery_id bigint", RECEIPTS.key
)
BACKLOG = Table(
    "meta",
    "backlog",
    f"kind string, station_id string, obs_date date, change_no bigint, {_TEMPERATURES_DDL}, {_measure_columns_ddl('precip_mm')}",
    ("kind", *DAY_KEY, "change_no"),
)
OFFERED_ISSUES = Table(
    "meta", "offered_issues", "issue_date date, forecasts bigint", ("issue_date",)
)
TRANSFORM_SETTINGS = Table(
    "meta", "transform_settings", "settings string", ("settings",)
)
SIGHTINGS = Table(
    "meta",
    "sightings",
    """source_code string, delivery_id bigint, load_id bigint, station_id string, fetched_at timestamp, fields string,
    landing_no bigint""",
    RECEIPTS.key,
)
MARKS = Table(
    "meta",
    "marks",
    "source_code string, station_id string, previous_mark date, loaded_until date, load_id bigint",
    SOURCE_KEY,
)
RELOAD_WINDOWS = Table(
    "meta",
    "reload_windows",
    "source_code string, station_id string, mark date, period_from date, period_to date",
    SOURCE_KEY,
)
SCHEMA_REGISTRY = Table(
    "meta",
    "schema_registry",
    """source_code string, station_id string, fields string, schema_hash string, times_seen bigint,
    first_seen_at timestamp, first_load_id bigint, last_seen_at timestamp, last_load_id bigint,
    first_delivery_id bigint, last_delivery_id bigint, landing_no bigint""",
    (*SOURCE_KEY, "fields"),
)
LOAD_JOURNAL = Table(
    "meta",
    "load_journal",
    f"""{LOAD_LOG.schema}, payloads_received bigint, payloads_invalid bigint, payloads_new bigint,
    payloads_unchanged bigint, records_received bigint, outcome string""",
    ("load_id",),
    PartitionSpec("started_at", _TIMESTAMP_MONTH_TEMPLATE),
)
INGEST_RUNS = Table(
    "meta",
    "ingest_runs",
    "run_id bigint, loads bigint, status string, failed_sources array<string>",
    ("run_id",),
)
LANDINGS = Table(
    "meta",
    "landings",
    """attempt int, source_code string, station_id string, payloads_received bigint, payloads_invalid bigint,
    payloads_new bigint, payloads_unchanged bigint, records_received bigint, outcome string, loaded_until date,
    error_message string""",
    ("attempt", *SOURCE_KEY),
)
INGEST_ATTEMPTS = Table(
    "meta",
    "ingest_attempts",
    "attempt int, today date, status string, failed_sources array<string>",
    ("attempt",),
)
TRANSFORM_RUNS = Table(
    "meta",
    "transform_runs",
    """transform_run_id bigint, station_id string, started_at timestamp, finished_at timestamp, status string,
    error_message string""",
    ("transform_run_id",),
)
TRANSFORM_STEPS = Table(
    "meta",
    "transform_steps",
    """transform_run_id bigint, step string, target_table string, status string, rows_after bigint, duration_ms int,
    message string""",
    ("transform_run_id", "step"),
)
CHECK_RESULTS = Table(
    "meta",
    "check_results",
    """result_id bigint, transform_run_id bigint, station_id string, checked_at timestamp, rule_code string,
    check_type string, phase string, target_table string, severity string, status string, failed_rows bigint,
    sample_rows array<string>, message string""",
    ("result_id",),
)
MODEL_RUNS = Table(
    "meta",
    "model_runs",
    """model_run_id bigint, station_id string, kind string, started_at timestamp, finished_at timestamp, status string,
    data_until date, params string, error_message string""",
    ("model_run_id",),
)
MODEL_METRICS = Table(
    "meta",
    "model_metrics",
    f"model_run_id bigint, model_code string, split string, horizon int, n int, {_SCORES_DDL}",
    ("model_run_id", "model_code", "split", "horizon"),
)
