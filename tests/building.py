"""Test data builders. All stations, payloads and weather data are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from frostline.sources import tables
from frostline.sources.feeds import FORECAST_FEED, GRID_FEED, Feed
from frostline.sources.tables import Table

NOW = datetime(2023, 2, 10, 12, tzinfo=UTC)
TODAY = date(2023, 2, 10)
CSV_HEADER = "year,month,day,temp,temp_source,tmin,tmax,prcp,prcp_source"
WEATHER_CODE_ROWS = [
    {"code": 3, "description": "overcast", "category": "cloudy"},
    {"code": 66, "description": "glaze", "category": "rain"},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,6)": pa.decimal128(18, 6),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULT_DAILY_VALUES = {
    "weather_code": 3,
    "temperature_2m_min": 1.0,
    "temperature_2m_max": 9.0,
    "pressure_msl_mean": 1010.0,
}


def day(iso_date: str, offset_days: int = 0) -> date:
    return date.fromisoformat(iso_date) + timedelta(days=offset_days)


def _coerce_value(value: object, dtype: str) -> object:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype == "date":
        return day(value)
    if isinstance(value, str) and dtype == "timestamp":
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def make_arrow_table(
    table: Table, rows: Iterable[Mapping], **shared: object
) -> pa.Table:
    """Build an Arrow table from dicts, accepting ISO strings for dates and UTC timestamps.

    Unless provided, a leading bigint ID column auto-increments and ``station_id`` defaults to 'A'.
    """
    first_column, first_dtype = next(iter(table.types.items()))
    records = [
        {
            "station_id": "A",
            **({first_column: row_id} if first_dtype == "bigint" else {}),
            **shared,
            **row,
        }
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), dtype) for row in records],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in table.types.items()
        }
    )


def frame(
    spark: SparkSession, table: Table, rows: Iterable[Mapping] = (), **shared: object
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows, **shared))


def append_parquet(
    output_dir: Path | str, table: Table, rows: Iterable[Mapping], **shared: object
) -> None:
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows, **shared),
        Path(output_dir) / f"{uuid.uuid4().hex}.parquet",
    )


def append_to_bundle(
    bundle_dir: Path, table: Table, rows: Iterable[Mapping] = (), **shared: object
) -> None:
    """Append rows to a table in a snapshot or inbox."""
    append_parquet(bundle_dir / f"{table.name}.parquet", table, rows, **shared)


def _to_json_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M")
    if isinstance(value, date):
        return value.isoformat()
    return (
        [_to_json_value(item) for item in value] if isinstance(value, list) else value
    )


def values(rows: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect ``columns`` as plain Python values (tuples for multiple columns), sorted on ``by`` or ``columns``."""
    sorted_table = (
        rows.orderBy(*(by.split() if by else columns)).select(*columns).toArrow()
    )
    tuples = [
        tuple(map(_to_json_value, row.values())) for row in sorted_table.to_pylist()
    ]
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def make_document(
    start: str, days: int, feed: Feed = GRID_FEED, **daily: object
) -> dict:
    """Build a valid JSON document with mild weather defaults. Arrays in ``daily`` override the defaults."""
    defaults = {
        name: [_DEFAULT_DAILY_VALUES.get(name, 5.0)] * days for name in feed.required
    }
    dates = [str(day(start, offset)) for offset in range(days)]
    return {
        "generationtime_ms": 1.5,
        "daily_units": {"temperature_2m_mean": "°C"},
        "daily": {"time": dates} | defaults | daily,
    }


def make_grid_response(
    start: str, days: int, fetched_at: str = "2023-02-10 06:00", **daily: object
) -> dict:
    """Build a grid response row."""
    payload = json.dumps(make_document(start, days, **daily))
    return {
        "load_id": 1,
        "period_from": start,
        "period_to": day(start, days - 1),
        "fetched_at": fetched_at,
        "payload": payload,
    }


def make_forecast_response(
    issue_date: str, fetched_at: str = "2023-02-10 06:00", **daily: object
) -> dict:
    """Build a forecast provider response row."""
    payload = json.dumps(make_document(issue_date, 8, FORECAST_FEED, **daily))
    return {
        "load_id": 2,
        "issue_date": issue_date,
        "fetched_at": fetched_at,
        "payload": payload,
    }


def make_station_file(
    *lines: str,
    header: str = CSV_HEADER,
    year: int = 2023,
    fetched_at: str = "2023-02-10 06:00",
) -> dict:
    """Build a station file row."""
    return {
        "load_id": 3,
        "file_year": year,
        "fetched_at": fetched_at,
        "content": "\n".join([header, *lines, ""]),
    }


def make_csv_lines(
    start: str, mean_temps: Iterable[float], temp_source: str = "gauge"
) -> list[str]:
    """Build CSV lines matching ``CSV_HEADER`` for consecutive days."""
    readings = ((day(start, offset), mean) for offset, mean in enumerate(mean_temps))
    return [
        f"{dt.year},{dt.month},{dt.day},{mean},{temp_source},{mean - 4},{mean + 4},0,gauge"
        for dt, mean in readings
    ]


def make_daily_facts(
    start: str, mean_temps: Iterable[float | None], **shared: object
) -> list[dict]:
    """Build fact rows for consecutive days, skipping dates whose mean temperature is None."""
    facts = (
        {"obs_date": day(start, offset), "temp_mean": mean, **shared}
        for offset, mean in enumerate(mean_temps)
    )
    return [fact for fact in facts if fact["temp_mean"] is not None]


def generate_weather_facts(
    station_id: str, start: str, end: str, seed: int
) -> list[dict]:
    """Generate fact rows with seasonality, autocorrelated anomalies, missing days and several all-null measures."""
    rng = np.random.default_rng(seed)
    anomaly = 0.0
    facts = []
    for offset in range((day(end) - day(start)).days + 1):
        obs_date = day(start, offset)
        anomaly = 0.75 * anomaly + rng.normal(0, 2.2)
        mean = round(
            7 + 11 * np.sin((obs_date.timetuple().tm_yday - 110) / 58.1) + anomaly, 1
        )
        if rng.random() > 0.02 or obs_date == day(end):
            pressure = (
                round(1012 - anomaly + rng.normal(0, 3), 1)
                if rng.random() > 0.05
                else None
            )
            measures = {
                "temp_mean": mean,
                "temp_min": round(mean - rng.uniform(2, 5), 1),
                "pressure_hpa": pressure,
            }
            facts.append(
                {
                    "station_id": station_id,
                    "obs_date": obs_date,
                    "humidity_pct": 70,
                    **measures,
                }
            )
    return facts


def create_small_inbox(inbox_dir: Path) -> Path:
    """Create a 20-day inbox with all three feeds for stations A and B. C is listed but only has station files."""
    loads = [
        {
            "load_id": 10 * run_id + source_index,
            "run_id": run_id,
            "station_id": station,
            "source_code": source,
        }
        for run_id, station in enumerate("ABC", start=1)
        for source_index, source in enumerate(("grid", "forecast", "station"))
    ]
    source_specs = {
        "grid": (tables.GRID_RESPONSES, make_grid_response("2023-01-21", 20), "AB"),
        "forecast": (
            tables.FORECAST_RESPONSES,
            make_forecast_response("2023-02-10"),
            "AB",
        ),
        "station": (
            tables.STATION_FILES,
            make_station_file(*make_csv_lines("2023-01-21", [6] * 18)),
            "ABC",
        ),
    }
    for source, (table, row, stations) in source_specs.items():
        append_to_bundle(
            inbox_dir,
            table,
            [
                row | load
                for load in loads
                if load["source_code"] == source and load["station_id"] in stations
            ],
        )
    times = {"started_at": "2023-02-10 06:00", "finished_at": "2023-02-10 06:01"}
    append_to_bundle(
        inbox_dir,
        tables.LOAD_LOG,
        loads,
        status="success",
        period_from="2023-01-21",
        period_to="2023-02-09",
        **times,
    )
    append_to_bundle(
        inbox_dir,
        tables.STATION_LISTINGS,
        [{"station_id": station} for station in "ABC"],
        listed_at="2023-01-01",
    )
    append_to_bundle(inbox_dir, tables.WEATHER_CODES, WEATHER_CODE_ROWS)
    return inbox_dir
