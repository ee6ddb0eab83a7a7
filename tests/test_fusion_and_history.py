import json

from frostline.operators import dimensions, fusion, history, quarantine
from frostline.settings import DEFAULT_SETTINGS
from frostline.sources import tables
from frostline.sources.feeds import GRID_FEED
from tests.building import WEATHER_CODE_ROWS, NOW, TODAY, day, make_daily_facts, values


def assign_obs_dates(start_date, rows):
    return [
        {"obs_date": day(start_date, offset), **row}
        for offset, row in enumerate(rows)
        if row is not None
    ]


def test_each_day_is_either_clean_or_quarantined(frame):
    temperatures = [
        (45, -55, 50),
        (5, 5.5, 4.5),
        (None, 9, 1),
        (45.000001, None, None),
        (5, 5.6, None),
        (99, 1, 9),
    ]
    rows = [
        dict(zip(fusion.TEMPERATURES, daily_temps, strict=True))
        for daily_temps in temperatures
    ]
    readings_df = frame(tables.CLEAN_GRID, assign_obs_dates("2023-01-01", rows))
    quarantined_df = quarantine.get_quarantined_days(GRID_FEED, readings_df)
    assert values(quarantine.filter_clean_days(readings_df), "obs_date") == [
        "2023-01-01",
        "2023-01-02",
        "2023-01-03",
    ]
    assert values(quarantined_df, "obs_date", "rule_code") == [
        ("2023-01-04", "grid_temp_range"),
        ("2023-01-05", "grid_temp_order"),
        ("2023-01-06", "grid_temp_order"),
        ("2023-01-06", "grid_temp_range"),
    ]
    row = json.loads(values(quarantined_df, "row_data", by="obs_date")[0])
    assert (
        list(row) == readings_df.columns
        and row["temp_mean"] == 45.000001
        and row["temp_min"] is None
    )


def test_monthly_bias_rounds_exactly_and_uses_only_observed_days_in_period(frame):
    grid_df = frame(
        tables.CLEAN_GRID, make_daily_facts("2018-12-29", [0, 0, 0, 0], temp_min=0)
    )
    station_rows = [
        {"temp_mean": -0.01, "temp_min": 2},
        {"temp_mean": 0},
        {"temp_mean": 30, "is_model_temp": True},
        {"temp_mean": 30},
    ]
    station_df = frame(
        tables.CLEAN_STATION,
        assign_obs_dates("2018-12-29", station_rows),
        is_model_temp=False,
    )
    bias_df = fusion.monthly_bias(grid_df, station_df, DEFAULT_SETTINGS)
    assert values(
        bias_df, "month", "temp_mean_bias", "temp_min_bias", "temp_max_bias", "days"
    ) == [(12, -0.01, 2, 0, 2)]


def test_golden_record_prefers_station_and_falls_back_to_bias_corrected_grid(frame):
    base_row = {"temp_mean": 1, "temp_min": -1, "precip_mm": 3}
    grid_rows = assign_obs_dates(
        "2023-01-31",
        [
            base_row | {"weather_code": 3},
            base_row | {"weather_code": 4},
            base_row,
            base_row,
            None,
            None,
        ],
    )
    station_rows = assign_obs_dates(
        "2023-01-31",
        [
            None,
            None,
            {"temp_mean": 7, "temp_min": 6, "is_model_temp": True, "precip_mm": 9},
            {"temp_mean": 7, "precip_mm": 9, "precip_source": "nwp_model"},
            {"temp_mean": 7},
            {"temp_mean": 7, "is_model_temp": True},
        ],
    )
    golden_df = fusion.golden_record(
        frame(tables.CLEAN_GRID, [*grid_rows, {"obs_date": "1990-12-31", **base_row}]),
        frame(tables.CLEAN_STATION, station_rows, is_model_temp=False),
        frame(
            tables.MONTHLY_BIAS,
            [{"month": 2, "temp_mean_bias": 0.25, "temp_min_bias": -0.25}],
        ),
        frame(tables.WEATHER_CODES, WEATHER_CODE_ROWS),
        DEFAULT_SETTINGS,
    )
    columns = (
        "temp_mean",
        "temp_min",
        "temp_source",
        "temp_mean_station",
        "precip_mm",
        "precip_source",
        "weather_code",
    )
    assert values(golden_df, *columns, by="obs_date") == [
        (1.0, -1.0, "grid_adjusted", None, 3, "grid", 3),
        (1.3, -1.3, "grid_adjusted", None, 3, "grid", None),
        (1.3, -1.3, "grid_adjusted", 7, 9, "station", None),
        (7.0, -1.3, "station", 7, 3, "grid", None),
        (7.0, None, "station", 7, None, None, None),
    ]


def test_row_hash_distinguishes_null_positions_and_ignores_lineage(frame):
    facts_df = frame(
        tables.DAILY_FACTS,
        [
            {"temp_min": 1, "file_id": 1},
            {"temp_min": "1.00", "file_id": 2},
            {"temp_max": 1},
        ],
    )
    base_hash, same_hash, different_hash = values(
        facts_df.selectExpr("*", f"{fusion.row_hash_expr()} AS hash"),
        "hash",
        by="version_id",
    )
    assert base_hash == same_hash != different_hash


def test_scd2_merge_creates_versions_only_for_changed_days(frame):
    existing_rows = [
        {"obs_date": "2023-01-01", "temp_mean": 1, "file_id": 1},
        {"obs_date": "2023-01-02", "temp_mean": 0, "valid_to": "2023-02-10 12:00"},
        {"obs_date": "2023-01-02", "temp_mean": 2},
        {"obs_date": "2023-01-02", "temp_mean": 2, "temp_min": 0},
        {"obs_date": "2023-01-03", "temp_mean": 3, "valid_to": "2023-01-20"},
        {"obs_date": "2023-01-09", "temp_mean": 9},
    ]
    facts_df = frame(tables.DAILY_FACTS, existing_rows)
    golden_df = frame(
        tables.DAILY_FACTS, make_daily_facts("2023-01-01", [1, 2, 3]), file_id=2
    )
    golden_df = golden_df.select(
        *tables.DAY_KEY,
        "station_key",
        *tables.FACT_VALUE_COLUMNS,
        "response_id",
        "file_id",
    )
    new_versions_df = history.build_new_versions(
        history.detect_changed_days(facts_df, golden_df),
        NOW,
        run_id=4,
        highest_id=len(existing_rows),
    )
    merged_df = history.merge_versions(facts_df, new_versions_df)
    assert values(
        history.build_audit_trail(merged_df, 4),
        "obs_date",
        "version_no",
        "change",
        "file_id",
        "valid_to",
    ) == [
        ("2023-01-01", 1, "kept", 1, None),
        ("2023-01-02", 1, "kept", None, "2023-02-10 12:00"),
        ("2023-01-02", 2, "closed", None, "2023-02-10 12:00"),
        ("2023-01-02", 3, "closed", None, "2023-02-10 12:00"),
        ("2023-01-02", 4, "inserted", 2, None),
        ("2023-01-03", 1, "kept", None, "2023-01-20 00:00"),
        ("2023-01-03", 2, "inserted", 2, None),
        ("2023-01-09", 1, "kept", None, None),
    ]
    assert history.detect_changed_days(merged_df, golden_df).isEmpty()


def test_current_days_selects_latest_open_version_with_non_null_mean(frame):
    versions = [
        {"temp_mean": 1},
        {"temp_mean": 2},
        {"temp_mean": None},
        {"temp_mean": 4, "valid_to": "2023-02-01"},
    ]
    assert values(
        history.current_days(
            frame(tables.DAILY_FACTS, versions, obs_date="2023-01-01")
        ),
        "temp_mean",
    ) == [2]


STATION_LISTINGS = [
    {"listed_at": "2023-01-01"},
    {"listed_at": "2023-01-02"},
    {"listed_at": "2023-01-03", "station_name": "overruled"},
    {"listed_at": "2023-01-03", "latitude": 55.00005},
    {"listed_at": "2023-01-04", "latitude": 55.000149},
    {"listed_at": "2023-01-05"},
]


def test_creates_station_version_only_when_attributes_change(frame):
    versions_df = dimensions.station_versions(
        frame(tables.STATION_LISTINGS, STATION_LISTINGS)
    )
    assert values(versions_df, "station_key", "latitude", "valid_to") == [
        (1, None, "2023-01-03 00:00"),
        (4, 55.0001, "2023-01-05 00:00"),
        (6, None, None),
    ]


def test_station_merge_appends_versions_without_rewriting_history(frame):
    existing_df = dimensions.station_versions(
        frame(tables.STATION_LISTINGS, STATION_LISTINGS[:4])
    )
    existing_df = frame(tables.STATION_DIM, existing_df.toArrow().to_pylist())
    late_arriving_row = {"listed_at": "2023-01-02 12:00", "latitude": 55.0001}
    merged_df = dimensions.merge_station_versions(
        existing_df,
        frame(tables.STATION_LISTINGS, [*STATION_LISTINGS, late_arriving_row]),
    )
    assert values(merged_df, "station_key", "valid_to") == [
        (1, "2023-01-03 00:00"),
        (4, "2023-01-05 00:00"),
        (6, None),
    ]


def test_calendar_extends_to_cover_out_of_range_dates(frame):
    observations_df = frame(tables.CLEAN_GRID, [{"obs_date": "1990-12-30"}])
    calendar_df = dimensions.calendar(
        observations_df, frame(tables.PROVIDER_FORECASTS), TODAY, DEFAULT_SETTINGS
    )
    rows = values(calendar_df, *calendar_df.columns)
    assert len(rows) == (day("2023-03-13") - day("1990-12-30")).days + 1
    assert rows[:2] == [
        ("1990-12-30", 1990, 4, 12, "december", 30, 364, 52, 7, True, "winter"),
        ("1990-12-31", 1990, 4, 12, "december", 31, 365, 1, 1, False, "winter"),
    ]
