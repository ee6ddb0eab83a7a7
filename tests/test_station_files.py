"""Tests for station file validation and parsing. The malformed files are synthetic."""

import gzip
from datetime import UTC, datetime

from frostline.operators import landing, station_files
from frostline.quality.checks import find_non_numeric_csv_cells
from frostline.settings import DEFAULT_SETTINGS
from frostline.sources import tables
from frostline.sources.feeds import STATION_FEED
from tests.building import CSV_HEADER, make_csv_lines, make_station_file, values

VALID_CSV_LINE = "2023,2,1,5,gauge,1,9,0,gauge"


def validate_station_files(frame, *files):
    return station_files.validate_files(frame(tables.STATION_FILES, files))


def parse_station_days(frame, *files):
    return station_files.station_days(
        station_files.newest_files(validate_station_files(frame, *files)),
        DEFAULT_SETTINGS,
    )


def test_validation_accepts_or_rejects_entire_file(frame):
    expected_by_content = {
        CSV_HEADER: (None, 0),
        f"{CSV_HEADER}\r\n\r\n{VALID_CSV_LINE}\r\n\n{VALID_CSV_LINE}": (None, 2),
        f"{CSV_HEADER}\n2023,2,30,,,1,9,0,gauge": (None, 1),
        "": ("empty", 0),
        None: ("unreadable", 0),
        f"\ufeff{CSV_HEADER}\n{VALID_CSV_LINE}": ("missing_column", 0),
        f"\n{CSV_HEADER}\n{VALID_CSV_LINE}": ("missing_column", 0),
        CSV_HEADER.upper(): ("missing_column", 0),
        f"{CSV_HEADER}\n{VALID_CSV_LINE},": ("wrong_width", 0),
        f"{CSV_HEADER}\n \n{VALID_CSV_LINE}": ("wrong_width", 0),
        f'{CSV_HEADER}\n2023,2,30,5,"a,b",1,9,0,gauge': ("wrong_width", 0),
        f"{CSV_HEADER}\n{VALID_CSV_LINE}\n2023,2,30,junk,,1,9,0,gauge": ("bad_date", 0),
    }
    validated_df = validate_station_files(
        frame,
        *(
            make_station_file() | {"content": content}
            for content in expected_by_content
        ),
    )
    assert values(validated_df, "validation_error", "row_count", by="file_id") == list(
        expected_by_content.values()
    )
    assert values(validated_df, "header", by="file_id")[1:5] == [
        CSV_HEADER.split(","),
        CSV_HEADER.split(","),
        [],
        [],
    ]


def test_parses_each_file_using_its_own_header(frame):
    file_with_snow = make_station_file(
        "2021,1,1,1,0,2,0,30,18",
        header="year,month,day,temp,tmin,tmax,prcp,snwd,wspd",
        year=2021,
    )
    reordered_file = make_station_file(
        "36,2,0,3,0,1,1,2022,99",
        header="wspd,temp,tmin,tmax,prcp,day,month,year,temp",
        year=2022,
    )
    assert values(
        parse_station_days(frame, file_with_snow, reordered_file),
        "obs_date",
        "temp_mean",
        "snow_depth_cm",
        "wind_speed_ms",
    ) == [
        ("2021-01-01", 1, 30, 5),
        ("2022-01-01", 2, None, 10),
    ]


def test_latest_valid_file_replaces_entire_year(frame):
    daily_df = parse_station_days(
        frame,
        make_station_file(
            *make_csv_lines("2023-01-01", [1, 2, 3]), fetched_at="2023-02-01"
        ),
        make_station_file(
            *make_csv_lines("2023-01-01", [4]),
            *make_csv_lines("2023-01-01", [5]),
            fetched_at="2023-02-02",
        ),
        make_station_file("ragged", fetched_at="2023-02-03"),
    )
    assert values(daily_df, "obs_date", "temp_mean", "file_id") == [
        ("2023-01-01", 5, 2)
    ]


def test_includes_only_days_before_local_fetch_date(frame):
    lines = make_csv_lines("2023-02-08", [1, 2, 3])
    before_midnight = make_station_file(*lines, fetched_at="2023-02-09 20:59")
    after_midnight = make_station_file(*lines, fetched_at="2023-02-09 21:00") | {
        "station_id": "B"
    }
    daily_df = parse_station_days(frame, before_midnight, after_midnight)
    assert values(daily_df, "station_id", "temp_mean") == [("A", 1), ("B", 1), ("B", 2)]
    receipts_df = landing.receipts(
        STATION_FEED,
        validate_station_files(frame, before_midnight, after_midnight),
        DEFAULT_SETTINGS,
    )
    assert values(receipts_df, "last_date") == ["2023-02-08", "2023-02-09"]


def test_is_model_temp_requires_exact_source_tag(frame):
    source_tags = ["nwp_model", "nwp_model auto", "NWP_MODEL", ""]
    lines = (
        make_csv_lines(f"2023-01-0{day}", [1], tag)[0]
        for day, tag in enumerate(source_tags, start=1)
    )
    assert values(
        parse_station_days(frame, make_station_file(*lines)),
        "temp_source",
        "is_model_temp",
        by="obs_date",
    ) == [
        ("nwp_model", True),
        ("nwp_model auto", False),
        ("NWP_MODEL", False),
        (None, False),
    ]


def test_reports_line_and_column_of_non_numeric_cells(frame):
    file = make_station_file("", "2023,2,1,+5,any tag, ,,1e3,x", "2099,1,1,5,,5.,9,0,")
    invalid_cells_df = find_non_numeric_csv_cells(
        station_files.newest_files(validate_station_files(frame, file))
    )
    assert values(invalid_cells_df, "line_no", "column_no", "column_name", "value") == [
        (3, 4, "temp", "+5"),
        (3, 6, "tmin", " "),
        (4, 6, "tmin", "5."),
    ]


def test_selects_latest_files_for_multiple_as_of_times(frame):
    fetch_dates = [
        "2023-02-01",
        "2023-02-02",
        "2023-02-03",
        "2023-02-07",
        "2023-02-08",
        "2023-02-20",
    ]
    contents = [f"{CSV_HEADER}\n{VALID_CSV_LINE}"] * 4 + [
        "",
        f"{CSV_HEADER}\n{VALID_CSV_LINE}",
    ]
    rows = [
        {"file_year": 2023, "fetched_at": fetched_at, "content": content}
        for fetched_at, content in zip(fetch_dates, contents, strict=True)
    ]
    as_of_times = [datetime(2023, 2, day, tzinfo=UTC) for day in (2, 3, 5, 9)]
    latest_df = station_files.get_latest_files_as_of(
        validate_station_files(frame, *rows), as_of_times
    )
    assert values(latest_df, "file_id", "first", "last") == [
        (2, 0, 0),
        (3, 1, 2),
        (4, 3, 3),
    ]
