"""Tests for JSON document validation and parsing. The malformed documents are synthetic."""

import json

from frostline.operators import documents, landing
from frostline.quality.checks import find_non_numeric_json_cells
from frostline.settings import DEFAULT_SETTINGS
from frostline.sources import tables
from frostline.sources.feeds import GRID_FEED
from tests.building import (
    make_document,
    make_forecast_response,
    make_grid_response,
    values,
)

START_DATE = "2023-02-01"


def text(overrides=None, **daily):
    return json.dumps(make_document(START_DATE, 3, **daily) | (overrides or {}))


def make_payload_without(variable):
    document = make_document(START_DATE, 3)
    del document["daily"][variable]
    return json.dumps(document)


def make_responses_df(frame, payloads):
    return frame(
        tables.GRID_RESPONSES,
        [
            make_grid_response(START_DATE, 3) | {"payload": payload}
            for payload in payloads
        ],
    )


def validate_responses(frame, *rows):
    return documents.validate_grid(frame(tables.GRID_RESPONSES, rows))


def test_reports_first_validation_error_per_document(frame):
    payloads_by_error = {
        None: [
            text(),
            f" \n{text()}\n",
            text(extra=5, rain_sum=["x", {}, None]),
            '{"daily": 1, ' + text()[1:],
            *(
                text({"error": falsy_value})
                for falsy_value in (None, False, 0, 0.0, "", [], {})
            ),
        ],
        "not_json": [
            "",
            " ",
            "<html>",
            text()[:-9],
            text() + " x",
            text() + "]",
            text() * 2,
            "1,2",
            "{'a': 1}",
        ],
        "not_object": ["[]", "null", "5", '"{}"'],
        "source_error": [
            '{"error": true}',
            text({"error": "false"}),
            text({"error": [0]}),
        ],
        "no_daily": [
            "{}",
            text({"daily": []}),
            text({"daily": None}),
            text().replace('"daily"', '"Daily"'),
        ],
        "no_time": [
            make_payload_without("time"),
            text(time=[]),
            text(time=START_DATE),
            text({"daily": {}}),
        ],
        "missing_variable": [make_payload_without("rain_sum")],
        "wrong_length": [
            text(rain_sum=[1, 2]),
            text(rain_sum=None),
            text(rain_sum="[1, 2, 3]"),
        ],
        "bad_date": [
            text(time=["2023-2-1", "", "2023-02-03"]),
            text(time=[START_DATE, "", None]),
        ],
        "wrong_period": [json.dumps(make_document("2023-02-02", 3))],
        "wrong_day_count": [
            json.dumps(make_document(START_DATE, 2, time=[START_DATE, "2023-02-03"]))
        ],
        "wrong_unit": [
            text({"daily_units": {"temperature_2m_mean": "°F"}}),
            text({"daily_units": None}),
        ],
    }
    payloads = [payload for group in payloads_by_error.values() for payload in group]
    validated_df = documents.validate_grid(make_responses_df(frame, payloads))
    expected = [
        (error, error is None, 0 if error else 3)
        for error, group in payloads_by_error.items()
        for _ in group
    ]
    assert (
        values(
            validated_df, "validation_error", "is_valid", "records", by="response_id"
        )
        == expected
    )


def test_payload_hash_ignores_only_formatting_and_generation_time(frame):
    equivalent_payloads = [
        text(),
        text({"generationtime_ms": 99}),
        json.dumps(make_document(START_DATE, 3), sort_keys=True, indent=2),
    ]
    distinct_payloads = [
        text(rain_sum=[5, 5, 6]),
        text(rain_sum=[5, 5, "5"]),
        text(generationtime_ms=1),
        text({"x": None}),
        "[]",
        "[ ]",
        "",
    ]
    hashes = values(
        GRID_FEED.inspect(
            make_responses_df(frame, equivalent_payloads + distinct_payloads),
            DEFAULT_SETTINGS,
        ),
        "payload_sha256",
        by="response_id",
    )
    assert len(set(hashes[:3])) == 1 and len(set(hashes)) == 1 + len(distinct_payloads)


def test_cells_are_cast_by_position_and_invalid_values_become_null(frame):
    response = make_grid_response(
        START_DATE,
        3,
        temperature_2m_mean=[" 1.25 ", True, 1e30],
        weather_code=[2.5, "NaN", [3]],
        wind_speed_10m_max=[0.9, None, "+5"],
        snow_depth_max=[0.1235, 1e-2, ".5"],
    )
    readings_df = documents.grid_readings(validate_responses(frame, response))
    assert values(
        readings_df,
        "temp_mean",
        "weather_code",
        "wind_speed_ms",
        "snow_depth_cm",
        by="obs_date",
    ) == [
        (1.25, 3, 0.3, 12.4),
        (None, None, None, 1.0),
        (None, None, None, None),
    ]


def test_drops_invalid_interior_dates_and_keeps_last_duplicate(frame):
    times = [START_DATE, "2023-02-30", START_DATE, None, 20230205, "2023-02-06"]
    readings_df = documents.grid_readings(
        validate_responses(
            frame,
            make_grid_response(
                START_DATE, 6, time=times, temperature_2m_mean=[1, 2, 3, 4, 5, 6]
            ),
        )
    )
    assert values(readings_df, "obs_date", "temp_mean") == [
        (START_DATE, 3),
        ("2023-02-06", 6),
    ]


def test_deduplication_keeps_entire_row_from_latest_fetch(frame):
    rows = [
        make_grid_response(START_DATE, 1, "2023-02-05", temperature_2m_mean=[1]),
        make_grid_response(
            START_DATE, 1, "2023-02-05", temperature_2m_mean=[None], rain_sum=[7]
        ),
        make_grid_response(START_DATE, 1, "2023-02-04", temperature_2m_mean=[3]),
    ]
    readings_df = documents.grid_readings(validate_responses(frame, *rows))
    assert values(
        documents.get_latest_readings(readings_df),
        "response_id",
        "temp_mean",
        "rain_mm",
    ) == [(2, None, 7)]
    latest_with_count_df = documents.get_latest_readings_with_count(readings_df)
    assert values(latest_with_count_df, "response_id", "temp_mean", "versions") == [
        (2, None, 3)
    ]


def test_last_date_treats_non_numeric_values_as_populated(frame):
    rows = [
        make_grid_response(START_DATE, 3, temperature_2m_mean=means)
        for means in ([1, "n/a", None], [None] * 3, [1, 2])
    ]
    receipts_df = landing.receipts(
        GRID_FEED, validate_responses(frame, *rows), DEFAULT_SETTINGS
    )
    assert values(receipts_df, "last_date", by="delivery_id") == [
        "2023-02-02",
        None,
        None,
    ]


def test_forecast_uses_earliest_valid_response_per_issue_date(frame):
    rows = [
        make_forecast_response(
            START_DATE, "2023-02-01 09:00", temperature_2m_mean=[2] * 8
        ),
        make_forecast_response(START_DATE, "2023-02-01 07:00") | {"payload": ""},
        make_forecast_response(
            START_DATE, "2023-02-01 08:00", temperature_2m_mean=[1] * 8
        ),
    ]
    forecasts_df = documents.provider_forecasts(
        documents.validate_forecasts(
            frame(tables.FORECAST_RESPONSES, rows), DEFAULT_SETTINGS
        )
    )
    assert values(forecasts_df, "lead_days", "temp_mean") == [
        (lead, 1) for lead in range(8)
    ]


def test_type_check_accepts_only_numbers_and_nulls(frame):
    row = make_grid_response(
        START_DATE,
        3,
        rain_sum=["5", 1.5e0, None],
        extra=[False, [], {"a": 1}, "", 1e300],
    )
    assert values(
        find_non_numeric_json_cells(validate_responses(frame, row)),
        "variable",
        "cell_index",
        "json_type",
        "value",
    ) == [
        ("extra", 0, "boolean", "false"),
        ("extra", 1, "array", None),
        ("extra", 2, "object", None),
        ("extra", 3, "string", ""),
        ("rain_sum", 0, "string", "5"),
    ]


def test_length_check_avoids_copying_variant_arrays(frame):
    nested_cells = [[], {"a": [1]}, [1, [2]]]
    validated_df = documents.validate_grid(
        make_responses_df(
            frame,
            [
                text(rain_sum=nested_cells),
                text(rain_sum=nested_cells[:2]),
                text(rain_sum={}),
            ],
        )
    )
    assert values(validated_df, "validation_error", by="response_id") == [
        None,
        "wrong_length",
        "wrong_length",
    ]
    assert (
        "MapType(StringType,ArrayType(VariantType"
        not in validated_df._jdf.queryExecution().analyzed().toString()
    )


def test_wind_speeds_are_rounded_exactly_without_decimal_division(frame):
    speeds = [
        "0.18",
        "-0.18",
        "0.179999999999999",
        "0.54",
        "-0.539",
        "36",
        "20.7",
        "999999999999.99",
        None,
        "x",
    ]
    readings_df = documents.grid_readings(
        validate_responses(
            frame,
            make_grid_response(START_DATE, len(speeds), wind_speed_10m_max=speeds),
        )
    )
    expected = [0.1, -0.1, 0, 0.2, -0.1, 10, 5.8, 277777777777.8, None, None]
    assert values(readings_df, "wind_speed_ms", by="obs_date") == expected
    assert "/ 3.6" not in readings_df._jdf.queryExecution().analyzed().toString()
