"""Test the reports on small, hand-checkable datasets covering ties, nulls and window boundaries."""

import json

from frostline.operators import history, landing, operations, reports
from frostline.settings import DEFAULT_SETTINGS
from frostline.sources import tables
from frostline.sources.feeds import GRID_FEED
from tests.building import make_grid_response, make_daily_facts, values


def test_timeline_spans_fourteen_day_lookback_and_forecast_horizon(frame):
    daily_df = frame(
        tables.DAILY_MART, make_daily_facts("2023-01-26", [1, 2, *[None] * 12, 3])
    )
    means_by_date = {
        "2023-02-09": 4,
        "2023-02-10": None,
        "2023-02-16": 6,
        "2023-02-17": 7,
    }
    forecast_rows = [
        {"model_code": "provider", "target_date": day, "temp_mean": mean}
        for day, mean in means_by_date.items()
    ]
    excluded_rows = [
        forecast_rows[2] | {"model_code": "ridge"},
        forecast_rows[2] | {"station_id": "unobserved"},
    ]
    timeline_df = reports.build_timeline(
        daily_df,
        frame(tables.FORECAST_MART, forecast_rows + excluded_rows),
        DEFAULT_SETTINGS,
    )
    assert values(timeline_df, "series", "series_date", "value") == [
        ("actual", "2023-01-27", 2),
        ("actual", "2023-02-09", 3),
        ("norm", "2023-01-27", None),
        ("norm", "2023-02-09", None),
        ("provider", "2023-02-10", None),
        ("provider", "2023-02-16", 6),
    ]


def test_forecast_comparison_has_one_row_per_target_date_of_known_models(frame):
    predictions = [
        ("provider", 10, 1),
        ("ridge", 10, 2),
        ("boosted", 11, None),
        ("Ridge", 12, 4),
    ]
    rows = [
        {"model_code": model, "target_date": f"2023-02-{day}", "temp_mean": mean}
        for model, day, mean in predictions
    ]
    comparison_df = reports.compare_forecasts(frame(tables.FORECAST_MART, rows))
    assert values(comparison_df, "target_date", "provider", "ridge", "boosted") == [
        ("2023-02-10", 1, 2, None),
        ("2023-02-11", None, None, None),
    ]


def test_live_accuracy_rounds_half_up(frame):
    errors = [
        *({"model_code": "ridge", "abs_error": error} for error in (0.1, 0, 0, 0)),
        {"abs_error": 2},
    ]
    accuracy_df = reports.compute_live_accuracy(
        frame(tables.FORECAST_ERRORS, errors, model_code="provider")
    )
    assert values(accuracy_df, "model_code", "n", "mae") == [
        ("provider", 1, 2),
        ("ridge", 4, 0.03),
    ]


def test_mae_pivot_leaves_missing_horizons_null_and_averages_all_horizons_in_split(
    frame,
):
    scores = [("test", 1, 1), ("test", 7, 2), ("test", 8, 6), ("validation", 2, 9)]
    rows = [
        {"split": split, "horizon": horizon, "mae": mae}
        for split, horizon, mae in scores
    ]
    pivoted_df = reports.pivot_mae_by_horizon(
        frame(tables.MODEL_QUALITY, rows, threshold_accuracy=0.5), DEFAULT_SETTINGS
    )
    assert values(
        pivoted_df, "mae_1", "mae_2", "mae_7", "mean_mae", "mean_threshold_accuracy"
    ) == [(1, None, 2, 3, 0.5)]


def test_recent_days_limits_by_row_count_not_date_range(frame):
    rows = [
        *make_daily_facts("2023-01-01", [1, 2, None, None, 3]),
        *make_daily_facts("2020-01-01", [4], station_id="B"),
    ]
    recent_df = reports.get_recent_days(frame(tables.DAILY_MART, rows), count=2)
    assert values(recent_df, "station_id", "recency", "temp_mean") == [
        ("A", 1, 3),
        ("A", 2, 2),
        ("B", 1, 4),
    ]


def test_quarantine_summary_counts_day_under_each_violated_rule(frame):
    violations = [
        ("range", "2023-01-09"),
        ("range", "2021-01-01"),
        ("order", "2023-01-09"),
    ]
    quarantine_df = frame(
        tables.QUARANTINE,
        [{"rule_code": rule, "obs_date": day} for rule, day in violations],
        feed="grid",
    )
    assert values(
        operations.summarise_quarantine(quarantine_df),
        "rule_code",
        "row_count",
        "first_date",
        "last_date",
    ) == [
        ("order", 1, "2023-01-09", "2023-01-09"),
        ("range", 2, "2021-01-01", "2023-01-09"),
    ]


def test_duplicate_summary_keeps_earliest_fetch_and_breaks_ties_by_lowest_id(frame):
    response = make_grid_response("2023-02-01", 1, "2023-02-03")
    equivalent_payload = json.dumps(
        json.loads(response["payload"]) | {"generationtime_ms": 9},
        indent=1,
        sort_keys=True,
    )
    rows = [
        response | {"fetched_at": "2023-02-05"},
        response | {"payload": equivalent_payload},
        response,
        response | {"station_id": "B"},
        make_grid_response("2023-02-01", 1, "2023-02-02", rain_sum=[1]),
    ]
    duplicates_df = landing.summarise_duplicate_content(
        GRID_FEED,
        GRID_FEED.inspect(frame(tables.GRID_RESPONSES, rows), DEFAULT_SETTINGS),
    )
    assert values(duplicates_df, *duplicates_df.columns) == [
        ("grid", "A", 2, 2, "2023-02-05 00:00")
    ]


def test_provenance_distinguishes_gaps_from_modelled_values_per_year(frame):
    rows = [
        *make_daily_facts("2022-12-31", [1, 1], temp_source="station"),
        *make_daily_facts("2023-01-02", [1], temp_source="grid_adjusted"),
        *make_daily_facts(
            "2023-01-03", [1, 1], temp_source="grid_adjusted", temp_mean_station=0
        ),
        *make_daily_facts("2023-01-05", [1], temp_source=None),
    ]
    provenance_df = operations.summarise_temperature_provenance(
        frame(tables.DAILY_FACTS, rows)
    )
    assert values(provenance_df, *provenance_df.columns) == [
        ("A", 2022, 1, 1, 0, 0),
        ("A", 2023, 5, 1, 1, 2),
    ]


def test_change_log_pairs_consecutive_versions_across_id_gaps(frame):
    versions = [
        {"version_id": 1, "temp_mean": 8, "temp_source": "station"},
        {"version_id": 2, "temp_mean": 7.9, "temp_source": "Station"},
        {"version_id": 2**40, "temp_mean": 7.9, "temp_source": "Station", "file_id": 1},
        {"version_id": 2**40 + 1, "weather_code": 3, "temp_source": "Station"},
        {"version_id": 3, "station_id": "B"},
    ]
    change_log_df = history.build_change_log(
        frame(tables.DAILY_FACTS, versions, obs_date="2023-01-01"), DEFAULT_SETTINGS
    )
    assert values(
        change_log_df, "previous_version_id", "changed_columns", "crosses_threshold"
    ) == [
        (1, ["temp_mean", "temp_source"], True),
        (2, [], False),
        (2**40, ["temp_mean", "weather_code"], None),
    ]


def test_recent_runs_count_distinct_steps_and_include_runs_without_steps(frame):
    runs_df = frame(
        tables.TRANSFORM_RUNS, [{}, {}, {}], started_at="2023-02-09 21:30:59"
    )
    successful_step = {
        "transform_run_id": 2,
        "step": "bias",
        "status": "success",
        "rows_after": 5,
        "duration_ms": 7,
    }
    malformed_step = successful_step | {
        "step": "facts",
        "status": "Success",
        "rows_after": None,
    }
    steps_df = frame(
        tables.TRANSFORM_STEPS,
        [
            successful_step,
            successful_step,
            malformed_step,
            successful_step | {"transform_run_id": 9},
        ],
    )
    recent_df = operations.get_recent_transform_runs(
        runs_df, steps_df, DEFAULT_SETTINGS, count=2
    )
    aggregate_columns = ("steps", "steps_succeeded", "total_rows", "total_duration_ms")
    assert values(recent_df, "recency", "started_local", *aggregate_columns) == [
        (1, "2023-02-10 00:30", 0, 0, 0, 0),
        (2, "2023-02-10 00:30", 2, 1, 5, 14),
    ]
