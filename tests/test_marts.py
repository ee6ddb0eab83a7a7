import pytest

from frostline.operators import decisions, forecasts, norms, operations, reports
from frostline.settings import DEFAULT_SETTINGS, Settings
from frostline.sources import tables
from tests.building import WEATHER_CODE_ROWS, day, make_daily_facts, values


def test_climate_norm_window_wraps_around_366_day_year(frame):
    facts_df = frame(
        tables.DAILY_FACTS,
        [
            *make_daily_facts("2019-12-31", [1, 2]),
            *make_daily_facts("2021-01-01", [50]),
        ],
    )
    norm_by_day = {
        row[0]: row[1:]
        for row in values(
            norms.climate_norm(facts_df, DEFAULT_SETTINGS),
            "day_of_year",
            "temp_mean_norm",
            "years",
        )
    }
    assert list(norm_by_day) == [*range(1, 9), *range(358, 367)]
    assert [norm_by_day[day_of_year] for day_of_year in (359, 360, 6, 7)] == [
        (1, 1),
        (1.5, 2),
        (1.5, 2),
        (2, 1),
    ]


def test_climate_norm_rounds_half_away_from_zero(frame):
    means_by_station = {
        "average": [-0.1, -0.2],
        "deviation": [20.1, 20.1, 20.1, 20.2],
        "single": [3],
    }
    facts_df = frame(
        tables.DAILY_FACTS,
        [
            row
            for station, means in means_by_station.items()
            for row in make_daily_facts("2000-06-01", means, station_id=station)
        ],
    )
    norm_df = norms.climate_norm(facts_df, DEFAULT_SETTINGS).filter("day_of_year = 153")
    assert values(
        norm_df, "temp_mean_norm", "temp_mean_std", "temp_min_norm", by="station_id"
    ) == [
        (-0.2, 0.1, None),
        (20.1, 0.1, None),
        (3.0, None, None),
    ]


def test_climate_norm_counts_distinct_years_over_long_period(frame):
    facts_df = frame(
        tables.DAILY_FACTS,
        [
            row
            for year in (1901, 1965, 2020)
            for row in make_daily_facts(f"{year}-01-01", [1, 1])
        ],
    )
    assert values(
        norms.climate_norm(facts_df, Settings(norm_from_year=1901)).filter(
            "day_of_year = 1"
        ),
        "years",
    ) == [3]


def test_cold_streak_counts_rows_across_missing_dates(frame):
    facts_df = frame(
        tables.DAILY_FACTS,
        make_daily_facts("2023-01-01", [7.9, 8, 0, 1, None, 2, 3, 4, 5, 9, 1]),
    )
    streaks_df = decisions.with_cold_streak(facts_df, DEFAULT_SETTINGS)
    assert values(streaks_df, "cold_streak_days", by="obs_date") == [
        1,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        0,
        1,
    ]
    assert values(streaks_df.filter("heating_condition_met"), "obs_date") == [
        "2023-01-08",
        "2023-01-09",
    ]
    columns = ("spell_from", "spell_to", "met_on", "cold_days", "is_open")
    assert values(decisions.heating_spells(facts_df, DEFAULT_SETTINGS), *columns) == [
        ("2023-01-03", "2023-01-09", "2023-01-08", 6, False)
    ]
    lenient_settings = Settings(heating_threshold=9.5, heating_days=2)
    assert values(decisions.heating_spells(facts_df, lenient_settings), *columns) == [
        ("2023-01-01", "2023-01-11", "2023-01-02", 10, True)
    ]


def test_ice_risk_uses_three_valued_logic(frame):
    expected_flags = {
        (-2, 3, 1.5, 3): (True, True),
        (-2, 3, None, None): (True, False),
        (0, 3, 1.5, 3): (False, False),
        (None, 3, 1.5, 3): (None, None),
        (None, 3, 0, 3): (None, False),
        (None, -1, 1.5, 1234): (False, False),
        (None, None, None, 66): (None, True),
    }
    rows = [
        dict(
            zip(
                ("temp_min", "temp_max", "precip_mm", "weather_code"),
                weather,
                strict=True,
            )
        )
        for weather in expected_flags
    ]
    flagged_df = decisions.with_ice_risk(
        frame(tables.DAILY_FACTS, rows), DEFAULT_SETTINGS
    )
    assert values(flagged_df, "zero_crossing", "ice_risk", by="version_id") == list(
        expected_flags.values()
    )


def make_forecast_rows(model, issue_date, first_target_date, means, **common_fields):
    return [
        {
            "model_code": model,
            "issue_date": issue_date,
            "target_date": day(first_target_date, offset),
            "temp_mean": mean,
            **common_fields,
        }
        for offset, mean in enumerate(means)
    ]


@pytest.fixture(scope="module")
def marts(frame):
    """Build marts from six cold days ending 30 January, forecasts around that date, and a February-only bias."""
    codes_df = frame(tables.WEATHER_CODES, WEATHER_CODE_ROWS)
    facts_df = frame(tables.DAILY_FACTS, make_daily_facts("2023-01-25", [7] * 6))
    norm_df = frame(tables.CLIMATE_NORM, [{"day_of_year": 31, "temp_mean_norm": -5}])
    bias_df = frame(
        tables.MONTHLY_BIAS,
        [{"month": 2, "temp_mean_bias": 0.95, "temp_min_bias": 0, "temp_max_bias": 0}],
    )
    ledger_df = frame(
        tables.LEDGER,
        [
            *make_forecast_rows(
                "provider",
                "2023-01-30",
                "2023-01-30",
                [9, 7, 7, 6],
                temp_min=-2,
                temp_max=9,
                precip_mm=1,
            ),
            *make_forecast_rows("ridge", "2023-01-31", "2023-01-31", [1, None, 1]),
            *make_forecast_rows("ridge", "2023-01-30", "2023-01-30", [6.44] * 7),
            *make_forecast_rows("boosted", "2023-02-01", "2023-02-01", [1, 1]),
            *make_forecast_rows("persistence", "2023-01-20", "2023-01-20", [1]),
            *make_forecast_rows(
                "ridge", "2023-01-20", "2023-01-20", [1], station_id="unobserved"
            ),
        ],
    )
    daily_df = decisions.daily_mart(facts_df, norm_df, codes_df, DEFAULT_SETTINGS)
    forecast_df = forecasts.forecast_mart(
        ledger_df, bias_df, daily_df, norm_df, codes_df, DEFAULT_SETTINGS
    )
    forecast_df = frame(tables.FORECAST_MART, forecast_df.toArrow().to_pylist())
    return (
        daily_df,
        forecast_df,
        forecasts.forecast_errors(ledger_df, bias_df, facts_df, DEFAULT_SETTINGS),
    )


def test_observed_streak_continues_only_if_forecast_starts_next_day(marts):
    _, forecast_df, _ = marts
    assert values(
        forecast_df,
        "station_id",
        "model_code",
        "target_date",
        "temp_mean",
        "cold_streak_days",
    ) == [
        ("A", "boosted", "2023-02-01", 1, 1),
        ("A", "boosted", "2023-02-02", 1, 2),
        ("A", "provider", "2023-01-31", 7, 7),
        ("A", "provider", "2023-02-01", 8, 0),
        ("A", "provider", "2023-02-02", 7, 1),
        ("A", "ridge", "2023-01-31", 1, 7),
        ("A", "ridge", "2023-02-01", None, 0),
        ("A", "ridge", "2023-02-02", 1, 1),
        ("unobserved", "ridge", "2023-01-20", 1, 1),
    ]
    assert values(
        forecast_df.filter("temp_norm IS NOT NULL"), "model_code", "temp_anomaly"
    ) == [
        ("provider", 12),
        ("ridge", 6),
    ]


def test_forecast_errors_compare_every_issued_forecast_with_actuals(marts):
    *_, errors_df = marts
    assert values(
        errors_df, "model_code", "error", "abs_error", "threshold_correct"
    ) == [
        ("provider", 2, 2, False),
        ("ridge", -0.6, 0.6, True),
    ]


def test_decision_outlook_uses_provider_and_best_model(frame, marts):
    daily_df, forecast_df, _ = marts
    scores = [
        ("ridge", "test", 1),
        ("ridge", "test", 3),
        ("boosted", "test", 2),
        ("climatology", "validation", 0),
    ]
    quality_df = frame(
        tables.MODEL_QUALITY,
        [dict(zip(("model_code", "split", "mae"), row, strict=True)) for row in scores],
    )
    outlook_df = reports.build_decision_outlook(
        daily_df, forecast_df, reports.select_best_models(quality_df)
    )
    assert values(outlook_df, *outlook_df.columns) == [
        (
            "A",
            "2023-01-30",
            6,
            True,
            "2023-01-31",
            "boosted",
            None,
            ["2023-01-31", "2023-02-01", "2023-02-02"],
        )
    ]
    assert values(
        reports.select_best_models(quality_df, "validation"), "model_code"
    ) == ["climatology"]


def test_audit_log_views_apply_filters_and_limits(frame):
    loads_df = frame(
        tables.LOAD_LOG,
        [{"source_code": source} for source in ("grid", "grid", "grid", "station")],
    )
    recent_df = operations.get_recent_loads(
        loads_df, DEFAULT_SETTINGS, count=2, source="grid"
    )
    assert values(recent_df, "recency", "load_id") == [(1, 3), (2, 2)]
    log_entries = [("mended", "failed"), ("mended", "passed"), ("broken", "error")]
    results_df = frame(
        tables.CHECK_RESULTS,
        [{"rule_code": rule, "status": status} for rule, status in log_entries],
        failed_rows=0,
    )
    violations_df = operations.get_latest_check_results(
        results_df, violations_only=True
    )
    assert values(violations_df, "rule_code", "place") == [("broken", 1)]
