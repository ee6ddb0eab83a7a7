import json
from dataclasses import replace
from collections import Counter

import pytest

from frostline.layers import LandedLayers
from frostline.operators.history import current_days
from frostline.plans.quality import run_quality_checks, materialise_for_final_rules
from frostline.quality import checks, rules
from frostline.quality.results import get_blocked_stations
from frostline.quality.rules import Rule
from frostline.queries.checks import staging_quality_report
from frostline.queries.context import open_layers
from frostline.settings import DEFAULT_SETTINGS
from frostline.sources import tables
from frostline.sources.warehouse import Warehouse
from tests.building import (
    WEATHER_CODE_ROWS,
    NOW,
    TODAY,
    append_to_bundle,
    make_grid_response,
    make_daily_facts,
    values,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def layers(frame, warehouse):
    listings_df = frame(
        tables.STATION_LISTINGS,
        [{"station_id": "A"}, {"station_id": "B"}],
        listed_at="2023-01-01",
    )
    return LandedLayers(warehouse, NOW).using(station_listings=listings_df)


def test_catalogue_has_32_distinct_rules():
    assert len({rule.code for rule in rules.ALL_RULES}) == 32
    assert Counter(rule.severity for rule in rules.ALL_RULES) == {
        "critical": 15,
        "warning": 13,
        "quarantine": 4,
    }
    assert Counter(rule.phase for rule in rules.ALL_RULES) == {
        "staging": 12,
        "final": 20,
    }
    with pytest.raises(ValueError, match="no_such_rule"):
        rules.get_rules_by_code(["temp_jump", "no_such_rule"])


def test_rules_fail_on_duplicate_rows_in_derived_tables(frame, layers, warehouse):
    tables_by_rule = {
        "grid_daily_key": tables.CLEAN_GRID,
        "station_daily_key": tables.CLEAN_STATION,
        "weather_code_unique": tables.CODE_DIM,
        "dim_date_key": tables.CALENDAR,
        "station_one_current_version": tables.STATION_DIM,
        "climate_norm_key": tables.CLIMATE_NORM,
        "weather_daily_key": tables.DAILY_MART,
        "forecast_one_issue": tables.FORECAST_MART,
    }
    row = dict.fromkeys(
        ("obs_date", "date_value", "issue_date", "target_date"), TODAY
    ) | {"day_of_year": 1, **WEATHER_CODE_ROWS[0]}
    layers_with_duplicates = layers.using(
        **{table.name: frame(table, [row, row]) for table in tables_by_rule.values()}
    )
    rule_codes = [*tables_by_rule, "mart_matches_core"]
    result = run_quality_checks(
        layers_with_duplicates, warehouse, rules.get_rules_by_code(rule_codes)
    )
    assert values(result.by_rule(), "rule_code", "status", "failed_rows") == [
        (code, "failed", 1) for code in sorted(rule_codes)
    ]
    assert values(result.by_station(), "station_id", "blocking_rules") == [
        ("A", sorted(rule_codes)),
        ("B", ["dim_date_key", "weather_code_unique"]),
    ]


def test_rule_error_blocks_stations_without_stopping_other_rules(
    frame, layers, warehouse
):
    def make_broken_rule(code, condition):
        return Rule(
            code,
            "warning",
            "validity",
            tables.DAILY_FACTS,
            lambda input_layers: input_layers.daily_facts.filter(condition),
        )

    layers_with_jumps = layers.using(
        daily_facts=frame(
            tables.DAILY_FACTS,
            make_daily_facts("2023-01-01", [0, 20] * 4, station_id="unlisted"),
        )
    )
    selected_rules = [
        make_broken_rule("unplannable", "no_such_column"),
        make_broken_rule("crashing", "raise_error('oh') IS NULL"),
        *rules.get_rules_by_code(["temp_jump"]),
    ]
    result = run_quality_checks(layers_with_jumps, warehouse, selected_rules)
    report = values(
        result.by_rule(), "rule_code", "status", "failed_rows", "sample_rows"
    )
    assert [row[:3] for row in report] == [
        ("crashing", "error", 0),
        ("temp_jump", "failed", 7),
        ("unplannable", "error", 0),
    ]
    assert [json.loads(sample)["station_id"] for sample in report[1][3]] == [
        "unlisted"
    ] * 5
    assert values(
        result.by_station(), "station_id", "passed", "warnings", "errors", "blocking"
    ) == [
        ("A", 1, 0, 2, True),
        ("B", 1, 0, 2, True),
        ("unlisted", 0, 1, 2, True),
    ]

    next_result = run_quality_checks(
        layers, warehouse, rules.get_rules_by_code(["temp_jump"])
    )
    assert min(values(next_result.journalled, "result_id")) > max(
        values(result.journalled, "result_id")
    )
    assert warehouse.read(tables.CHECK_RESULTS).count() == 9 + 2


def test_only_latest_rule_run_determines_blocked_stations(frame):
    log_entries = [
        ("2023-02-01", "gone since", "failed", "critical"),
        ("2023-02-02", "mended", "failed", "critical"),
        ("2023-02-02", "mended", "passed", "critical"),
        ("2023-02-02", "warned", "failed", "warning"),
        ("2023-02-02", "broken", "failed", "critical"),
    ]
    rows = [
        dict(zip(("checked_at", "station_id", "status", "severity"), row, strict=True))
        for row in log_entries
    ]
    assert values(
        get_blocked_stations(frame(tables.CHECK_RESULTS, rows, rule_code="rule")),
        "station_id",
    ) == ["broken"]


def test_skipped_or_unchecked_station_stays_blocked_while_others_pass(frame):
    log_entries = [
        (1, "skipped", "failed"),
        (1, "untouched", "failed"),
        (2, "skipped", "skipped"),
        (2, "sound", "passed"),
    ]
    rows = [
        {
            "transform_run_id": run,
            "checked_at": f"2023-02-0{run}",
            "station_id": station,
            "status": status,
        }
        for run, station, status in log_entries
    ]
    results_df = frame(
        tables.CHECK_RESULTS, rows, rule_code="rule", severity="critical"
    )
    assert values(get_blocked_stations(results_df), "station_id") == [
        "skipped",
        "untouched",
    ]


def test_batched_row_checks_share_one_scan_and_match_standalone_results(
    spark, frame, layers, tmp_path, capsys, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    table = tables.CLEAN_GRID
    rows = [
        *make_daily_facts("2023-01-01", [1] * 9, weather_code=7),
        *make_daily_facts("2023-01-01", [1] * 2, humidity_pct=101) * 2,
    ]
    stored_layers = layers.using(
        clean_grid=warehouse.replace(
            table, frame(table, [*rows, rows[0] | {"station_id": "B"}])
        ).rows,
        weather_codes=frame(tables.WEATHER_CODES, WEATHER_CODE_ROWS * 2),
    )
    batched_rules = rules.get_rules_by_code(
        ["grid_daily_key", "grid_values_allowed", "weather_code_known"]
    )
    standalone_rules = [
        replace(rule, violations=rule.violations.__call__) for rule in batched_rules
    ]
    expected_df = run_quality_checks(
        stored_layers, warehouse, standalone_rules
    ).by_rule()
    assert values(expected_df, "failed_rows", by="rule_code") == [2, 4, 10]

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df, original_checkpoint=dataframe_cls.checkpoint: df.explain()
        or original_checkpoint(df),
    )
    assert_same_rows(
        run_quality_checks(stored_layers, warehouse, batched_rules).by_rule(),
        expected_df,
    )
    assert capsys.readouterr().out.count("FileScan parquet") == 1

    raising_condition = checks.RowCondition(
        "if(temp_mean > 0, raise_error('stop'), false)", ["station_id"]
    )
    crashing_rule = replace(
        batched_rules[0],
        code="crashing",
        violations=rules.RowCheck("clean_grid", raising_condition),
    )
    report_df = run_quality_checks(
        stored_layers, warehouse, [*batched_rules, crashing_rule]
    ).by_rule()
    assert values(report_df, "status", by="rule_code") == [
        "error",
        "failed",
        "failed",
        "failed",
    ]


def test_missing_table_causes_errors_only_in_dependent_rules(spark, tmp_path):
    append_to_bundle(
        tmp_path, tables.GRID_RESPONSES, [make_grid_response("2023-02-01", 2)]
    )
    append_to_bundle(tmp_path, tables.STATION_LISTINGS, [{"listed_at": "2023-01-01"}])
    append_to_bundle(tmp_path, tables.WEATHER_CODES, WEATHER_CODE_ROWS)
    statuses = dict(
        values(staging_quality_report(spark, tmp_path), "rule_code", "status")
    )
    # The quarantine table combines both feeds, so its rules also depend on the station files.
    grid_only_codes = {
        "grid_not_empty",
        "grid_daily_key",
        "raw_grid_types",
        "weather_code_known",
        "grid_values_allowed",
    }
    assert statuses == {
        rule.code: "passed" if rule.code in grid_only_codes else "error"
        for rule in rules.STAGING_RULES
    }


def test_date_gaps_are_detected_from_history_start_to_latest_current_record(frame):
    facts = [
        *make_daily_facts("1990-12-30", [1, None, None, None, 1, None, 1, 1]),
        {"obs_date": "1991-01-03"},
        {"obs_date": "1991-01-04", "valid_to": "2023-02-01"},
        {"obs_date": "1991-01-20", "valid_to": "2023-02-01"},
    ]
    gaps_df = checks.find_date_gaps(frame(tables.DAILY_FACTS, facts), DEFAULT_SETTINGS)
    assert values(gaps_df, "gap_from", "gap_to", "days") == [
        ("1991-01-01", "1991-01-02", 2),
        ("1991-01-04", "1991-01-04", 1),
    ]


def test_lineage_check_reports_first_problem_per_row(frame):
    expected_problems = {
        (1, None): None,
        (None, 1): None,
        (None, None): "no_lineage",
        (2, 9): "dangling",
        (1, 2): "invalid_payload",
    }
    facts_df = frame(
        tables.DAILY_FACTS,
        [
            {"response_id": response_id, "file_id": file_id}
            for response_id, file_id in expected_problems
        ],
    )
    receipts_df = frame(
        tables.RECEIPTS,
        [{"delivery_id": 1, "is_valid": True}, {"delivery_id": 2, "is_valid": False}],
    )
    problems = values(
        checks.find_broken_lineage(facts_df, receipts_df, receipts_df),
        "problem",
        by="version_id",
    )
    assert problems == [problem for problem in expected_problems.values() if problem]


def test_boundary_values_pass_checks(frame):
    jumps_df = checks.find_temperature_jumps(
        current_days(
            frame(
                tables.DAILY_FACTS,
                make_daily_facts("2023-01-01", [0, 15, None, -0.000001]),
            )
        )
    )
    assert values(jumps_df, "prev_date", "obs_date") == [("2023-01-02", "2023-01-04")]

    rows = [
        {"temp_mean_station": mean, "temp_mean_grid": 0}
        for mean in (6, -4, 6.000001, None)
    ]
    observed_df = frame(
        tables.DAILY_FACTS, rows, obs_date="2023-01-01", temp_source="station"
    )
    bias_df = frame(tables.MONTHLY_BIAS, [{"month": 1, "temp_mean_bias": 1}])
    assert values(checks.find_source_mismatches(observed_df, bias_df), "residual") == [
        5.000001
    ]

    grid_df = frame(
        tables.CLEAN_GRID,
        [
            {"humidity_pct": 100, "precip_mm": 9999},
            {"wind_dir_deg": 361, "precip_mm": -0.1},
        ],
    )
    assert values(
        checks.find_out_of_range_rows(grid_df, checks.GRID_BOUNDS), "bad_columns"
    ) == [["precip_mm", "wind_dir_deg"]]


def test_freshness_checks_flag_missing_data_as_stale(frame, layers):
    facts_df = frame(tables.DAILY_FACTS, [{"obs_date": "2023-02-08"}])
    assert values(
        checks.find_stale_actuals(layers.stations, facts_df, TODAY),
        "station_id",
        "last_date",
    ) == [("B", None)]
    loads = [
        {"source_code": "grid", "status": "skipped", "finished_at": "2023-02-08 12:00"},
        {
            "source_code": "station",
            "status": "success",
            "finished_at": "2023-02-08 11:59",
        },
        {
            "source_code": "forecast",
            "status": "failed",
            "finished_at": "2023-02-10 11:00",
        },
    ]
    stale_df = checks.find_stale_loads(
        layers.stations, frame(tables.LOAD_LOG, loads), NOW
    )
    assert values(stale_df, "source_code", "last_success") == [
        ("forecast", None),
        ("station", "2023-02-08 11:59"),
    ]


def test_final_rule_inputs_prune_grid_to_temperatures_and_avoid_reparsing_payloads(
    spark, snapshot_dir
):
    lazy_layers = open_layers(spark, snapshot_dir)
    materialised_layers = materialise_for_final_rules(lazy_layers)
    assert materialised_layers.grid_days.columns == [
        "station_id",
        "obs_date",
        "temp_mean",
        "temp_min",
        "temp_max",
    ]
    for name in (
        "grid_receipts",
        "station_receipts",
        "forecast_receipts",
        "schema_registry",
    ):
        assert not getattr(materialised_layers, name).inputFiles()
    for name in ("monthly_bias", "calendar", "schema_registry"):
        assert_same_rows(getattr(materialised_layers, name), getattr(lazy_layers, name))
