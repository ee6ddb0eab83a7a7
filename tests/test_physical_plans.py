"""Test the physical plan properties that the jobs need in order to scale on a large cluster."""

import re
import uuid

import pytest
from frostline.operators import placement
from frostline.plans.quality import by_station
from frostline.quality import rules
from frostline.queries import deliveries, marts, modelling, reports
from frostline.queries.context import open_layers
from frostline.runtime import checkpoint
from frostline.sources import tables
from tests.building import append_to_bundle, make_grid_response
from tests.comparing import assert_same_rows

RELATIONS = [
    "receipts",
    "schema_registry",
    "quarantine",
    "station_dim",
    "golden_record",
    "forecast_mart",
    "forecast_errors",
]


@pytest.fixture
def layers(spark, snapshot_dir):
    return open_layers(spark, snapshot_dir)


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def unaided(spark):
    """Disable adaptive query execution and automatic broadcast joins so plans reflect the query as written."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize("relation", RELATIONS)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    layers, plan, relation
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas",
        plan(getattr(layers, relation)),
    )


def test_only_weather_code_lookup_has_broadcast_hint(spark, layers, plan):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan_text = plan(layers.daily_mart)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan_text) == [
        "weather_code"
    ]


def test_filter_does_not_duplicate_payload_parsing(layers, plan):
    assert (
        plan(layers.clean_grid.where("obs_date > '2023-01-01'")).count("parseJson") == 1
    )


def test_unused_json_fields_are_not_extracted(layers, plan):
    plan_text = plan(layers.monthly_bias)
    assert (
        "$.daily.temperature_2m_min" in plan_text
        and "$.daily.rain_sum" not in plan_text
    )


def test_scan_pushes_down_filters_and_prunes_unused_columns(layers, plan):
    plan_text = plan(layers.climate_norm)
    assert re.search(
        r"PushedFilters:.*IsNull\(valid_to\).*LessThanOrEqual\(obs_date,2020-12-31\)",
        plan_text,
    )
    assert "dew_point_c" not in plan_text


@pytest.mark.parametrize(
    "relation", ["current_days", "grid_days", "newest_files", "issued_forecasts"]
)
def test_partial_deduplication_runs_before_shuffle(layers, plan, relation):
    assert re.search(r"row_number\(\), 1, Partial", plan(getattr(layers, relation)))


def get_fact_shuffle_keys(plan_text):
    keys = re.findall(
        r"Exchange\nInput .*version_id.*\nArguments: hashpartitioning\((.*), \d+\)",
        plan_text,
    )
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.mark.parametrize(
    "query",
    [
        marts.daily_mart,
        reports.timeline_series,
        reports.decision_outlook,
        modelling.horizon_examples,
    ],
)
def test_fact_table_is_scanned_and_shuffled_once(
    spark, snapshot_dir, plan, unaided, monkeypatch, query
):
    monkeypatch.setattr(
        marts, "rebuilt", lambda layers, table, _: getattr(layers, table.name)
    )
    plan_text = plan(query(spark, snapshot_dir))
    assert plan_text.count("daily_facts.parquet") == 1 and get_fact_shuffle_keys(
        plan_text
    ) == ["station_id"]
    if query in (marts.daily_mart, modelling.horizon_examples):
        assert plan_text.count("hashpartitioning") == 1


def test_large_inputs_are_parsed_without_shuffle(spark, statements, plan, monkeypatch):
    monkeypatch.setattr(placement, "_ROW_GROUP_BYTES", 1)
    validation_df = deliveries.validate_json_payloads(spark, statements.folder)
    assert "Exchange" not in plan(validation_df)
    assert_same_rows(validation_df, statements.result("validate_json_payloads"))


def test_time_series_rules_share_one_shuffle(layers, plan, unaided):
    partitioned_layers = by_station(layers.keeping("monthly_bias"))
    daily_df = partitioned_layers.current_days
    for rule in rules.get_rules_by_code(["sources_agree", "temp_jump"]):
        daily_df = rule.violations.prepare(daily_df, partitioned_layers)
    assert len(re.findall(r"Exchange\nInput .*obs_date", plan(daily_df))) == 1


def test_payloads_in_enough_evenly_sized_files_are_parsed_without_shuffle(
    spark, tmp_path, plan
):
    export_dir = tmp_path / "an export"
    parallelism = spark.sparkContext.defaultParallelism
    for _ in range(parallelism):
        append_to_bundle(
            export_dir, tables.GRID_RESPONSES, [make_grid_response("2023-02-01", 1)]
        )
    assert "Exchange" not in plan(open_layers(spark, export_dir).grid_readings)

    # Skew the file sizes: random payloads don't compress, so one file holds nearly all the data.
    append_to_bundle(
        export_dir,
        tables.GRID_RESPONSES,
        [{"payload": uuid.uuid4().hex} for _ in range(2000 * parallelism)],
    )
    assert ("Exchange" in plan(open_layers(spark, export_dir).grid_readings)) == (
        parallelism > 2
    )
