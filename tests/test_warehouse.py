import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from frostline.operators import placement
from frostline.runtime import checkpoint, new_scratch_path, get_checkpoint_dir
from frostline.settings import PartitionLayout
from frostline.sources import files, tables
from frostline.sources.keys import KeySet
from frostline.sources.warehouse import Warehouse
from tests.building import make_daily_facts, values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        tmp_path / "a warehouse",
        PartitionLayout(station_buckets=1, period_months=12),
    )


@pytest.fixture
def codes(frame):
    return lambda description, *code_values: frame(
        tables.WEATHER_CODES,
        [{"code": code} for code in code_values],
        description=description,
    )


def test_reading_missing_table_returns_empty_df_with_schema(warehouse):
    df = warehouse.read(tables.DAILY_FACTS)
    assert df.isEmpty() and dict(df.dtypes) == tables.DAILY_FACTS.types
    assert (
        not warehouse.holds(tables.DAILY_FACTS)
        and warehouse.highest(tables.DAILY_FACTS, "version_id") == 0
    )


def test_append_upsert_and_replace_semantics(warehouse, codes):
    table = tables.WEATHER_CODES
    warehouse.append(table, codes("first", 1, 2))
    assert warehouse.append_unseen(table, codes("second", 2, 3)).row_count == 1
    warehouse.upsert(table, codes("third", 1, 4))
    before_replace_df = warehouse.read(table)
    warehouse.replace(table, codes("fourth", 9))
    assert values(before_replace_df, "description", by="code") == [
        "third",
        "first",
        "second",
        "third",
    ]
    assert values(warehouse.read(table), "code") == [9]


def test_failed_write_leaves_table_unchanged(warehouse, codes):
    table = tables.WEATHER_CODES
    warehouse.replace(table, codes("kept", 1))
    failing_df = (
        codes("lost", 1, 2)
        .repartition(2)
        .withColumn("category", expr("if(code = 2, raise_error('stop'), '')"))
    )
    with pytest.raises(PySparkException, match="stop"):
        warehouse.replace(table, failing_df)
    assert values(warehouse.read(table), "description") == ["kept"]
    warehouse.append(table, codes("later", 2))
    assert values(warehouse.read(table), "description") == ["kept", "later"]


def test_read_skips_writes_before_latest_replace(warehouse, codes, monkeypatch):
    table = tables.WEATHER_CODES
    visited = []
    list_committed = files.finished_folders
    write_methods = (
        warehouse.append,
        warehouse.replace,
        warehouse.replace,
        warehouse.append,
    )
    write_dirs = [
        f"file:{write(table, codes('', code)).folder}"
        for code, write in enumerate(write_methods)
    ]
    files.make_folder(
        warehouse.spark, write_dirs[-1].replace("4-append", "5-replace")
    )  # Simulate an uncommitted write
    monkeypatch.setattr(
        files,
        "finished_folders",
        lambda *args: (visited.append(path) or path for path in list_committed(*args)),
    )
    assert warehouse.next_write(table) == 5 and visited == write_dirs[-1:]
    assert values(warehouse.read(table), "code") == [2, 3] and set(visited) == set(
        write_dirs[-2:]
    )
    assert warehouse.superseded(table) == write_dirs[:2]


def test_partition_overwrite_does_not_rewrite_other_partitions(warehouse, frame):
    table = tables.DAILY_FACTS
    warehouse.replace(table, frame(table, make_daily_facts("2021-12-31", [1, 2, 3])))
    files_2021 = warehouse.read(table, [2021]).inputFiles()
    write_result = warehouse.replace_parts(
        table, frame(table, make_daily_facts("2022-01-20", [20]))
    )
    warehouse.replace_parts(table, frame(table))
    assert write_result.rows.columns == table.columns
    assert values(warehouse.read(table), "obs_date", "temp_mean") == [
        ("2021-12-31", 1),
        ("2022-01-20", 20),
    ]
    assert warehouse.read(table, [2021]).inputFiles() == files_2021


@pytest.mark.parametrize("broadcast_bytes", [0, placement.BROADCAST_ROW_BYTES])
def test_revise_replaces_rows_by_key_and_can_empty_a_partition(
    warehouse, frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(placement, "BROADCAST_ROW_BYTES", broadcast_bytes)
    table = tables.CLEAN_GRID
    warehouse.replace(
        table,
        frame(
            table,
            [
                *make_daily_facts("2020-06-01", [9]),
                *make_daily_facts("2021-12-31", [1, 2, 3]),
            ],
        ),
    )
    files_2020 = warehouse.read(table, [2020]).inputFiles()
    keys = KeySet(frame(table, make_daily_facts("2021-12-31", [0, 0])), *table.key)
    warehouse.revise(table, keys, frame(table, make_daily_facts("2022-01-01", [20])))
    assert values(warehouse.read(table), "temp_mean", by="obs_date") == [9, 20, 3]
    assert warehouse.read(table, [2020]).inputFiles() == files_2020
    assert warehouse.read_keys(table, KeySet(keys.rows, "station_id")).count() == 3

    next_write_id = warehouse.next_write(table)
    warehouse.revise(table, KeySet(frame(table), *table.key), frame(table))
    warehouse.refresh(table, warehouse.read(table))
    assert warehouse.next_write(table) == next_write_id


def test_table_keeps_partition_layout_until_compaction(spark, warehouse, frame):
    table = tables.CLEAN_GRID
    monthly_warehouse = Warehouse(
        spark, warehouse.root, PartitionLayout(station_buckets=3, period_months=1)
    )
    warehouse.replace(table, frame(table, make_daily_facts("2022-01-31", [1, 2])))
    monthly_warehouse.upsert(table, frame(table, make_daily_facts("2022-02-01", [5])))
    assert (
        monthly_warehouse.needs_layout(table)
        and len(monthly_warehouse.read(table).inputFiles()) == 1
    )
    monthly_warehouse.compact(table)
    assert (
        not monthly_warehouse.needs_layout(table)
        and len(monthly_warehouse.read(table).inputFiles()) == 2
    )
    assert values(warehouse.read(table), "temp_mean") == [1, 5]


@pytest.mark.parametrize(
    ("stations", "layout"), [(0, (1, 60)), (20_000, (1, 3)), (5_000_000, (78, 1))]
)
def test_partition_layout_scales_with_station_count(stations, layout):
    assert PartitionLayout.sized_for(stations) == PartitionLayout(*layout)


def test_read_matching_prunes_rows_by_batch_ids_and_dates(warehouse, frame):
    table = tables.FORECAST_RESPONSES
    warehouse.append(
        table, frame(table, [{"issue_date": f"2023-01-0{day}"} for day in range(1, 8)])
    )
    batch_df = frame(
        table,
        [
            {"response_id": 3, "issue_date": "2023-01-01"},
            {"response_id": 4, "issue_date": "2023-01-07"},
        ],
    )
    assert values(
        warehouse.read_matching(table, batch_df, dates="issue_date"), "response_id"
    ) == [1, 7]
    assert values(
        warehouse.read_matching(table, batch_df, "response_id", "issue_date"),
        "response_id",
    ) == [1, 3, 4, 7]
    assert warehouse.read_matching(table, frame(table), ids="response_id").isEmpty()


def test_append_unseen_pushes_down_filter_on_dates_with_new_rows(
    warehouse, frame, monkeypatch, capsys
):
    table = tables.MODEL_FORECASTS
    existing_rows = [
        {"issue_date": f"2023-01-0{day}", "model_code": "ridge"} for day in (1, 2, 3)
    ]
    warehouse.append(table, frame(table, existing_rows, target_date="2023-01-05"))
    incoming_df = frame(
        table,
        [*existing_rows[:2], existing_rows[2] | {"model_code": "boosted"}],
        target_date="2023-01-05",
    )
    original_append = warehouse.append
    monkeypatch.setattr(
        warehouse,
        "append",
        lambda table, df: df.explain("formatted") or original_append(table, df),
    )
    assert [
        warehouse.append_unseen(table, incoming_df, dates="issue_date").row_count
        for _ in range(2)
    ] == [1, 0]
    assert re.search(
        r"PushedFilters:.*EqualTo\(issue_date,2023-01-03\)", capsys.readouterr().out
    )


def test_compaction_preserves_rows_and_supersedes_earlier_writes(warehouse, codes):
    table = tables.WEATHER_CODES
    append_dirs = [warehouse.append(table, codes("", code)).folder for code in (1, 2)]
    assert warehouse.superseded(table) == [] and warehouse.appends(table) == 2
    warehouse.compact(table)
    assert (
        values(warehouse.read(table), "code") == [1, 2]
        and len(warehouse.read(table).inputFiles()) == 1
    )
    assert warehouse.superseded(table) == [f"file:{path}" for path in append_dirs]


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "work").startswith(
        checkpoint_dir
    ) and new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


def test_checkpoint_survives_loss_of_executor_state(spark):
    df = checkpoint(
        spark.range(100)
        .repartition(4)
        .selectExpr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    expected_tokens = values(df, "token")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert values(df, "token") == expected_tokens


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
