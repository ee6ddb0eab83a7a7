"""The jobs and reports of a warehouse as commands. The exit status is 1 if a part failed or a check blocks."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from frostline.layers import LandedLayers, Layers
from frostline.operators import operations, reports
from frostline.plans.backlog import Backlog
from frostline.plans.daily import run_daily
from frostline.plans.evaluate import evaluate_models
from frostline.plans.forecast import issue_forecasts
from frostline.plans.incremental import transform_changes
from frostline.plans.ingest import ingest
from frostline.plans.pooled import forecast_short_stations
from frostline.plans.quality import run_quality_checks
from frostline.plans.replay import restore
from frostline.plans.transform import as_built, still_blocked, transform
from frostline.quality.rules import ALL_RULES, get_rules_by_code
from frostline.runtime import build_session
from frostline.settings import DEFAULT_SETTINGS, Settings
from frostline.sources import tables
from frostline.sources.feeds import FEEDS
from frostline.sources.inbox import Inbox
from frostline.sources.snapshot import Snapshot
from frostline.sources.warehouse import Warehouse
from frostline.streaming.files import stream_files
from frostline.streaming.landing import stream_landing

REPORT_BUILDERS: dict[str, Callable[[Layers], DataFrame]] = {
    "outlook": lambda layers: reports.build_decision_outlook(
        layers.daily_mart,
        layers.forecast_mart,
        reports.select_best_models(layers.model_quality),
    ),
    "days": lambda layers: reports.get_recent_days(layers.daily_mart),
    "timeline": lambda layers: reports.build_timeline(
        layers.daily_mart, layers.forecast_mart, layers.settings
    ),
    "forecasts": lambda layers: reports.compare_forecasts(layers.forecast_mart),
    "accuracy": lambda layers: reports.compute_live_accuracy(layers.forecast_errors),
    "models": lambda layers: reports.pivot_mae_by_horizon(
        layers.model_quality, layers.settings
    ),
    "sources": lambda layers: operations.get_source_health(
        layers.stations, layers.load_log, layers.source.read(tables.MARKS)
    ),
    "loads": lambda layers: operations.get_recent_loads(
        layers.load_log, layers.settings
    ),
    "transforms": lambda layers: operations.get_recent_transform_runs(
        layers.transform_runs, layers.transform_steps, layers.settings
    ),
    "violations": lambda layers: operations.get_latest_check_results(
        layers.check_results, violations_only=True
    ),
    "provenance": lambda layers: operations.summarise_temperature_provenance(
        layers.current_days
    ),
    "quarantine": lambda layers: operations.summarise_quarantine(layers.quarantine),
}


def _run(layers: Layers, warehouse: Warehouse, options: argparse.Namespace) -> bool:
    result = run_daily(
        layers.spark, options.inbox, warehouse.root, layers.now, layers.settings
    )
    result.stations.show(options.rows, truncate=False)
    return result.succeeded


def _restore(layers: Layers, warehouse: Warehouse, options: argparse.Namespace) -> bool:
    restore(Snapshot(layers.spark, options.snapshot), warehouse)
    return True


def _ingest(layers: Layers, warehouse: Warehouse, options: argparse.Namespace) -> bool:
    result = ingest(
        Inbox(layers.spark, options.inbox),
        warehouse,
        layers.today,
        options.source,
        layers.settings,
    )
    result.loads.groupBy("source_code", "outcome").count().show(
        options.rows, truncate=False
    )
    return not result.failures


def _stream(layers: Layers, warehouse: Warehouse, options: argparse.Namespace) -> bool:
    inbox = Inbox(layers.spark, options.inbox)
    start = (
        partial(stream_files, clock=lambda: options.now or datetime.now(UTC))
        if options.files
        else stream_landing
    )
    start(
        inbox, warehouse, options.source or FEEDS, layers.settings, options.every
    ).awaitTermination()
    return True


def _transform(
    layers: Layers, warehouse: Warehouse, options: argparse.Namespace
) -> bool:
    if options.full or options.only_forecasts:
        run = transform(layers, warehouse, options.only_forecasts)
    else:
        run = transform_changes(layers, warehouse)
    warehouse.read(tables.TRANSFORM_STEPS).filter(
        f"transform_run_id = {run.run_id}"
    ).show(options.rows, truncate=False)
    return run.status == "success"


def _check(layers: Layers, warehouse: Warehouse, options: argparse.Namespace) -> bool:
    rules = get_rules_by_code(options.rule) if options.rule else ALL_RULES
    result = run_quality_checks(as_built(layers, warehouse), warehouse, rules)
    result.by_rule().drop("sample_rows").show(options.rows, truncate=False)
    blocked_stations = result.by_station().filter("blocking")
    if blocked_stations.isEmpty():
        return True
    Backlog(warehouse).reopen(
        blocked_stations
    )  # Otherwise a transform reading only recent days would unblock them
    return False


def _get_unblocked_days(layers: Layers, warehouse: Warehouse) -> DataFrame:
    return layers.current_days.join(still_blocked(warehouse), "station_id", "left_anti")


def _evaluate(
    layers: Layers, warehouse: Warehouse, options: argparse.Namespace
) -> bool:
    evaluate_models(
        _get_unblocked_days(layers, warehouse), warehouse, layers.now, layers.settings
    )
    reports.pivot_mae_by_horizon(
        warehouse.read(tables.MODEL_QUALITY), layers.settings
    ).show(options.rows, truncate=False)
    return True


def _forecast(
    layers: Layers, warehouse: Warehouse, options: argparse.Namespace
) -> bool:
    days = _get_unblocked_days(layers, warehouse)
    forecasts = issue_forecasts(days, warehouse, layers.now, layers.settings)
    if options.pooled:
        forecasts = forecasts.union(
            forecast_short_stations(days, warehouse, layers.now, layers.settings).issued
        )
    forecasts.show(options.rows, truncate=False)
    return transform_changes(layers, warehouse).status == "success"


def _compact(layers: Layers, warehouse: Warehouse, options: argparse.Namespace) -> bool:
    for table in (
        table for table in vars(tables).values() if isinstance(table, tables.Table)
    ):
        if warehouse.appends(table) >= options.appends or warehouse.needs_layout(table):
            warehouse.compact(table)
        for directory in warehouse.superseded(table):
            print(directory)
    return True


def _show(layers: Layers, warehouse: Warehouse, options: argparse.Namespace) -> bool:
    report = REPORT_BUILDERS[options.report](as_built(layers, warehouse))
    if options.station and "station_id" in report.columns:
        report = report.filter(
            report["station_id"].isin(options.station) | report["station_id"].isNull()
        )
    report.orderBy(*report.columns[:2]).show(options.rows, truncate=False)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="frostline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., bool], summary: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        cmd.set_defaults(action=handler)
        cmd.add_argument("--warehouse", required=True, help="the warehouse folder")
        cmd.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="an ISO time with offset; by default the clock's",
        )
        cmd.add_argument(
            "--settings",
            type=Settings.from_toml,
            default=DEFAULT_SETTINGS,
            help="a TOML file of settings",
        )
        cmd.add_argument("--rows", type=int, default=40, help="how many rows to print")
        return cmd

    run_cmd = add_command("run", _run, "do everything that a day needs")
    ingest_cmd = add_command("ingest", _ingest, "land the inbox's deliveries")
    stream_cmd = add_command(
        "stream", _stream, "land only the bundles that are new since the last time"
    )
    for cmd in (run_cmd, ingest_cmd, stream_cmd):
        cmd.add_argument("--inbox", required=True, help="the inbox folder")
    for cmd in (ingest_cmd, stream_cmd):
        cmd.add_argument(
            "--source",
            action="append",
            choices=FEEDS,
            help="only this source; may be repeated",
        )
    stream_cmd.add_argument(
        "--every", help="keep running at an interval such as '10 minutes'"
    )
    stream_cmd.add_argument(
        "--files",
        action="store_true",
        help="carry announced single files through to the facts",
    )
    restore_cmd = add_command("restore", _restore, "start from exported state")
    restore_cmd.add_argument(
        "--snapshot", required=True, help="the folder of exported tables"
    )
    transform_cmd = add_command(
        "transform",
        _transform,
        "bring staging, core and marts up to date with what is new",
    )
    transform_cmd.add_argument(
        "--full", action="store_true", help="rebuild them from all payloads"
    )
    transform_cmd.add_argument(
        "--only-forecasts",
        action="store_true",
        help="rebuild the tables that depend on forecasts",
    )
    check_cmd = add_command("check", _check, "run the quality rules")
    check_cmd.add_argument(
        "--rule", action="append", help="only this rule; may be repeated"
    )
    add_command("evaluate", _evaluate, "tune and score the models")
    forecast_cmd = add_command(
        "forecast", _forecast, "issue forecasts and refresh their marts"
    )
    forecast_cmd.add_argument(
        "--pooled",
        action="store_true",
        help="also from the whole network, for young stations",
    )
    compact_cmd = add_command(
        "compact",
        _compact,
        "join small appends, resize parts, and list what nothing reads any more",
    )
    compact_cmd.add_argument(
        "--appends",
        type=int,
        default=30,
        help="leave tables with fewer appends than this alone",
    )
    show_cmd = add_command("show", _show, "print a report")
    show_cmd.add_argument("report", choices=REPORT_BUILDERS)
    show_cmd.add_argument(
        "--station", action="append", help="only this station; may be repeated"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    warehouse = Warehouse(build_session(), options.warehouse, options.settings.layout)
    layers = LandedLayers(warehouse, options.now or datetime.now(UTC), options.settings)
    return 0 if options.action(layers, warehouse, options) else 1
