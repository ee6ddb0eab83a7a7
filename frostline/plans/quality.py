"""The data quality job: run rules and record their results in the audit log, without modifying the checked tables."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.layers import Layers
from frostline.operators import documents, station_files
from frostline.operators.fusion import STATION_COLUMNS, TEMPERATURES
from frostline.operators.history import current_days
from frostline.operators.placement import get_shuffle_partitions, repartition_by_station
from frostline.operators.rows import union_all, with_surrogate_ids
from frostline.quality import results
from frostline.quality.results import VIOLATION_COUNTS_SCHEMA, RuleResult
from frostline.quality.rules import ALL_RULES, RowCheck, Rule
from frostline.runtime import checkpoint, run_concurrently, format_error
from frostline.sources import files, tables
from frostline.sources.feeds import FEEDS
from frostline.sources.tables import DAY_KEY
from frostline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PARSED_RELATIONS = ("grid_days", "station_days", "stations")
_VALIDATION_COLUMNS = (
    "source_code",
    "delivery_id",
    "load_id",
    "station_id",
    "fetched_at",
    "is_valid",
    "fields",
)


@dataclass(frozen=True)
class QualityResult:
    """The rule results of a quality run and the audit log rows it appended, one per station and rule."""

    findings: Sequence[RuleResult]
    journalled: DataFrame

    def by_rule(self) -> DataFrame:
        """Return each rule's status, violation count and sample rows across all stations."""
        return results.build_rule_report(
            self.findings,
            results.sum_violations_by_rule(union_violation_counts(self.findings)),
        )

    def by_station(self) -> DataFrame:
        """Return each station's check totals and blocking status."""
        return results.summarise_results(self.journalled, ["station_id"])


def by_station(layers: Layers) -> Layers:
    """Return layers with ``current_days`` partitioned by station, so time series windows can reuse one shuffle."""
    with suppress(
        Exception
    ):  # If the facts can't be read, the dependent rules fail and report the error
        return layers.using(
            current_days=current_days(repartition_by_station(layers.daily_facts))
        )
    return layers


def materialise_staging(layers: Layers) -> Layers:
    """Materialise the parsed feeds once for all staging rules, for layers that have no stored tables."""
    return layers.keeping(*_PARSED_RELATIONS, if_possible=True)


def _build_validation_relations(layers: Layers) -> dict[str, DataFrame]:
    """Build delivery receipts and observed schemas in one payload scan, with only the columns that rules read."""
    with suppress(
        Exception
    ):  # If a feed can't be read, the dependent rules fail and report the error
        schema_layers = layers.using(
            validated_grid=documents.with_schema(layers.validated_grid),
            validated_forecasts=documents.with_schema(layers.validated_forecasts),
            validated_files=station_files.with_schema(layers.validated_files),
        )
        receipt_dfs = [
            df.select(*_VALIDATION_COLUMNS)
            for df in (schema_layers.grid_receipts, schema_layers.station_receipts)
        ]
        receipt_dfs.append(
            schema_layers.forecast_receipts.select(*_VALIDATION_COLUMNS, "last_date")
        )
        receipt_layers = layers.knowing(
            checkpoint(union_all(receipt_dfs, allow_missing=True))
        )
        return {
            name: getattr(receipt_layers, name)
            for name in ("sightings", *(f"{code}_receipts" for code in FEEDS))
        }
    return {}


def materialise_marts(layers: Layers) -> Layers:
    """Materialise the parsed feeds, plus the validation results, dimensions and marts shared by non-staging rules."""

    def materialise_relations() -> Layers:
        upstream_relations = (
            *_PARSED_RELATIONS,
            "provider_forecasts",
            "station_dim",
            "climate_norm",
        )
        parsed_layers = by_station(layers).keeping(
            *upstream_relations, if_possible=True
        )
        return parsed_layers.keeping("monthly_bias", "daily_mart", if_possible=True)

    materialised_layers, validation_relations = run_concurrently(
        layers.spark,
        [materialise_relations, partial(_build_validation_relations, layers)],
    )
    return materialised_layers.using(**validation_relations)


def materialise_for_final_rules(layers: Layers) -> Layers:
    """Apply ``materialise_marts`` for a run without staging rules, parsing only the measures the other rules need.

    Those rules depend on the parsed daily records only through the bias and the calendar.
    """
    with suppress(Exception):
        layers = layers.using(
            grid_days=layers.grid_days.select(*DAY_KEY, *TEMPERATURES),
            station_days=layers.station_days.select(*DAY_KEY, *STATION_COLUMNS),
        )
    return materialise_marts(layers)


def _run_single_rule(layers: Layers, rule: Rule) -> RuleResult:
    try:
        violations_df = rule.violations(layers)
        counts_df = checkpoint(
            results.count_violations(results.normalise_violations(rule, violations_df))
        )
        return RuleResult(
            rule,
            counts_df,
            fails_everywhere="station_id" not in violations_df.columns
            and not counts_df.isEmpty(),
        )
    except Exception as error:
        log.exception("rule %s could not run", rule.code)
        return RuleResult(
            rule,
            files.create_empty_df(layers.spark, VIOLATION_COUNTS_SCHEMA),
            format_error(error),
        )


def _run_rule_batch(layers: Layers, rules: Sequence[Rule]) -> list[RuleResult]:
    """Run a relation's row checks in one scan. On error, run each separately so only the broken rules report one."""
    if len(rules) > 1:
        try:
            df = getattr(layers, rules[0].violations.relation)
            for rule in rules:
                df = rule.violations.prepare(df, layers)
            counts_df = checkpoint(
                results.count_violations(results.find_batch_violations(rules, df))
            )
            return [RuleResult(rule, counts_df) for rule in rules]
        except Exception as error:
            log.warning(
                "rules on %s could not share a scan: %s",
                rules[0].violations.relation,
                format_error(error),
            )
    return [_run_single_rule(layers, rule) for rule in rules]


def skip_rule(layers: Layers, rule: Rule) -> RuleResult:
    """Return a skipped result for a rule whose target table wasn't built."""
    return RuleResult(
        rule,
        files.create_empty_df(layers.spark, VIOLATION_COUNTS_SCHEMA),
        is_skipped=True,
    )


def run_rules(layers: Layers, rules: Sequence[Rule]) -> list[RuleResult]:
    """Run rules concurrently: one Spark job for each relation's row checks, and one for each remaining rule."""
    batches: dict[str | int, list[Rule]] = {}
    for index, rule in enumerate(rules):
        can_share_scan = isinstance(rule.violations, RowCheck) and rule.weight == "1"
        batches.setdefault(
            rule.violations.relation if can_share_scan else index, []
        ).append(rule)
    batch_results = run_concurrently(
        layers.spark,
        (partial(_run_rule_batch, layers, batch) for batch in batches.values()),
    )
    return sorted(
        chain.from_iterable(batch_results), key=lambda result: rules.index(result.rule)
    )


def union_violation_counts(rule_results: Sequence[RuleResult]) -> DataFrame:
    """Union the violation counts per rule and station. Most are tiny, so coalesce to the shuffle partition count."""
    counts_df = union_all(dict.fromkeys(result.tallies for result in rule_results))
    filtered_df = counts_df.filter(
        f"rule_code IN ({sql_literal_list(result.rule.code for result in rule_results)})"
    )
    return filtered_df.coalesce(get_shuffle_partitions(counts_df.sparkSession))


def log_rule_results(
    layers: Layers,
    warehouse: Warehouse,
    rule_results: Sequence[RuleResult],
    transform_run_id: int | None = None,
) -> DataFrame:
    """Append one result per station and rule to the check results table, and return the appended rows."""

    def build_scope_results(stations_df: DataFrame | None) -> DataFrame:
        scope_results = [
            result for result in rule_results if result.stations is stations_df
        ]
        counts_df = checkpoint(union_violation_counts(scope_results))
        return results.build_station_results(
            scope_results,
            counts_df,
            layers.stations if stations_df is None else stations_df,
        )

    station_scopes = dict.fromkeys(result.stations for result in rule_results)
    audit_df = union_all(
        run_concurrently(
            layers.spark,
            (partial(build_scope_results, scope) for scope in station_scopes),
        )
    ).selectExpr(
        "*",
        f"{transform_run_id or 'NULL'} AS transform_run_id",
        f"{sql_literal(layers.now)} AS checked_at",
    )
    max_result_id = warehouse.highest(tables.CHECK_RESULTS, "result_id")
    keyed_df = with_surrogate_ids(
        audit_df, "result_id", ["station_id", "rule_code"], max_result_id
    )
    return warehouse.append(tables.CHECK_RESULTS, keyed_df).rows


def run_quality_checks(
    layers: Layers, warehouse: Warehouse, rules: Sequence[Rule] = ALL_RULES
) -> QualityResult:
    """Run the given rules (all by default) and record their results in the audit log."""
    if not rules:
        raise ValueError("there are no rules to run")
    rule_results = run_rules(layers, rules)
    return QualityResult(
        rule_results, log_rule_results(layers, warehouse, rule_results)
    )
