"""Aggregate violations into counts, sample rows and a status per rule, and determine which stations are blocked."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.operators.rows import first_per_key, summarise
from frostline.quality.rules import Rule

MAX_SAMPLE_ROWS = 5
VIOLATION_COUNTS_SCHEMA = (
    "rule_code string, station_id string, failed_rows bigint, sample_rows array<string>"
)

_NUM_SALT_BUCKETS = 64
_IS_BLOCKING = "(status = 'error' OR (status = 'failed' AND severity = 'critical'))"
_STATUS_EXPR = """CASE WHEN is_skipped THEN 'skipped' WHEN message IS NOT NULL THEN 'error'
    WHEN failed_rows > 0 THEN 'failed' ELSE 'passed' END"""


@dataclass(frozen=True)
class RuleResult:
    """The result of running a rule.

    ``tallies`` holds the violation counts and is shared by rules run in the same scan. It is empty on ``error``.
    ``is_skipped`` means the target table wasn't built, and ``skipped_for`` lists stations whose rows were withheld.
    If ``stations`` is set, the rule ran only on those stations and the others get no result.
    """

    rule: Rule
    tallies: DataFrame
    error: str | None = None
    fails_everywhere: bool = False
    is_skipped: bool = False
    skipped_for: DataFrame | None = None
    stations: DataFrame | None = None

    @property
    def blocks_everything(self) -> bool:
        """Whether all stations are blocked: the rule couldn't run, or it is critical and failed on a shared table."""
        return self.error is not None or (
            self.fails_everywhere and self.rule.severity == "critical"
        )


def _to_json_expr(columns: Sequence[str]) -> str:
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"


def normalise_violations(rule: Rule, violations_df: DataFrame) -> DataFrame:
    """Project a rule's violating rows to the schema shared by all rules."""
    return violations_df.selectExpr(
        f"{sql_literal(rule.code)} AS rule_code",
        (
            "station_id"
            if "station_id" in violations_df.columns
            else "CAST(NULL AS string) AS station_id"
        ),
        f"CAST({rule.weight} AS bigint) AS failed_rows",
        f"{_to_json_expr(['*'])} AS sample",
    )


def find_batch_violations(rules: Sequence[Rule], df: DataFrame) -> DataFrame:
    """Return the normalised violations of several row checks from a single scan of ``df``.

    Each row yields one entry per matching condition, and all count-based conditions share one aggregation.
    """
    conditions = {sql_literal(rule.code): rule.violations.condition for rule in rules}
    count_conditions = {
        code: condition for code, condition in conditions.items() if condition.count
    }
    group_keys = sorted(
        {name for condition in count_conditions.values() for name in condition.shown}
        - {"station_id"}
    )
    entry_exprs = []
    for code, condition in conditions.items():
        sample_expr = (
            "string(NULL)" if condition.count else _to_json_expr(condition.shown)
        )
        condition_keys = condition.shown if condition.count else ()
        key_fields = "".join(
            f", '{name}', if({name in condition_keys}, {name}, NULL)"
            for name in group_keys
        )
        entry_exprs.append(
            f"if({condition.where}, named_struct('rule_code', {code}, 'sample', {sample_expr}{key_fields}), NULL)"
        )
    matched_df = (
        df.filter(
            " OR ".join(f"({condition.where})" for condition in conditions.values())
        )
        .selectExpr(
            "station_id", f"explode_outer(array({', '.join(entry_exprs)})) AS entry"
        )
        .filter("entry IS NOT NULL")
        .select("station_id", "entry.*")
    )
    if count_conditions:
        when_clauses = " ".join(
            f"WHEN {code} THEN if(n > {count_condition.more_than}, array({_to_json_expr([*count_condition.shown, f'n AS {count_condition.count}'])}), NULL)"
            for code, count_condition in count_conditions.items()
        )
        explode_samples_expr = f"explode(CASE rule_code {when_clauses} ELSE array_repeat(sample, int(n)) END) AS sample"
        matched_df = summarise(
            matched_df, matched_df.columns, "count(*) AS n"
        ).selectExpr("rule_code", "station_id", explode_samples_expr)
    return matched_df.selectExpr(
        "rule_code", "station_id", "1L AS failed_rows", "sample"
    )


def count_violations(
    violations_df: DataFrame, keys: Sequence[str] = ("rule_code", "station_id")
) -> DataFrame:
    """Aggregate ``failed_rows`` and the first few ``sample_rows`` per key in one pass, salting the sort against skew."""
    salted_window = f"PARTITION BY {', '.join(keys)}, pmod(xxhash64(sample), {_NUM_SALT_BUCKETS}) ORDER BY sample"
    top_samples_expr = f"if(row_number() OVER ({salted_window}) <= {MAX_SAMPLE_ROWS}, sample, NULL) AS sample"
    return summarise(
        violations_df.selectExpr(*keys, "failed_rows", top_samples_expr),
        keys,
        "sum(failed_rows) AS failed_rows",
        f"slice(sort_array(collect_list(sample)), 1, {MAX_SAMPLE_ROWS}) AS sample_rows",
    )


def sum_violations_by_rule(counts_df: DataFrame) -> DataFrame:
    """Roll up per-station violation counts and samples to one row per rule."""
    samples_df = counts_df.selectExpr(
        "rule_code", "failed_rows", "posexplode(sample_rows) AS (place, sample)"
    )
    weighted_samples_df = samples_df.selectExpr(
        "rule_code", "if(place = 0, failed_rows, 0) AS failed_rows", "sample"
    )
    return count_violations(weighted_samples_df, ["rule_code"])


def _explode_by_rule(df: DataFrame, rule_results: Sequence[RuleResult]) -> DataFrame:
    rule_structs = ", ".join(
        f"""named_struct('rule_code', {sql_literal(result.rule.code)}, 'check_type', {sql_literal(result.rule.check_type)},
            'phase', '{result.rule.phase}', 'target_table', '{result.rule.target.layer}.{result.rule.target.name}',
            'severity', {sql_literal(result.rule.severity)}, 'is_skipped', {result.is_skipped},
            'message', {sql_literal(result.error) if result.error else "CAST(NULL AS string)"})"""
        for result in rule_results
    )
    return df.selectExpr("*", f"inline(array({rule_structs}))")


def build_station_results(
    rule_results: Sequence[RuleResult], counts_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Build one result per rule and station from violation counts at the same grain.

    Stations with violations are included even if they are missing from ``stations_df``.
    """
    station_counts_df = counts_df.filter("station_id IS NOT NULL")
    shared_table_counts_df = broadcast(
        counts_df.filter("station_id IS NULL")
    )  # At most one row per rule
    fallback_counts_df = shared_table_counts_df.selectExpr(
        "rule_code", "failed_rows AS all_rows", "sample_rows AS all_samples"
    )
    results_df = _explode_by_rule(
        stations_df.unionByName(station_counts_df.selectExpr("station_id")).distinct(),
        rule_results,
    )
    for skipped_stations_df in dict.fromkeys(
        result.skipped_for for result in rule_results if result.skipped_for is not None
    ):
        rule_codes = sql_literal_list(
            result.rule.code
            for result in rule_results
            if result.skipped_for is skipped_stations_df
        )
        results_df = results_df.join(
            skipped_stations_df.selectExpr("station_id", "true AS held"),
            "station_id",
            "left",
        ).selectExpr(
            "* EXCEPT (is_skipped, held)",
            f"is_skipped OR (held IS NOT NULL AND rule_code IN ({rule_codes})) AS is_skipped",
        )
    return (
        results_df.join(station_counts_df, ["station_id", "rule_code"], "left")
        .join(fallback_counts_df, "rule_code", "left")
        .selectExpr(
            "* EXCEPT (failed_rows, sample_rows, all_rows, all_samples)",
            "coalesce(failed_rows, all_rows, 0) AS failed_rows",
            "coalesce(sample_rows, all_samples, array()) AS sample_rows",
        )
        .selectExpr("*", f"{_STATUS_EXPR} AS status")
    )


def build_rule_report(
    rule_results: Sequence[RuleResult], counts_df: DataFrame
) -> DataFrame:
    """Build one row per rule across all stations from per-rule violation counts."""
    return (
        _explode_by_rule(counts_df.sparkSession.range(1, numPartitions=1), rule_results)
        .join(counts_df, "rule_code", "left")
        .selectExpr(
            "rule_code",
            "severity",
            f"{_STATUS_EXPR} AS status",
            "coalesce(failed_rows, 0) AS failed_rows",
            "coalesce(sample_rows, array()) AS sample_rows",
        )
    )


def get_blocked_stations(check_results_df: DataFrame) -> DataFrame:
    """Return stations whose latest result for any rule is blocking. Skipping a rule doesn't clear a block.

    A standalone run (outside a transform) checks all rows, so it also clears that rule's block on stations it omits.
    """
    executed_df = check_results_df.filter("status != 'skipped'")
    standalone_df = executed_df.filter("transform_run_id IS NULL")
    last_full_run_df = summarise(
        standalone_df, ["rule_code"], "max(struct(result_id, checked_at)) AS full"
    )
    latest_blocking_df = first_per_key(
        executed_df, ["station_id", "rule_code"], "result_id DESC"
    ).filter(_IS_BLOCKING)
    return (
        latest_blocking_df.join(
            broadcast(last_full_run_df), "rule_code", "left"
        )  # Safe to broadcast: one row per rule
        .filter(
            "full IS NULL OR result_id >= full.result_id OR checked_at = full.checked_at"
        )
        .select("station_id")
        .distinct()
    )


def summarise_results(results_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate results per key. A failed critical rule blocks publication, as does any rule that couldn't run."""

    def failed_predicate(severity: str) -> str:
        return f"status = 'failed' AND severity = '{severity}'"

    return summarise(
        results_df,
        keys,
        "count(*) AS checks",
        "count_if(status = 'passed') AS passed",
        f"count_if({failed_predicate('warning')}) AS warnings",
        f"count_if({failed_predicate('quarantine')}) AS quarantine_rules",
        f"sum(if({failed_predicate('quarantine')}, failed_rows, 0)) AS quarantined_rows",
        f"count_if({failed_predicate('critical')}) AS critical",
        "count_if(status = 'error') AS errors",
        "count_if(status = 'skipped') AS skipped",
        f"bool_or({_IS_BLOCKING}) AS blocking",
        f"sort_array(collect_set(rule_code) FILTER (WHERE {_IS_BLOCKING})) AS blocking_rules",
    )
