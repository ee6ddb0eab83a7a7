"""SCD Type 2 history of station days. A revision closes the current version and inserts a new one; none is deleted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from frostline.functions.literals import sql_literal
from frostline.operators.day_masks import DayMask
from frostline.operators.placement import repartition_by_station
from frostline.operators.rows import (
    first_per_key,
    id_bucket_expr,
    summarise,
    union_all,
    with_surrogate_ids,
    with_row_numbers,
    with_previous,
)
from frostline.settings import Settings
from frostline.sources import tables
from frostline.sources.tables import DAY_KEY, FACT_VALUE_COLUMNS


def get_current_versions(facts: DataFrame) -> DataFrame:
    """Return the current (open) versions."""
    return facts.filter("valid_to IS NULL")


def get_versions_as_of(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions that were valid at ``as_of``."""
    return facts.filter(
        f"valid_from <= {sql_literal(as_of)} AND (valid_to IS NULL OR valid_to > {sql_literal(as_of)})"
    )


def get_usable_days(versions: DataFrame) -> DataFrame:
    """Return the latest version with a non-null mean temperature for each station day.

    The result has at most one row per station and date, regardless of how often the station was polled. This bound
    makes it safe to sort, window and train on a whole station.
    """
    return first_per_key(
        versions.filter("temp_mean IS NOT NULL"), DAY_KEY, "version_id DESC"
    )


def current_days(facts: DataFrame) -> DataFrame:
    """Return the current, deduplicated station days used by marts and models."""
    return get_usable_days(get_current_versions(facts))


def build_station_series(
    facts: DataFrame, shared_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the current days, partitioned by station in a single shuffle that norms, streaks and features reuse.

    Spark only reuses an exchange between branches that read the same rows and columns. The window blocks pushdown of
    downstream date filters, and ordering by ``shared_columns`` prevents them from being pruned. Selecting any other
    column costs a second shuffle but does not affect the results.
    """
    versions = repartition_by_station(
        get_current_versions(facts).filter(
            "station_id IS NOT NULL AND temp_mean IS NOT NULL"
        )
    )
    order_by = ", ".join(
        dict.fromkeys(["obs_date", "version_id DESC", "temp_mean", *shared_columns])
    )
    is_older = f"obs_date <=> lag(obs_date) OVER (PARTITION BY station_id ORDER BY {order_by}) AS _is_older"
    return versions.selectExpr("*", is_older).filter("NOT _is_older").drop("_is_older")


def repartition_by_id_bucket(days: DataFrame) -> DataFrame:
    """Repartition days by the hash bucket used to assign version ids."""
    return days.repartition(expr(id_bucket_expr(DAY_KEY)))


def detect_changed_days(facts: DataFrame, golden: DataFrame) -> DataFrame:
    """Return the golden records that are new or differ from their current version, ignoring lineage-only changes.

    Both inputs are partitioned by id bucket, so assigning version ids afterwards needs no additional shuffle.
    """
    stored = (
        get_current_versions(facts)
        .dropna(subset=DAY_KEY)
        .selectExpr(*DAY_KEY, *FACT_VALUE_COLUMNS, "version_id AS _version")
    )
    tagged_inputs = [
        golden.selectExpr("*", "true AS _is_golden"),
        stored.selectExpr("*", "false AS _is_golden"),
    ]
    combined = union_all(tagged_inputs, allow_missing=True)
    bucket = id_bucket_expr(DAY_KEY)
    day_struct = f"struct({', '.join([*DAY_KEY, *FACT_VALUE_COLUMNS])})"
    window = f"PARTITION BY {bucket} ORDER BY {', '.join(DAY_KEY)}, _is_golden, _version ROWS UNBOUNDED PRECEDING"
    latest_stored = (
        f"last(if(_is_golden, NULL, {day_struct}), true) OVER ({window}) AS _stored"
    )
    compared = repartition_by_id_bucket(combined).selectExpr("*", latest_stored)
    return compared.filter(f"_is_golden AND NOT _stored <=> {day_struct}").select(
        *golden.columns
    )


def build_new_versions(
    changed_days: DataFrame, merged_at: datetime, run_id: int, highest_id: int
) -> DataFrame:
    """Build open versions with ids above ``highest_id``. ``changed_days`` must include ``station_key``."""
    new_versions = with_surrogate_ids(
        changed_days, "version_id", DAY_KEY, highest_id
    ).selectExpr(
        "*",
        f"{sql_literal(merged_at)} AS valid_from",
        "CAST(NULL AS timestamp) AS valid_to",
        f"CAST({run_id} AS bigint) AS opened_by_run",
        "CAST(NULL AS bigint) AS closed_by_run",
    )
    return new_versions.selectExpr(*tables.DAILY_FACTS.columns)


def merge_versions(facts: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Add ``new_versions`` to the history and close all open versions of those days at the new ``valid_from``."""
    closing_values = new_versions.selectExpr(
        *DAY_KEY, "valid_from AS valid_to", "opened_by_run AS closed_by_run"
    )
    changed_mask = DayMask(new_versions)
    open_versions = get_current_versions(facts).drop("valid_to", "closed_by_run")
    candidates = changed_mask.near(open_versions).join(
        closing_values, list(DAY_KEY), "left"
    )
    return union_all(
        [
            new_versions,
            candidates,
            changed_mask.far(open_versions),
            facts.filter("valid_to IS NOT NULL"),
        ],
        allow_missing=True,
    )


def build_audit_trail(facts: DataFrame, run_id: int) -> DataFrame:
    """Number each day's versions and label how ``run_id`` changed them. Single-version days are not shuffled."""
    revised_mask = DayMask(
        summarise(facts, DAY_KEY, "count(*) AS versions").filter("versions > 1")
    )
    numbered = with_row_numbers(
        revised_mask.near(facts), DAY_KEY, "version_id", "version_no"
    )
    return numbered.unionByName(
        revised_mask.far(facts).selectExpr("*", "1 AS version_no")
    ).selectExpr(
        *DAY_KEY,
        "version_no",
        f"CASE {run_id} WHEN opened_by_run THEN 'inserted' WHEN closed_by_run THEN 'closed' ELSE 'kept' END AS change",
        "station_key",
        *FACT_VALUE_COLUMNS,
        "response_id",
        "file_id",
        "valid_from",
        "valid_to",
    )


def build_change_log(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per revision, with the changed columns and whether the mean crossed the heating threshold."""
    paired = with_previous(
        facts, DAY_KEY, "version_id", "version_id", ["version_id", *FACT_VALUE_COLUMNS]
    )
    changed_columns = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')" for name in FACT_VALUE_COLUMNS
    )
    threshold = sql_literal(settings.heating_threshold)
    return paired.filter("previous IS NOT NULL").selectExpr(
        "version_id",
        "previous.version_id AS previous_version_id",
        *DAY_KEY,
        "valid_from AS revised_at",
        f"array_compact(array({changed_columns})) AS changed_columns",
        "previous.temp_mean AS temp_mean_before",
        "temp_mean AS temp_mean_after",
        "previous.temp_source AS temp_source_before",
        "temp_source AS temp_source_after",
        f"(previous.temp_mean < {threshold}) != (temp_mean < {threshold}) AS crosses_threshold",
    )
