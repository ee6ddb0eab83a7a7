"""Landing transformations: deduplicate deliveries, build receipts and compute load outcomes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.operators.rows import first_per_key, summarise
from frostline.settings import Settings
from frostline.sources import tables
from frostline.sources.feeds import FEEDS, Feed
from frostline.sources.tables import SOURCE_KEY

# Defaults for receipt columns that a feed does not provide.
_RECEIPT_DEFAULTS = {
    "records": "int(is_valid)",
    "period_from": "CAST(NULL AS date)",
    "fields": "string(NULL)",
}

_PAYLOAD_COUNTS = {
    "payloads_received": "count(*)",
    "payloads_invalid": "count_if(NOT is_valid)",
    "payloads_new": "count_if(is_valid AND is_stored)",
    "payloads_unchanged": "count_if(is_valid AND is_stored IS NULL)",
    "records_received": "sum(records)",
}


def _prepare_deduplication(
    feed: Feed, deliveries: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the deliveries' raw store columns plus a ``_fetch`` ordering column, and the deduplication key."""
    dedup_columns = (
        f"{feed.content} AS _content",
        f"struct(fetched_at, {feed.id_column}) AS _fetch",
    )
    return deliveries.selectExpr(*feed.store.columns, *dedup_columns), [
        "station_id",
        *feed.request,
        "_content",
    ]


def get_new_payloads(
    feed: Feed, inspected: DataFrame, stored: DataFrame, include_earlier: bool = False
) -> DataFrame:
    """Return the earliest delivery of each distinct payload that is not yet in the raw store.

    The sequence A, B, A is therefore stored as A, B. With ``include_earlier``, a delivery fetched before the stored
    copy is also returned. Deliveries whose id is already stored are always excluded.
    """
    (incoming, key), (existing, _) = _prepare_deduplication(
        feed, inspected
    ), _prepare_deduplication(feed, stored)
    joined = first_per_key(incoming, key, "_fetch").join(
        summarise(existing, key, "min(_fetch) AS _first"), key, "left"
    )
    new_content = joined.filter(
        f"_first IS NULL OR ({include_earlier} AND _fetch < _first)"
    ).select(*feed.store.columns)
    return new_content.join(stored, feed.id_column, "left_anti")


def find_stored_duplicates(feed: Feed, stored: DataFrame) -> DataFrame:
    """Return the stored deliveries that duplicate the content of an earlier stored fetch."""
    existing, key = _prepare_deduplication(feed, stored)
    return existing.join(summarise(existing, key, "min(_fetch) AS _first"), key).filter(
        "_fetch > _first"
    )


def summarise_duplicate_content(feed: Feed, inspected: DataFrame) -> DataFrame:
    """Summarise payloads that a history feed sent repeatedly for the same request, with the retained delivery id."""
    duplicate_counts = summarise(
        inspected,
        ["station_id", *feed.request, f"{feed.content} AS _content"],
        f"min_by({feed.id_column}, struct(fetched_at, {feed.id_column})) AS kept_delivery_id",
        "count(*) - 1 AS repeats",
        "max(fetched_at) AS last_fetched_at",
    )
    return duplicate_counts.filter("repeats > 0").selectExpr(
        f"{sql_literal(feed.code)} AS source_code",
        "station_id",
        "kept_delivery_id",
        "repeats",
        "last_fetched_at",
    )


def with_receipt_columns(
    feed: Feed, inspected: DataFrame, settings: Settings
) -> DataFrame:
    """Add any missing receipt columns: the delivery metadata needed by watermarks and audit logs.

    ``last_date`` is the last date that a valid delivery actually covers, or the issue date for a forecast.
    """
    receipt_exprs = _RECEIPT_DEFAULTS | {
        "source_code": sql_literal(feed.code),
        "delivery_id": feed.id_column,
        "last_date": f"CASE WHEN is_valid THEN {feed.last_date(settings)} END",
    }
    existing_columns = set(inspected.columns)
    return inspected.selectExpr(
        "*",
        *(
            f"{value} AS {name}"
            for name, value in receipt_exprs.items()
            if name not in existing_columns
        ),
    )


def receipts(feed: Feed, inspected: DataFrame, settings: Settings) -> DataFrame:
    """Return one receipt (metadata without the payload) per delivery."""
    return with_receipt_columns(feed, inspected, settings).selectExpr(
        *tables.RECEIPTS.columns
    )


def get_stored_delivery_ids(feed: Feed, stored: DataFrame) -> DataFrame:
    """Return the receipt key (``source_code``, ``delivery_id``) of each delivery in a raw store."""
    return stored.selectExpr(
        f"{sql_literal(feed.code)} AS source_code", f"{feed.id_column} AS delivery_id"
    )


def _with_payload_counts(
    df: DataFrame, key: list[str], received: DataFrame, stored_ids: DataFrame
) -> DataFrame:
    flagged = received.join(
        stored_ids.selectExpr("*", "true AS is_stored"),
        list(tables.RECEIPTS.key),
        "left",
    )
    totals = summarise(
        flagged,
        key,
        *(f"{aggregate} AS {name}" for name, aggregate in _PAYLOAD_COUNTS.items()),
    )
    return df.join(totals, key, "left").fillna(0, list(_PAYLOAD_COUNTS))


def compute_landing_outcomes(
    expected: DataFrame, received: DataFrame, stored_ids: DataFrame, error_expr: str
) -> DataFrame:
    """Compute one attempt's payload counts and outcome for each ``expected`` source and station.

    ``error_expr`` is a SQL expression for the source's error message.
    """
    outcome = (
        "nvl2(error_message, 'failed', if(payloads_invalid > 0, 'partial', 'success'))"
    )
    with_counts = _with_payload_counts(expected, list(SOURCE_KEY), received, stored_ids)
    return with_counts.selectExpr(
        "*", f"{error_expr} AS error_message", f"{outcome} AS outcome"
    )


def compute_load_outcomes(
    loads: DataFrame,
    received: DataFrame,
    stored_ids: DataFrame,
    feeds: Iterable[Feed] = tuple(FEEDS.values()),
) -> DataFrame:
    """Return each load with its payload counts and an ``outcome`` that accounts for validation.

    An invalid delivery counts as a source error for a strict feed; for other feeds, only that delivery is affected.
    If a load was logged both while running and on completion, the completion record is used.
    """
    key = ["source_code", "load_id"]
    is_strict = f"source_code IN ({sql_literal_list(['', *(feed.code for feed in feeds if feed.is_strict)])})"
    outcome = f"""
        CASE WHEN period_from IS NULL THEN 'skipped'
             WHEN error_message IS NOT NULL OR (payloads_invalid > 0 AND {is_strict})
                  THEN if(payloads_received > payloads_invalid, 'partial', 'failed')
             WHEN payloads_invalid > 0 THEN 'partial'
             ELSE 'success'
        END"""
    with_counts = _with_payload_counts(
        first_per_key(loads, key, "finished_at DESC NULLS LAST"),
        key,
        received,
        stored_ids,
    )
    return with_counts.selectExpr(
        *tables.LOAD_LOG.columns, *_PAYLOAD_COUNTS, f"{outcome} AS outcome"
    )


def compute_run_statuses(loads: DataFrame, status_column: str = "status") -> DataFrame:
    """Roll up the loads' ``status_column`` into one status per ingest run, listing failed or partial sources."""
    return summarise(
        loads,
        ["run_id"],
        "count(*) AS loads",
        f"""CASE WHEN bool_or({status_column} = 'running') THEN 'running'
                 WHEN bool_and({status_column} IN ('success', 'skipped')) THEN 'success'
                 WHEN bool_and({status_column} = 'failed') THEN 'failed'
                 ELSE 'partial'
            END AS status""",
        f"sort_array(collect_set(source_code) FILTER (WHERE {status_column} IN ('failed', 'partial'))) AS failed_sources",
    )
