"""Streaming ingestion of feed bundles as they arrive."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.rows import union_all
from frostline.plans.ingest import Landed, acknowledge, store_payloads
from frostline.runtime import run_concurrently
from frostline.settings import DEFAULT_SETTINGS, Settings
from frostline.sources import tables
from frostline.sources.feeds import FEEDS, STATION_FEED
from frostline.sources.inbox import Inbox
from frostline.sources.packed import with_downloads
from frostline.sources.warehouse import Warehouse
from frostline.streaming.sink import start_merging

_COMPRESSED = "packed"


def land_batch(
    warehouse: Warehouse, batch: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Store new payloads from deliveries tagged by ``kind``, and only then advance the high-water marks."""
    kinds = set(batch.selectExpr("collect_set(kind)").first()[0])

    def land_feed(feed_code: str) -> Landed:
        deliveries_df = batch.filter(f"kind = '{feed_code}'").selectExpr(
            *FEEDS[feed_code].deliveries.columns
        )
        if feed_code == STATION_FEED.code and _COMPRESSED in kinds:
            deliveries_df = with_downloads(
                deliveries_df, batch.filter(f"kind = '{_COMPRESSED}'"), deliveries_df
            )
        return store_payloads(warehouse, FEEDS[feed_code], deliveries_df, settings)

    feed_codes = {STATION_FEED.code if kind == _COMPRESSED else kind for kind in kinds}
    if feed_codes:
        acknowledge(
            warehouse,
            run_concurrently(
                warehouse.spark, (partial(land_feed, code) for code in feed_codes)
            ),
        )


def stream_landing(
    inbox: Inbox,
    warehouse: Warehouse,
    sources: Iterable[str] = tuple(FEEDS),
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Start ingesting bundles from ``sources``, including gzip downloads. A load's deliveries must arrive together."""
    tables_by_kind = {code: FEEDS[code].deliveries for code in sources}
    if STATION_FEED.code in tables_by_kind:
        tables_by_kind[_COMPRESSED] = tables.STATION_DOWNLOADS
    streams = (
        inbox.stream(table).selectExpr("*", f"'{kind}' AS kind")
        for kind, table in tables_by_kind.items()
    )
    deliveries_df = union_all(streams, allow_missing=True)
    return start_merging(
        deliveries_df,
        warehouse,
        "landing",
        partial(land_batch, warehouse, settings=settings),
        every,
    )
