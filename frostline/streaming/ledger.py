"""Streaming appends of the forecasts submitted by in-house model runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.forecasts import issued_forecasts
from frostline.sources import tables
from frostline.sources.inbox import Inbox
from frostline.sources.tables import FORECAST_KEY
from frostline.sources.warehouse import Warehouse
from frostline.streaming.sink import start_merging


def append_forecasts(warehouse: Warehouse, handed_in: DataFrame) -> None:
    """Append forecasts with new keys, deduplicating only against stored rows for the batch's issue dates."""
    stored = warehouse.read_matching(
        tables.MODEL_FORECASTS, handed_in, dates="issue_date"
    )
    warehouse.append(
        tables.MODEL_FORECASTS,
        issued_forecasts(handed_in).join(stored, list(FORECAST_KEY), "left_anti"),
    )


def stream_forecast_ledger(
    inbox: Inbox, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream submitted forecasts into the append-only table of issued forecasts."""
    submitted_df = inbox.stream(tables.MODEL_FORECASTS)
    return start_merging(
        submitted_df,
        warehouse,
        "forecast_ledger",
        partial(append_forecasts, warehouse),
        every,
    )
