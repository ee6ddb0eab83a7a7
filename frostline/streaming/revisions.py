"""Streaming upserts of the latest grid reading for each station and date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.documents import (
    grid_readings,
    get_latest_readings,
    validate_grid,
)
from frostline.runtime import checkpoint
from frostline.sources import tables
from frostline.sources.inbox import Inbox
from frostline.sources.tables import DAY_KEY
from frostline.sources.warehouse import Warehouse
from frostline.streaming.sink import start_merging

_FETCH_ORDER_EXPR = "struct(fetched_at, response_id)"


def apply_revisions(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the most recently fetched readings into the live grid table, rewriting only partitions with updates."""
    readings = checkpoint(get_latest_readings(grid_readings(validate_grid(responses))))
    stored = warehouse.read_parts_of(tables.LIVE_GRID, readings).selectExpr(
        *DAY_KEY, f"{_FETCH_ORDER_EXPR} AS _stored"
    )
    updates = readings.join(stored, list(DAY_KEY), "left").filter(
        f"_stored IS NULL OR _stored < {_FETCH_ORDER_EXPR}"
    )
    warehouse.upsert(tables.LIVE_GRID, checkpoint(updates.drop("_stored")))


def stream_grid_revisions(
    inbox: Inbox, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream grid responses into the live grid table. Responses may arrive out of order."""
    responses = inbox.stream(tables.GRID_RESPONSES)
    return start_merging(
        responses,
        warehouse,
        "grid_revisions",
        partial(apply_revisions, warehouse),
        every,
    )
