"""Shared setup and helpers for queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.layers import Layers
from frostline.runtime import new_scratch_path
from frostline.sources.snapshot import Snapshot
from frostline.sources.tables import Table
from frostline.sources.warehouse import Warehouse

# Default as-of timestamp for a snapshot, used unless a query is given another ``now``.
DEFAULT_NOW = datetime(2023, 2, 10, 12, tzinfo=UTC)


class RuleViolationError(RuntimeError):
    """Raised when a table violates a rule that downstream consumers rely on."""


def open_layers(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> Layers:
    """Return ``Layers`` backed by a snapshot directory."""
    return Layers(Snapshot(spark, data_dir), now)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None = None) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, or an empty scratch warehouse if no directory is given."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))


def rebuilt(layers: Layers, table: Table, warehouse_dir: str | None) -> DataFrame:
    """Overwrite a table with the relation of the same name and return the written rows."""
    warehouse = open_warehouse(layers.spark, warehouse_dir)
    warehouse.lay_out_for(layers.source)
    return warehouse.replace(table, getattr(layers, table.name)).rows


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``RuleViolationError`` with a sample row if there are any violations."""
    first_violation = violations.first()
    if first_violation is not None:
        raise RuleViolationError(f"{message}: {first_violation.asDict()}")
