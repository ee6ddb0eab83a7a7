"""Key sets that identify the rows affected by a change, used to read and rewrite tables incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.operators.placement import can_broadcast_row_count
from frostline.runtime import checkpoint

_MAX_IN_LIST_STATIONS = 1000


class KeySet:
    """The checkpointed distinct values of ``columns`` in ``rows``. Falsy when empty.

    The keys stay on the cluster. Small key sets are broadcast to avoid shuffling the other side of the join. A small
    set of station IDs becomes an IN predicate instead, which is pushed down so Parquet can skip other stations' pages.
    """

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        self.rows = checkpoint(rows.selectExpr(*columns).distinct())
        first_keys = self.rows.selectExpr(f"string({self.rows.columns[0]})").take(
            _MAX_IN_LIST_STATIONS + 1
        )
        self.count = (
            len(first_keys)
            if len(first_keys) <= _MAX_IN_LIST_STATIONS
            else self.rows.count()
        )
        self._side = (
            broadcast(self.rows)
            if can_broadcast_row_count(self.count)
            else self.rows.hint("merge")
        )
        self._is_listed = None
        if (
            self.rows.columns == ["station_id"]
            and 0 < self.count <= _MAX_IN_LIST_STATIONS
            and (None,) not in first_keys
        ):
            self._is_listed = f"station_id IN ({sql_literal_list(sorted(station_id for (station_id,) in first_keys))})"
        self._values: dict[str, set] = {}

    def __bool__(self) -> bool:
        return self.count > 0

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that match a key (semi join)."""
        if self._is_listed:
            return rows.filter(self._is_listed)
        return (
            rows.join(self._side, self.rows.columns, "left_semi")
            if self
            else rows.limit(0)
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that match no key (anti join)."""
        if self._is_listed:
            return rows.filter(f"({self._is_listed}) IS NOT TRUE")
        return rows.join(self._side, self.rows.columns, "left_anti") if self else rows

    def joined(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` to the keys on ``station_id``, adding the remaining key columns."""
        return rows.join(self._side, "station_id")

    def values(self, expression: str) -> set:
        """Collect and cache the distinct values of an expression over the keys. It must have low cardinality."""
        if self and expression not in self._values:
            self._values[expression] = set(
                self.rows.selectExpr(f"collect_set({expression})").first()[0]
            )
        return self._values.get(expression, set())


class SeriesTails(KeySet):
    """One open-ended date range per station, starting at ``since``. If it is null, the station is in ``whole``."""

    def __init__(self, start_dates_df: DataFrame) -> None:
        super().__init__(start_dates_df, *start_dates_df.columns)
        self.stations = self.rows.select("station_id")
        self.whole = (
            KeySet(self.rows.filter("since IS NULL"), "station_id") if self else self
        )

    def onwards(self, rows: DataFrame, date_column: str) -> DataFrame:
        """Return the ``rows`` with ``date_column`` on or after their station's ``since``, adding the ``since`` column.

        The earliest start date is also pushed down as a filter, so Parquet can skip old files of append-only tables.
        """
        start_dates = self.values(
            "since"
        )  # safe to collect: dates have low cardinality
        recent_df = (
            rows.filter(f"{date_column} >= {sql_literal(min(start_dates))}")
            if start_dates
            else rows.limit(0)
        )
        return self.joined(recent_df).filter(f"{date_column} >= since")

    def cut(self, rows: DataFrame, date_column: str) -> DataFrame:
        """Return the result of ``onwards`` plus the full history of the stations without a start date."""
        return self.onwards(rows, date_column).unionByName(
            self.joined(self.whole.among(rows))
        )
