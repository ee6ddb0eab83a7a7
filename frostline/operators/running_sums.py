"""Incrementally maintained counts, sums and sums of squares. A revision subtracts old values and adds new ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from frostline.operators.rows import summarise
from frostline.sources.tables import DAY_KEY, Table


@dataclass(frozen=True)
class RunningSums:
    """Incremental aggregates over the station days matching ``in_period``, stored in ``table``.

    ``groups`` defines the key columns other than the station, and ``terms`` defines a day's contribution to each sum.
    Both are SQL expressions over ``obs_date`` and ``measures``. Terms use exact numeric types, so revisions introduce
    no rounding error in any order. A day whose first measure is null contributes nothing.
    """

    table: Table
    in_period: str
    measures: Sequence[str]
    groups: Mapping[str, str]
    terms: Mapping[str, str]

    def of(self, days: DataFrame) -> DataFrame:
        """Compute the sums from scratch."""
        signed_days = days.filter(self.in_period).selectExpr(
            *DAY_KEY, *self.measures, "1 AS sign", "0L AS change_no"
        )
        return self._added(self._terms(signed_days))

    def revised(
        self, sums: DataFrame, changes: DataFrame, days: DataFrame
    ) -> DataFrame:
        """Apply ``changes`` to the stored ``sums``, flagging the updated rows with ``is_revised``.

        Each change has a day key, an increasing ``change_no`` and the measures before the change; ``days`` holds the
        current values. Each sum records the last change applied, so replaying changes is idempotent. If a day has
        several pending changes, the earliest provides the values to subtract.
        """
        last_applied = sums.selectExpr(*self.table.key, "change_no AS taken_in")
        pending_changes = (
            changes.selectExpr("*", *self._group_columns)
            .join(last_applied, list(self.table.key), "left")
            .filter("change_no > coalesce(taken_in, 0)")
        )
        measures_struct = f"struct({', '.join(self.measures)})"
        signed_days = (
            summarise(
                pending_changes,
                DAY_KEY,
                f"min_by({measures_struct}, change_no) AS old",
                "max(change_no) AS change_no",
            )
            .join(
                days.selectExpr(*DAY_KEY, f"{measures_struct} AS new"),
                list(DAY_KEY),
                "left",
            )
            .selectExpr(
                *DAY_KEY, "change_no", "stack(2, -1, old, 1, new) AS (sign, measures)"
            )
            .select("*", "measures.*")
        )
        deltas = self._terms(signed_days).selectExpr("*", "true AS is_revised")
        return self._added(
            sums.unionByName(deltas, allowMissingColumns=True),
            "count(is_revised) > 0 AS is_revised",
        )

    @property
    def _group_columns(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.groups.items()]

    def _terms(self, signed_days: DataFrame) -> DataFrame:
        return signed_days.selectExpr(
            "station_id",
            *self._group_columns,
            "change_no",
            *(
                f"CAST(nvl2({self.measures[0]}, sign * coalesce({term}, 0), 0) AS {self.table.types[name]}) AS {name}"
                for name, term in self.terms.items()
            ),
        )

    def _added(self, terms: DataFrame, *extra_aggregates: str) -> DataFrame:
        totals = (f"sum({name}) AS {name}" for name in self.terms)
        return summarise(
            terms,
            self.table.key,
            *totals,
            "max(change_no) AS change_no",
            *extra_aggregates,
        )
