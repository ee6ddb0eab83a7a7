"""Parquet tables with atomic commits, so an interrupted write never affects readers.

Every write goes to a new numbered directory, ``<root>/<layer>/<table>/<number>-<mode>-<random>``, and is committed only
once Spark writes its ``_SUCCESS`` marker. Files are never overwritten or deleted, so a table can be rebuilt from its
own rows, and a DataFrame stays pinned to the version it was read from. Each table supports one writer at a time.

Directory names of a partitioned table also encode its layout, which is fixed until a full replace or compaction.
"""

import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from frostline.functions.literals import sql_literal_list
from frostline.operators.rows import find_differing_rows, summarise
from frostline.settings import PartitionLayout
from frostline.sources import files, tables
from frostline.sources.keys import KeySet, SeriesTails
from frostline.sources.snapshot import Snapshot
from frostline.sources.tables import Table


@dataclass
class WriteResult:
    """The output location and metrics of a single table write."""

    spark: SparkSession
    table: Table
    folder: str
    observation: Observation

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from storage."""
        df = files.read_parquet(self.spark, self.table, [self.folder])
        return df.drop("part") if self.table.partition else df

    @property
    def row_count(self) -> int:
        """The row count observed during the write."""
        return self.observation.get["row_count"]


class Warehouse:
    """Reads and writes the tables under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, layout: PartitionLayout | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._layout = layout

    def lay_out_for(self, source: Snapshot | Self) -> PartitionLayout:
        """Return the layout for full writes. If unset, derive it from the station count of ``source`` and cache it."""
        if self._layout is None:
            listings = tables.STATION_LISTINGS
            count = (
                source.read(listings).select("station_id").distinct().count()
                if source.holds(listings)
                else 0
            )
            self._layout = PartitionLayout.sized_for(count)
        return self._layout

    def layout_of(self, table: Table) -> PartitionLayout:
        """Return a partitioned table's stored layout, or the one its first write will use."""
        if not (last_commit := self._last_write(table)):
            return self.lay_out_for(self)
        if not (layout := _layout(last_commit)):
            raise ValueError(
                f"{table.name} was written without a layout: compact it first"
            )
        return layout

    def needs_layout(self, table: Table) -> bool:
        """Return whether a table's stored partition layout differs from the current warehouse layout."""
        last_commit = self._last_write(table) if table.partition else None
        return last_commit is not None and _layout(last_commit) != self.lay_out_for(
            self
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_write(table) is not None

    def read(
        self, table: Table, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, optionally pruned to ``partition_ids``. A table with no commits reads as empty."""
        return files.read_parquet(
            self.spark, table, self._live_folders(table, partition_ids)
        )

    def read_parts_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        part = table.partition.of_row(self.layout_of(table))
        return self.read(
            table,
            (
                set(df.selectExpr(f"collect_set({part})").first()[0])
                if self.holds(table)
                else ()
            ),
        )

    def read_parts(self, table: Table, keys: KeySet) -> DataFrame:
        """Read the partitions that may contain ``keys``. Keys without the table's time column match every period."""
        return files.read_parquet(
            self.spark, table, list(self._parts_holding(table, keys).values())
        )

    def read_keys(self, table: Table, keys: KeySet) -> DataFrame:
        """Read the rows matching ``keys``, scanning only the partitions that may contain them."""
        return keys.among(self.read_parts(table, keys))

    def read_onwards(self, table: Table, starts: KeySet) -> DataFrame:
        """Read each station's rows from its ``since`` date onwards, joined to ``starts``. Null dates are skipped."""
        layout = self.layout_of(table)
        start_parts = sorted(
            starts.values(
                f"nvl2(since, {table.partition.part(layout, 'since')}, NULL)"
            ),
            reverse=True,
        )
        start_by_bucket = {part % layout.station_buckets: part for part in start_parts}
        stored = self._live_parts(table).items()
        paths = [
            path
            for part, path in stored
            if part >= start_by_bucket.get(part % layout.station_buckets, part + 1)
        ]
        return starts.joined(files.read_parquet(self.spark, table, paths)).filter(
            f"{table.partition.time} >= since"
        )

    def read_tails(self, table: Table, tails: SeriesTails) -> DataFrame:
        """Like ``read_onwards``, but read a station's full history if ``since`` is null or there is no time column."""
        if not table.partition.time:
            return tails.joined(self.read_parts(table, tails))
        return self.read_onwards(table, tails).union(
            tails.joined(self.read_keys(table, tails.whole))
        )

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return files.create_empty_df(self.spark, table.schema)

    def read_matching(
        self,
        table: Table,
        df: DataFrame,
        ids: str | None = None,
        dates: str | None = None,
    ) -> DataFrame:
        """Read the rows that may match ``df`` on the ID column ``ids`` or the date or year column ``dates``.

        Append-only tables are clustered by both, so Parquet statistics let a recent batch skip old files.
        Only the min and max IDs are collected to the driver; the distinct dates are bounded by the calendar.
        """
        if not self.holds(table):
            return self.read(table)
        ids, dates = ids or "NULL", dates or "NULL"
        min_id, max_id, batch_dates = df.selectExpr(
            f"min({ids})", f"max({ids})", f"collect_set({dates})"
        ).first()
        id_predicate = (
            "false" if min_id is None else f"{ids} BETWEEN {min_id} AND {max_id}"
        )
        return self.read(table).filter(
            f"{id_predicate} OR {_build_in_predicate(dates, batch_dates)}"
        )

    def next_write(self, table: Table) -> int:
        """Return the table's next commit number."""
        last_commit = self._last_write(table)
        return _parse_commit_number(last_commit) + 1 if last_commit else 1

    def highest(self, table: Table, column: str) -> int:
        """Return the maximum ID in a column, or 0 if there is none."""
        if not self.holds(table):
            return 0
        return self.read(table).selectExpr(f"coalesce(max({column}), 0)").first()[0]

    def highest_ascending(self, table: Table, column: str) -> int:
        """Return the maximum of a mostly increasing ID column, or 0, using Parquet statistics to skip old files."""
        if not (path := self._last_write(table)):
            return 0
        (recent_max,) = (
            files.read_parquet(self.spark, table, [path])
            .selectExpr(f"coalesce(max({column}), 0)")
            .first()
        )
        candidates_df = self.read(table).filter(f"{column} > {recent_max}")
        return candidates_df.selectExpr(
            f"coalesce(max({column}), {recent_max})"
        ).first()[0]

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Replace the entire table with ``df``."""
        return self._write(table, df, "replace")

    def refresh(self, table: Table, df: DataFrame) -> None:
        """Replace the table with ``df``, skipping the write if the contents are unchanged."""
        if (
            not self.holds(table)
            or not find_differing_rows(
                self.read(table), _cast_to_schema(table, df)
            ).isEmpty()
        ):
            self.replace(table, df)

    def revise(self, table: Table, keys: KeySet, df: DataFrame) -> None:
        """Delete all rows matching ``keys`` and insert ``df``. Keys absent from ``df`` are left with no rows.

        Only the affected partitions are read and rewritten. An empty key set is a no-op.
        """
        if keys:
            partition_paths = self._parts_holding(table, keys)
            unchanged_df = keys.outside(
                files.read_parquet(self.spark, table, list(partition_paths.values()))
            )
            self._write(
                table,
                unchanged_df.unionByName(_cast_to_schema(table, df)),
                "parts",
                partition_paths,
            )

    def replace_parts(self, table: Table, df: DataFrame) -> WriteResult:
        """Replace only the partitions present in ``df``, like a dynamic partition overwrite."""
        if not table.partition:
            raise ValueError(f"{table.name} isn't partitioned")
        return self._write(table, df, "parts")

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append ``df`` to an unpartitioned table."""
        if table.partition:
            raise ValueError(f"{table.name} is partitioned: replace its parts instead")
        return self._write(table, df, "append")

    def append_unseen(
        self, table: Table, df: DataFrame, dates: str | None = None
    ) -> WriteResult:
        """Idempotently append the rows whose key is not in the table yet. Keys must be unique within ``df``.

        ``dates`` names a date column in the key. If given, both sides are first aggregated to per-date key checksums
        and only mismatched dates are joined, so the shuffle scales with the new data rather than the table size.
        """
        if not self.holds(table):
            return self.append(table, df)
        existing_df = self.read(table)
        if dates:
            incoming = _compute_key_checksums(table, df, dates)
            existing = _compute_key_checksums(
                table, existing_df.filter(_build_in_predicate(dates, incoming)), dates
            )
            date_predicate = _build_in_predicate(
                dates, [day for day in incoming if incoming[day] != existing.get(day)]
            )
            df = df.filter(date_predicate)
            existing_df = existing_df.filter(date_predicate)
        return self.append(table, df.join(existing_df, list(table.key), "left_anti"))

    def upsert(self, table: Table, df: DataFrame) -> WriteResult:
        """Upsert ``df`` on the table's key. An update must not move a key to a different partition."""
        if not self.holds(table):
            return self.replace(table, df)
        existing_df = (
            self.read_parts_of(table, df) if table.partition else self.read(table)
        )
        merged_df = existing_df.join(df, list(table.key), "left_anti").unionByName(
            df.selectExpr(*table.columns)
        )
        return (
            self.replace_parts(table, merged_df)
            if table.partition
            else self.replace(table, merged_df)
        )

    def appends(self, table: Table) -> int:
        """Count the append commits that a read of the table has to scan."""
        return (
            0
            if table.partition
            else sum(
                _parse_write_mode(path) == "append"
                for path in self._live_folders(table)
            )
        )

    def compact(self, table: Table) -> WriteResult:
        """Rewrite a table as a single commit of well-sized files, using the current layout."""
        return self.replace(table, self.read(table).hint("rebalance"))

    def superseded(self, table: Table) -> list[str]:
        """List the commit directories that are no longer read and can be archived or deleted."""
        active_commits = {
            path.partition("/part=")[0] for path in self._live_folders(table)
        }
        return [
            path
            for path in sorted(self._finished_writes(table))[:-1]
            if path not in active_commits
        ]

    def _live_writes(self, table: Table) -> list[str]:
        """List the latest full replace and all later commits, without opening earlier directories."""
        active_commits = []
        for path in self._finished_writes(table):
            active_commits.append(path)
            if _parse_write_mode(path) == "replace":
                break
        return active_commits[::-1]

    def _live_parts(self, table: Table) -> dict[int, str]:
        """Map each partition ID to its latest directory."""
        commit_names = ",".join(
            commit_path.rpartition("/")[2] for commit_path in self._live_writes(table)
        )
        paths = (
            files.glob_paths(
                self.spark, f"{self._home(table)}/{{{commit_names}}}/part=*"
            )
            if commit_names
            else ()
        )
        return {int(path.rpartition("=")[2]): path for path in paths}

    def _live_folders(
        self, table: Table, partition_ids: Collection[int] | None = None
    ) -> list[str]:
        if not table.partition:
            return self._live_writes(table)
        return [
            path
            for part, path in self._live_parts(table).items()
            if partition_ids is None or part in partition_ids
        ]

    def _parts_holding(self, table: Table, keys: KeySet) -> dict[int, str]:
        if not keys or not (partition_paths := self._live_parts(table)):
            return {}
        layout = self.layout_of(table)
        time_column = table.partition.time
        if time_column in keys.rows.columns:
            partition_ids = keys.values(table.partition.part(layout, time_column))
            return {
                part: path
                for part, path in partition_paths.items()
                if part in partition_ids
            }
        buckets = keys.values(table.partition.part(layout, None))
        return {
            part: path
            for part, path in partition_paths.items()
            if part % layout.station_buckets in buckets
        }

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _finished_writes(self, table: Table) -> Iterator[str]:
        """Iterate over the committed directories, newest first."""
        return files.finished_folders(self.spark, f"{self._home(table)}/[0-9]*")

    def _last_write(self, table: Table) -> str | None:
        return next(self._finished_writes(table), None)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        replaced_partitions: Collection[int] = (),
    ) -> WriteResult:
        """Write a commit. Each of ``replaced_partitions`` gets a directory even if empty, to supersede its old rows."""
        commit_path = f"{self._home(table)}/{self.next_write(table):09d}-{mode}-{uuid.uuid4().hex[:8]}"
        df = _cast_to_schema(table, df)
        if table.partition:
            layout = (
                self.lay_out_for(self) if mode == "replace" else self.layout_of(table)
            )
            commit_path += f"-{layout.station_buckets}x{layout.period_months}"
            df = df.selectExpr("*", f"{table.partition.of_row(layout)} AS part").hint(
                "rebalance", "part"
            )
        for part in replaced_partitions:
            files.make_folder(self.spark, f"{commit_path}/part={part}")
        observation = Observation()
        df = df.observe(observation, expr("count(*) AS row_count"))
        writer = (
            df.sortWithinPartitions("part", "station_id") if table.partition else df
        ).write.mode("append")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(commit_path, partitionBy="part" if table.partition else None)
        return WriteResult(self.spark, table, commit_path, observation)


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items())
    )


def _build_in_predicate(column: str, values: Collection[date | int]) -> str:
    return f"{column} IN ({sql_literal_list(values)})" if values else "false"


def _compute_key_checksums(
    table: Table, df: DataFrame, dates: str
) -> dict[date, tuple[int, int]]:
    """Collect the row count and combined key hash per date. The result size is bounded by the calendar."""
    return dict(
        summarise(
            df, [dates], f"struct(count(*), bit_xor(xxhash64({', '.join(table.key)})))"
        ).collect()
    )


def _parse_commit_number(commit_path: str) -> int:
    return int(commit_path.rpartition("/")[2].split("-")[0])


def _parse_write_mode(commit_path: str) -> str:
    return commit_path.rpartition("/")[2].split("-")[1]


def _layout(commit_path: str) -> PartitionLayout | None:
    layout_suffix = commit_path.rpartition("/")[2].split("-")[3:]
    return (
        PartitionLayout(*map(int, layout_suffix[0].split("x")))
        if layout_suffix
        else None
    )
