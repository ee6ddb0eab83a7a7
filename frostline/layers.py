"""The lineage of all warehouse relations, defined in one place::

    deliveries -> validated -> parsed days -> clean days, quarantine -> bias -> golden record -> facts
    facts -> current days -> climate norm -> daily mart
    forecasts -> ledger -> forecast mart, forecast errors

Relations are lazy, so a query on any of them is a single Spark plan that reads only what it needs. After persisting a
relation, a job calls ``using(name=stored_rows)`` so that everything downstream builds on the stored rows.
"""

from contextlib import nullcontext, suppress
from datetime import date, datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.models import params
from frostline.operators import (
    decisions,
    dimensions,
    documents,
    drift,
    forecasts,
    fusion,
    history,
    landing,
    norms,
    quarantine,
    station_files,
)
from frostline.operators.placement import (
    has_enough_scan_parallelism,
    repartition_for_parsing,
)
from frostline.operators.rows import summarise, union_all
from frostline.runtime import as_parquet, checkpoint, run_concurrently
from frostline.settings import DEFAULT_SETTINGS, Settings
from frostline.sources import tables
from frostline.sources.feeds import FEEDS, FORECAST_FEED, GRID_FEED, STATION_FEED, Feed
from frostline.sources.keys import KeySet
from frostline.sources.snapshot import Snapshot
from frostline.sources.tables import Table
from frostline.sources.warehouse import Warehouse

# Relations holding full file contents or wide daily rows, where most readers benefit from column pruning.
_MATERIALIZED_AS_PARQUET = (
    "newest_files",
    "grid_readings",
    "grid_days",
    "station_days",
    "clean_grid",
    "clean_station",
    "daily_mart",
)


class Layers:
    """The relations derived from a snapshot, as of ``now``."""

    def __init__(
        self,
        source: Snapshot | Warehouse,
        now: datetime,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = source.spark
        self.source = source
        self.now = now
        self.settings = settings
        self._given: dict[str, DataFrame] = {}

    def using(self, **overrides: DataFrame | str) -> Self:
        """Return a copy with the given relations overridden. Relations without an override are re-read or recomputed."""
        unknown = [
            name
            for name in overrides
            if not isinstance(getattr(type(self), name, None), cached_property)
        ]
        if unknown:
            raise ValueError(f"no such relations: {', '.join(unknown)}")
        layers = type(self)(self.source, self.now, self.settings)
        layers._given = self._given | overrides
        vars(layers).update(layers._given)
        return layers

    def at(self, now: datetime) -> Self:
        """Return a copy with a different as-of time."""
        return type(self)(self.source, now, self.settings).using(**self._given)

    def keeping(self, *names: str, if_possible: bool = False) -> Self:
        """Return a copy with the named relations materialized, so downstream consumers don't recompute them.

        With ``if_possible``, a relation that fails to materialize stays lazy and raises only when it is used.
        """
        checkpoints: dict[str, DataFrame] = {}

        def materialize(name: str) -> None:
            with suppress(Exception) if if_possible else nullcontext():
                df = getattr(self, name)
                checkpoints[name] = (
                    as_parquet(df, name)
                    if name in _MATERIALIZED_AS_PARQUET
                    else checkpoint(df)
                )

        run_concurrently(self.spark, (partial(materialize, name) for name in names))
        return self.using(**checkpoints)

    def by_station(self, *shared_columns: str) -> Self:
        """Return a copy with ``current_days`` partitioned by station, so consumers of ``shared_columns`` reuse a shuffle.

        Has no effect if ``current_days`` is already overridden.
        """
        if "current_days" in self._given:
            return self
        return self.using(
            current_days=history.build_station_series(self.daily_facts, shared_columns)
        )

    def knowing(self, receipts: DataFrame) -> Self:
        """Return a copy that reads all payload validation results and schemas from stored ``receipts``."""
        receipts_by_feed = {
            f"{code}_receipts": receipts.filter(f"source_code = '{code}'")
            for code in FEEDS
        }
        return self.using(
            sightings=receipts.filter("fields IS NOT NULL"), **receipts_by_feed
        )

    def verdicts_on_cited(self, feed: Feed) -> DataFrame:
        """Return ``delivery_id`` and ``is_valid`` for at least the history feed deliveries that current facts reference.

        Only valid payloads produce daily rows, so if the parsed days are materialized, only the remaining referenced
        payloads are revalidated.
        """
        key = feed.id_column
        receipts_attr = f"{feed.code}_receipts"
        days = self._given.get(f"{feed.code}_days")
        if receipts_attr in self._given or days is None or key not in days.columns:
            return getattr(self, receipts_attr)
        deliveries = getattr(self, feed.deliveries.name)
        unique_ids = (
            summarise(deliveries, [key], "count(*) AS copies")
            .filter("copies = 1")
            .select(key)
        )
        parsed_ids = checkpoint(
            unique_ids.join(days.select(key).distinct(), key, "left_semi")
        )
        referenced_ids = (
            history.get_current_versions(self.daily_facts)
            .select(key)
            .dropna()
            .distinct()
        )
        to_validate = KeySet(
            referenced_ids.join(parsed_ids, key, "left_anti"), key
        ).among(deliveries)
        results = getattr(
            self.using(**{feed.deliveries.name: to_validate}), receipts_attr
        ).select("delivery_id", "is_valid")
        return results.union(parsed_ids.selectExpr(key, "true"))

    def _payloads(self, table: Table) -> DataFrame:
        df = self.source.read(table)
        return (
            df
            if has_enough_scan_parallelism(df)
            else repartition_for_parsing(df, *table.key)
        )

    @property
    def today(self) -> date:
        """The local date."""
        return self.settings.today(self.now)

    # Inputs

    @cached_property
    def grid_responses(self) -> DataFrame:
        return self._payloads(tables.GRID_RESPONSES)

    @cached_property
    def forecast_responses(self) -> DataFrame:
        return self._payloads(tables.FORECAST_RESPONSES)

    @cached_property
    def station_files(self) -> DataFrame:
        return self._payloads(tables.STATION_FILES)

    @cached_property
    def load_log(self) -> DataFrame:
        return self.source.read(tables.LOAD_LOG)

    @cached_property
    def station_listings(self) -> DataFrame:
        return self.source.read(tables.STATION_LISTINGS)

    @cached_property
    def weather_codes(self) -> DataFrame:
        return self.source.read(tables.WEATHER_CODES)

    @cached_property
    def daily_facts(self) -> DataFrame:
        return self.source.read(tables.DAILY_FACTS)

    @cached_property
    def model_runs(self) -> DataFrame:
        return self.source.read(tables.MODEL_RUNS)

    @cached_property
    def model_metrics(self) -> DataFrame:
        return self.source.read(tables.MODEL_METRICS)

    @cached_property
    def model_forecasts(self) -> DataFrame:
        return self.source.read(tables.MODEL_FORECASTS)

    @cached_property
    def check_results(self) -> DataFrame:
        return self.source.read(tables.CHECK_RESULTS)

    @cached_property
    def transform_runs(self) -> DataFrame:
        return self.source.read(tables.TRANSFORM_RUNS)

    @cached_property
    def transform_steps(self) -> DataFrame:
        return self.source.read(tables.TRANSFORM_STEPS)

    # Delivery validation and schema tracking

    @cached_property
    def validated_grid(self) -> DataFrame:
        return documents.validate_grid(self.grid_responses)

    @cached_property
    def validated_forecasts(self) -> DataFrame:
        return documents.validate_forecasts(self.forecast_responses, self.settings)

    @cached_property
    def validated_files(self) -> DataFrame:
        return station_files.validate_files(self.station_files)

    @cached_property
    def grid_receipts(self) -> DataFrame:
        return landing.receipts(GRID_FEED, self.validated_grid, self.settings)

    @cached_property
    def forecast_receipts(self) -> DataFrame:
        return landing.receipts(FORECAST_FEED, self.validated_forecasts, self.settings)

    @cached_property
    def station_receipts(self) -> DataFrame:
        return landing.receipts(STATION_FEED, self.validated_files, self.settings)

    @cached_property
    def receipts(self) -> DataFrame:
        return union_all(
            [self.grid_receipts, self.forecast_receipts, self.station_receipts]
        )

    @cached_property
    def sightings(self) -> DataFrame:
        by_feed = {
            GRID_FEED: self.grid_responses,
            FORECAST_FEED: self.forecast_responses,
            STATION_FEED: self.station_files,
        }
        return union_all(
            drift.sightings(feed, deliveries) for feed, deliveries in by_feed.items()
        )

    @cached_property
    def schema_registry(self) -> DataFrame:
        return drift.schema_registry(self.sightings)

    # Staging

    @cached_property
    def grid_readings(self) -> DataFrame:
        return documents.grid_readings(self.validated_grid)

    @cached_property
    def grid_days(self) -> DataFrame:
        return documents.get_latest_readings(self.grid_readings)

    @cached_property
    def newest_files(self) -> DataFrame:
        return station_files.newest_files(self.validated_files.drop("outline"))

    @cached_property
    def station_days(self) -> DataFrame:
        return station_files.station_days(self.newest_files, self.settings)

    @cached_property
    def provider_forecasts(self) -> DataFrame:
        return documents.provider_forecasts(self.validated_forecasts)

    @cached_property
    def quarantine(self) -> DataFrame:
        days_by_feed = {GRID_FEED: self.grid_days, STATION_FEED: self.station_days}
        return union_all(
            quarantine.get_quarantined_days(feed, days)
            for feed, days in days_by_feed.items()
        )

    @cached_property
    def clean_grid(self) -> DataFrame:
        return quarantine.filter_clean_days(self.grid_days)

    @cached_property
    def clean_station(self) -> DataFrame:
        return quarantine.filter_clean_days(self.station_days)

    # Core

    @cached_property
    def stations(self) -> DataFrame:
        """The stations that are expected to have data."""
        return self.station_listings.selectExpr("station_id").distinct()

    @cached_property
    def expected_from(self) -> str:
        """SQL expression, evaluated on the fact table, for the first date a station is expected to have data."""
        return sql_literal(self.settings.history_start)

    @cached_property
    def station_dim(self) -> DataFrame:
        return dimensions.station_versions(self.station_listings)

    @cached_property
    def code_dim(self) -> DataFrame:
        return dimensions.code_dim(self.weather_codes)

    @cached_property
    def calendar(self) -> DataFrame:
        observed_dates = union_all(
            days.selectExpr("obs_date")
            for days in (self.clean_grid, self.clean_station)
        )
        return dimensions.calendar(
            observed_dates, self.provider_forecasts, self.today, self.settings
        )

    @cached_property
    def monthly_bias(self) -> DataFrame:
        return fusion.monthly_bias(self.clean_grid, self.clean_station, self.settings)

    @cached_property
    def golden_record(self) -> DataFrame:
        return fusion.golden_record(
            self.clean_grid,
            self.clean_station,
            self.monthly_bias,
            self.weather_codes,
            self.settings,
        )

    @cached_property
    def current_days(self) -> DataFrame:
        return history.current_days(self.daily_facts)

    @cached_property
    def issued_forecasts(self) -> DataFrame:
        return forecasts.issued_forecasts(self.model_forecasts)

    @cached_property
    def ledger(self) -> DataFrame:
        return forecasts.build_ledger_entries(
            self.provider_forecasts, self.model_forecasts, self.weather_codes
        )

    # Marts

    @cached_property
    def climate_norm(self) -> DataFrame:
        return norms.climate_norm(self.current_days, self.settings)

    @cached_property
    def daily_mart(self) -> DataFrame:
        return decisions.daily_mart(
            self.current_days, self.climate_norm, self.weather_codes, self.settings
        )

    @cached_property
    def forecast_mart(self) -> DataFrame:
        return forecasts.forecast_mart(
            self.ledger,
            self.monthly_bias,
            self.daily_mart,
            self.climate_norm,
            self.weather_codes,
            self.settings,
        )

    @cached_property
    def forecast_errors(self) -> DataFrame:
        return forecasts.forecast_errors(
            self.ledger, self.monthly_bias, self.current_days, self.settings
        )

    @cached_property
    def model_quality(self) -> DataFrame:
        return params.model_quality(self.model_runs, self.model_metrics)


class LandedLayers(Layers):
    """The relations derived from a warehouse populated by the ingest job, reusing its stored validation results."""

    def knowing(self, receipts: DataFrame) -> Self:
        """Return ``self``: these layers already use the ingest job's receipts, which also cover duplicate deliveries."""
        return self

    def verdicts_on_cited(self, feed: Feed) -> DataFrame:
        """Return the feed's stored receipts, which already contain the validation results."""
        return getattr(self, f"{feed.code}_receipts")

    def _counting(self, feed: Feed, payloads: DataFrame) -> DataFrame:
        """Exclude stored payloads that were displaced by a duplicate with an earlier fetch time."""
        if not self.source.holds(tables.DISPLACED):
            return payloads
        displaced = self.source.read(tables.DISPLACED).filter(
            f"source_code = '{feed.code}'"
        )
        return payloads.join(
            displaced.selectExpr(f"delivery_id AS {feed.id_column}"),
            feed.id_column,
            "left_anti",
        )

    def _receipts_of(self, source_code: str) -> DataFrame:
        return self.source.read(tables.RECEIPTS).filter(
            f"source_code = '{source_code}'"
        )

    @cached_property
    def grid_responses(self) -> DataFrame:
        return self._counting(GRID_FEED, self._payloads(tables.RAW_GRID))

    @cached_property
    def forecast_responses(self) -> DataFrame:
        return self._payloads(tables.RAW_FORECAST)

    @cached_property
    def station_files(self) -> DataFrame:
        return self._counting(STATION_FEED, self.source.read(tables.RAW_STATION))

    @cached_property
    def validated_files(self) -> DataFrame:
        return self.station_files

    @cached_property
    def load_log(self) -> DataFrame:
        return self.source.read(tables.LOAD_JOURNAL)

    @cached_property
    def grid_receipts(self) -> DataFrame:
        return self._receipts_of(GRID_FEED.code)

    @cached_property
    def forecast_receipts(self) -> DataFrame:
        return self._receipts_of(FORECAST_FEED.code)

    @cached_property
    def station_receipts(self) -> DataFrame:
        return self._receipts_of(STATION_FEED.code)

    @cached_property
    def schema_registry(self) -> DataFrame:
        return self.source.read(tables.SCHEMA_REGISTRY)
