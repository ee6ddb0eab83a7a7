"""Feed definitions for the ingest job: the three built-in feeds and a factory for custom ones."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from frostline.operators import documents, station_files
from frostline.settings import Settings
from frostline.sources import tables
from frostline.sources.tables import Table
from frostline.sources.variables import (
    FORECAST_REQUIRED_VARIABLES,
    GRID_REQUIRED_VARIABLES,
    STATION_REQUIRED_COLUMNS,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A data source whose ``deliveries`` have a single integer primary key and a ``station_id`` column.

    ``inspect`` validates deliveries and returns all columns of the raw table ``store``, including ``load_id``,
    ``fetched_at``, ``is_valid`` and ``validation_error``. It may also add a ``records`` count and a ``fields`` string
    for the schema registry. ``last_date`` returns a SQL expression over those rows for a valid delivery's candidate
    watermark. Deliveries are deduplicated on station, the ``request`` columns (dates or years) and ``content``, a SQL
    expression over the raw table.

    If ``is_strict`` is set, an invalid delivery counts as an error for its entire load. ``packed`` is the table for
    the same deliveries as gzip downloads, and ``required`` lists the variables that each delivery must contain.
    """

    code: str
    deliveries: Table
    store: Table
    inspect: Callable[[DataFrame, Settings], DataFrame]
    content: str
    last_date: Callable[[Settings], str]
    request: tuple[str, ...] = ()
    is_strict: bool = False
    packed: Table | None = None
    required: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        """The primary key column of this feed's deliveries."""
        return self.deliveries.key[0]

    @property
    def kinds(self) -> list[Table]:
        """The feed's input tables: uncompressed and, if defined, gzip-compressed."""
        return [self.deliveries, self.packed] if self.packed else [self.deliveries]


def make_row_feed(
    code: str,
    deliveries: Table,
    fault: str,
    repeats_in: Sequence[str],
    last_date: Callable[[Settings], str],
    fetched_at: str = "fetched_at",
) -> Feed:
    """Create a feed of plain rows. ``fault`` is a SQL expression for a row's validation error, null if it is valid.

    Rows are deduplicated on station and the ``repeats_in`` columns, using null-safe equality.
    """
    default_columns = {
        "load_id": ("bigint", "CAST(NULL AS bigint)"),
        "fetched_at": ("timestamp", fetched_at),
    }
    added_columns = {
        name: column
        for name, column in default_columns.items()
        if name not in deliveries.columns
    }
    added_columns |= {
        "validation_error": ("string", fault),
        "is_valid": ("boolean", f"({fault}) IS NULL"),
    }

    def inspect(df: DataFrame, _settings: Settings) -> DataFrame:
        return df.selectExpr(
            *deliveries.columns,
            *(
                f"{expression} AS {name}"
                for name, (_, expression) in added_columns.items()
            ),
        )

    schema = ", ".join(
        [
            deliveries.schema,
            *(f"{name} {data_type}" for name, (data_type, _) in added_columns.items()),
        ]
    )
    raw_table = Table("raw", code, schema, deliveries.key)
    return Feed(
        code,
        deliveries,
        raw_table,
        inspect,
        f"struct({', '.join(repeats_in)})",
        last_date,
    )


def _inspect_grid(responses: DataFrame, _settings: Settings) -> DataFrame:
    validated_df = documents.with_schema(documents.validate_grid(responses))
    return validated_df.selectExpr("*", f"{documents.fingerprint()} AS payload_sha256")


def _inspect_forecasts(responses: DataFrame, settings: Settings) -> DataFrame:
    return documents.with_schema(documents.validate_forecasts(responses, settings))


def _inspect_files(files: DataFrame, _settings: Settings) -> DataFrame:
    validated_df = station_files.with_schema(station_files.validate_files(files))
    return validated_df.selectExpr(
        "*", "sha2(content, 256) AS content_sha256", "row_count AS records"
    )


GRID_FEED = Feed(
    code="grid",
    deliveries=tables.GRID_RESPONSES,
    store=tables.RAW_GRID,
    inspect=_inspect_grid,
    content="payload_sha256",
    last_date=lambda _: documents.last_day_with_mean(),
    request=("period_from", "period_to"),
    is_strict=True,
    required=GRID_REQUIRED_VARIABLES,
)
FORECAST_FEED = Feed(
    code="forecast",
    deliveries=tables.FORECAST_RESPONSES,
    store=tables.RAW_FORECAST,
    inspect=_inspect_forecasts,
    # Issued forecasts are immutable, so valid responses for one issue are duplicates. Keep all invalid ones for auditing.
    content="if(is_valid, 'issued', CAST(response_id AS string))",
    last_date=lambda _: "issue_date",
    request=("issue_date",),
    is_strict=True,
    required=FORECAST_REQUIRED_VARIABLES,
)
STATION_FEED = Feed(
    code="station",
    deliveries=tables.STATION_FILES,
    store=tables.RAW_STATION,
    inspect=_inspect_files,
    content="content_sha256",
    last_date=station_files.last_day_with_temp,
    request=("file_year",),
    packed=tables.STATION_DOWNLOADS,
    required=STATION_REQUIRED_COLUMNS,
)
FEEDS = {feed.code: feed for feed in (GRID_FEED, FORECAST_FEED, STATION_FEED)}


def resolve_feeds(sources: Iterable[str | Feed] | None) -> list[Feed]:
    """Resolve feeds and built-in feed codes to a deduplicated list of feeds. None selects all built-in feeds."""
    feeds = list(
        dict.fromkeys(
            FEEDS.get(source, source)
            for source in (FEEDS if sources is None else sources)
        )
    )
    if not feeds or not all(isinstance(feed, Feed) for feed in feeds):
        raise ValueError(f"sources must be feeds, or some of {', '.join(FEEDS)}")
    all_feeds = {*feeds, *FEEDS.values()}
    if len({feed.code for feed in all_feeds}) < len(all_feeds):
        raise ValueError(
            "sources must differ in their codes, also from the built-in ones"
        )
    return feeds
