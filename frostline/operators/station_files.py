"""Validate and parse the station feed: yearly CSV files, each parsed using its own header.

Headers differ between files. Spark's CSV reader maps columns by position and would load wind into the snow column,
so each file is stored as a single string and split with array functions.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from frostline.functions.dates import date_from_parts, local_date
from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.operators.rows import with_pushdown_barrier, first_per_key
from frostline.settings import Settings
from frostline.sources import tables
from frostline.sources.tables import DAY_KEY
from frostline.sources.variables import (
    STATION_REQUIRED_COLUMNS,
    STATION_SOURCE_COLUMNS,
    STATION_VARIABLES,
)

_FIRST_LINE = r"substring_index(substring_index(content, '\r\n', 1), '\n', 1)"
_LINES = r"split(replace(content, '\r\n', '\n'), '\n')"
_DATE_COLUMNS = ("year", "month", "day")
_NEWEST_FIRST = "fetched_at DESC, file_id DESC"


def _header_position_exprs(names: Iterable[str]) -> list[str]:
    """Build expressions for each column's zero-based header index (-1 if absent), evaluated once per file."""
    return [
        f"CAST(array_position(header, '{name}') - 1 AS int) AS _{name}_at"
        for name in names
    ]


def _cell_expr(name: str) -> str:
    return f"get(cells, _{name}_at)"


def _line_date_expr() -> str:
    return date_from_parts(*map(_cell_expr, _DATE_COLUMNS))


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, accepting or rejecting it as a whole.

    Adds ``header``, ``outline`` (cell count, temperature flag and date of each data line), ``validation_error``,
    ``is_valid`` and ``row_count``. Null content means the download couldn't be unpacked, and becomes an empty string.
    """
    metadata_columns = [
        name for name in tables.STATION_FILES.columns if name != "content"
    ]
    split_lines_expr = f"transform(filter({_LINES}, (line, place) -> place > 0 AND line != ''), line -> split(line, ','))"
    outline_expr = f"""transform({split_lines_expr}, cells -> named_struct(
        'width', size(cells), 'has_temp', {_cell_expr("temp")} != '', 'day', {_line_date_expr()}))"""
    validation_error_expr = f"""
        CASE WHEN content IS NULL THEN 'unreadable'
             WHEN content = '' THEN 'empty'
             WHEN size(array_except(array({sql_literal_list(STATION_REQUIRED_COLUMNS)}), header)) > 0 THEN 'missing_column'
             WHEN exists(outline, line -> line.width != size(header)) THEN 'wrong_width'
             WHEN exists(outline, line -> line.has_temp AND line.day IS NULL) THEN 'bad_date'
        END"""
    outline_df = (
        files_df.selectExpr(
            *metadata_columns,
            "content",
            f"if(content != '', split({_FIRST_LINE}, ','), array()) AS header",
        )
        .selectExpr("*", *_header_position_exprs([*_DATE_COLUMNS, "temp"]))
        .selectExpr(
            *metadata_columns, "content", "header", f"{outline_expr} AS outline"
        )
    )
    return with_pushdown_barrier(
        outline_df, "validation_error", validation_error_expr
    ).selectExpr(
        "* EXCEPT (content)",
        "coalesce(content, '') AS content",
        "validation_error IS NULL AS is_valid",
        "if(validation_error IS NULL, size(outline), 0) AS row_count",
    )


def with_schema(files_df: DataFrame) -> DataFrame:
    """Add ``fields`` (the raw header, null if absent), ``names`` (its columns in order) and ``units`` (always null)."""
    return files_df.selectExpr("*", f"nullif({_FIRST_LINE}, '') AS fields").selectExpr(
        "*", "split(fields, ',') AS names", "CAST(NULL AS map<string, string>) AS units"
    )


def last_day_with_temp(settings: Settings) -> str:
    """Build an expression for a validated file's latest date with a temperature.

    Only dates before the fetch date count, because the current year's file includes future dates.
    """
    fetch_date_expr = local_date("fetched_at", settings.time_zone)
    return f"array_max(filter(outline, line -> line.has_temp AND line.day < {fetch_date_expr}).day)"


def newest_files(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid file per station and year. It fully supersedes older files, even for days it omits."""
    return first_per_key(
        validated_df.filter("is_valid"), ["station_id", "file_year"], _NEWEST_FIRST
    )


def get_latest_files_as_of(
    validated_df: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the latest valid file per station and year at each of the ascending ``as_of_times``.

    ``first`` and ``last`` give the inclusive range of indices into ``as_of_times`` for which a file is the latest.
    """
    when_clauses = " ".join(
        f"WHEN fetched_at <= {sql_literal(time)} THEN {index}"
        for index, time in enumerate(as_of_times)
    )
    available_df = validated_df.selectExpr(
        "*", f"CASE {when_clauses} END AS first"
    ).filter("is_valid AND first IS NOT NULL")
    next_index_expr = f"lead(first, 1, {len(as_of_times)}) OVER (PARTITION BY station_id, file_year ORDER BY first)"
    latest_files_df = first_per_key(
        available_df, ["station_id", "file_year", "first"], _NEWEST_FIRST
    )
    return latest_files_df.selectExpr("*", f"{next_index_expr} - 1 AS last")


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per non-empty data line, with ``line_no`` (the header is line 1) and ``cells``."""
    return (
        files_df.selectExpr(
            "* EXCEPT (content)", f"posexplode({_LINES}) AS (line_index, line)"
        )
        .filter("line_index > 0 AND line != ''")
        .selectExpr(
            "* EXCEPT (line_index, line)",
            "line_index + 1 AS line_no",
            "split(line, ',') AS cells",
        )
    )


def station_days(latest_files_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse the latest files into typed daily records dated before each file's fetch date.

    Deduplicates by station and date, keeping the last line of the most recently fetched file.
    """
    lines_df = _parse_typed_lines(latest_files_df, settings)
    return first_per_key(lines_df, DAY_KEY, f"{_NEWEST_FIRST}, line_no DESC").drop(
        "line_no", "file_year"
    )


def parse_file_days(latest_files_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse daily records like ``station_days``, but deduplicate only within each file and keep ``file_year``.

    The same date may appear in files for two different years.
    """
    return first_per_key(
        _parse_typed_lines(latest_files_df, settings),
        ["file_id", "obs_date"],
        "line_no DESC",
    ).drop("line_no")


def deduplicate_file_days(file_days_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``parse_file_days`` across files, giving the same result as ``station_days``."""
    return first_per_key(file_days_df, DAY_KEY, _NEWEST_FIRST).select(
        *tables.CLEAN_STATION.columns
    )


def _parse_typed_lines(latest_files_df: DataFrame, settings: Settings) -> DataFrame:
    indexed_files_df = latest_files_df.selectExpr(
        "station_id",
        "file_id",
        "file_year",
        "fetched_at",
        "content",
        f"{local_date('fetched_at', settings.time_zone)} AS fetch_date",
        *_header_position_exprs(
            [
                *_DATE_COLUMNS,
                *STATION_SOURCE_COLUMNS,
                *(variable.name for variable in STATION_VARIABLES),
            ]
        ),
    )
    past_lines_df = with_pushdown_barrier(
        explode_data_lines(indexed_files_df), "obs_date", _line_date_expr()
    ).filter("obs_date < fetch_date")
    return past_lines_df.selectExpr(
        *DAY_KEY,
        "file_id",
        "file_year",
        "fetched_at",
        "line_no",
        *(
            f"{measure.conversion.of_cell(_cell_expr(measure.name))} AS {measure.column}"
            for measure in STATION_VARIABLES
        ),
        *(
            f"nullif({_cell_expr(name)}, '') AS {column}"
            for name, column in STATION_SOURCE_COLUMNS.items()
        ),
        f"{_cell_expr('temp_source')} <=> {sql_literal(settings.model_tag)} AS is_model_temp",
    )
