"""Validate, fingerprint and explode JSON feed documents, which hold daily values as parallel arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from frostline.functions.dates import iso_date
from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.functions.numbers import parse_decimal_array
from frostline.operators.rows import with_pushdown_barrier, first_per_key, summarise
from frostline.settings import Settings
from frostline.sources import tables
from frostline.sources.tables import DAY_KEY
from frostline.sources.variables import (
    FORECAST_REQUIRED_VARIABLES,
    FORECAST_VARIABLES,
    GRID_REQUIRED_VARIABLES,
    GRID_VARIABLES,
    MEAN_UNIT,
    MEAN_VARIABLE,
    Variable,
)

# JSON-encoded values of a document's "error" field that indicate no error.
_NO_ERROR = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
_END_MARK = "end of document"


def get_document_field(path: str, sql_type: str = "variant") -> str:
    """Return a SQL expression for the ``document`` field at ``path``; null if it is missing or the cast fails."""
    return f"try_variant_get(document, {sql_literal('$.' + path)}, {sql_literal(sql_type)})"


def daily_cells(variable: str) -> str:
    """Return a SQL expression for a variable's daily values as a string array, with JSON nulls as SQL nulls."""
    return get_document_field(f"daily.{variable}", "array<string>")


def with_document(df: DataFrame, json_column: str = "payload") -> DataFrame:
    """Parse ``json_column`` into the variant ``document``, which is null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an array and followed by
    a sentinel element. Also configures the session to allow duplicate keys, which are legal JSON; the last is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel_matches = f"try_variant_get(_pair, '$[1]', 'string') = '{_END_MARK}'"
    wrapped_df = df.selectExpr(
        "*",
        f"""try_parse_json(concat('[', {json_column}, ',"{_END_MARK}"]')) AS _pair""",
    )
    return with_pushdown_barrier(
        wrapped_df,
        "document",
        f"if({sentinel_matches}, try_variant_get(_pair, '$[0]'), NULL)",
    ).drop("_pair")


def validate_grid(responses_df: DataFrame) -> DataFrame:
    """Validate grid responses, adding ``document``, ``times``, ``validation_error``, ``is_valid`` and ``records``."""
    return _validate(
        responses_df.selectExpr(*tables.GRID_RESPONSES.columns), GRID_REQUIRED_VARIABLES
    )


def validate_forecasts(responses_df: DataFrame, settings: Settings) -> DataFrame:
    """Validate provider forecasts as in ``validate_grid``. Each must cover the issue date and the full horizon."""
    with_period_df = responses_df.selectExpr(
        *tables.FORECAST_RESPONSES.columns,
        "issue_date AS period_from",
        f"issue_date + {settings.horizon} AS period_to",
    )
    return _validate(with_period_df, FORECAST_REQUIRED_VARIABLES)


def _validate(responses_df: DataFrame, required_variables: Sequence[str]) -> DataFrame:
    required_expr = f"array({sql_literal_list(required_variables)})"
    first_day = iso_date("get(times, 0)")
    last_day = iso_date("get(times, size(times) - 1)")
    first_error_expr = f"""
        CASE WHEN document IS NULL THEN 'not_json'
             WHEN try_cast(document AS struct<error: variant>) IS NULL THEN 'not_object'
             WHEN to_json({get_document_field("error")}) NOT IN ({sql_literal_list(_NO_ERROR)}) THEN 'source_error'
             WHEN lengths IS NULL THEN 'no_daily'
             WHEN times IS NULL OR size(times) = 0 THEN 'no_time'
             WHEN size(array_except({required_expr}, map_keys(lengths))) > 0 THEN 'missing_variable'
             WHEN exists({required_expr}, name -> NOT lengths[name] <=> size(times)) THEN 'wrong_length'
             WHEN {first_day} IS NULL OR {last_day} IS NULL THEN 'bad_date'
             WHEN {first_day} != period_from OR {last_day} != period_to THEN 'wrong_period'
             WHEN size(times) != datediff(period_to, period_from) + 1 THEN 'wrong_day_count'
             WHEN NOT {get_document_field(f"daily_units.{MEAN_VARIABLE}", "string")} <=> {sql_literal(MEAN_UNIT)} THEN 'wrong_unit'
        END"""
    # Only the lengths are needed. Casting the elements to arrays yields nulls and avoids building a variant for each.
    daily_arrays_expr = get_document_field(
        "daily", "map<string, array<array<variant>>>"
    )
    parsed_df = with_document(responses_df).selectExpr(
        "*",
        f"{daily_cells('time')} AS times",
        f"transform_values({daily_arrays_expr}, (name, cells) -> array_size(cells)) AS lengths",
    )
    return with_pushdown_barrier(
        parsed_df, "validation_error", first_error_expr
    ).selectExpr(
        "* EXCEPT (lengths)",
        "validation_error IS NULL AS is_valid",
        "if(validation_error IS NULL, size(times), 0) AS records",
    )


def with_schema(parsed_df: DataFrame) -> DataFrame:
    """Add the ``names`` and ``units`` of the daily variables, ignoring their order in the payload.

    ``fields`` serialises both as a string and is null if there are no variables.
    """
    fields_expr = (
        "array_join(transform(names, name -> concat_ws('=', name, units[name])), ',')"
    )
    return parsed_df.selectExpr(
        "*",
        f"sort_array(map_keys({get_document_field('daily', 'map<string, boolean>')})) AS names",
        f"{get_document_field('daily_units', 'map<string, string>')} AS units",
    ).selectExpr("*", f"CASE WHEN size(names) > 0 THEN {fields_expr} END AS fields")


def fingerprint() -> str:
    """Return a SQL expression for a payload's SHA-256 hash, ignoring key order, whitespace and generation time.

    Variant objects keep their keys sorted, which makes their JSON canonical. Other payloads are hashed as raw text.
    """
    stable_fields_expr = "map_filter(try_cast(document AS map<string, variant>), (name, value) -> name != 'generationtime_ms')"
    return f"sha2(coalesce(to_json(to_variant_object({stable_fields_expr})), payload), 256)"


def last_day_with_mean() -> str:
    """Return a SQL expression for the latest date with a non-null mean temperature in a validated document.

    The most recent days often have no mean yet.
    """
    date_if_not_null = (
        f"(day, cell) -> CASE WHEN cell IS NOT NULL THEN {iso_date('day')} END"
    )
    return (
        f"array_max(zip_with(times, {daily_cells(MEAN_VARIABLE)}, {date_if_not_null}))"
    )


def _explode_daily_rows(
    documents_df: DataFrame,
    passthrough_columns: Sequence[str],
    variables: Sequence[Variable],
    date_column: str,
) -> DataFrame:
    """Explode each document into one typed row per valid date, keeping the last occurrence of a duplicate date.

    Each variable is a separate column, so column pruning skips extracting those that a query doesn't use.
    """
    array_exprs, measure_exprs = [], []
    for name, column, conversion in variables:
        array_exprs.append(
            f"{parse_decimal_array(get_document_field(f'daily.{name}'), conversion.decimal_type)} AS {column}"
        )
        measure_exprs.append(
            f"{conversion.of_number(f'get({column}, position)')} AS {column}"
        )
    exploded_df = documents_df.selectExpr(
        *passthrough_columns,
        *array_exprs,
        "times",
        "CASE WHEN size(array_distinct(times)) < size(times) THEN reverse(times) END AS backwards_if_repeating",
    ).selectExpr("* EXCEPT (times)", "posexplode_outer(times) AS (position, time)")
    deduplicated_df = exploded_df.filter(
        """backwards_if_repeating IS NULL
        OR array_position(backwards_if_repeating, time) = size(backwards_if_repeating) - position"""
    )
    valid_dates_df = with_pushdown_barrier(
        deduplicated_df, date_column, iso_date("time")
    ).filter(f"{date_column} IS NOT NULL")
    return valid_dates_df.selectExpr(*passthrough_columns, date_column, *measure_exprs)


def grid_readings(validated_df: DataFrame) -> DataFrame:
    """Return one row per valid grid response and day, converted to warehouse units."""
    daily_df = _explode_daily_rows(
        validated_df.filter("is_valid"),
        ["response_id", "station_id", "fetched_at"],
        GRID_VARIABLES,
        "obs_date",
    )
    return daily_df.selectExpr(*tables.CLEAN_GRID.columns)


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest fetched row per station day. The whole row is kept, so a newer null replaces an older value."""
    return first_per_key(readings_df, DAY_KEY, "fetched_at DESC, response_id DESC")


def get_latest_readings_with_count(readings_df: DataFrame) -> DataFrame:
    """Return the rows of ``get_latest_readings`` with ``versions``, the number of responses that contain the day."""
    measures = [
        name
        for name in tables.CLEAN_GRID.columns
        if name not in (*DAY_KEY, "response_id", "fetched_at")
    ]
    latest_expr = (
        f"max(struct(fetched_at, response_id, {', '.join(measures)})) AS newest"
    )
    return summarise(
        readings_df, DAY_KEY, latest_expr, "count(*) AS versions"
    ).selectExpr(
        *DAY_KEY,
        "newest.response_id",
        "newest.fetched_at",
        "versions",
        *(f"newest.{name}" for name in measures),
    )


def get_first_issued_forecasts(validated_df: DataFrame) -> DataFrame:
    """Return the first valid forecast per station and issue date; later responses never overwrite it."""
    return first_per_key(
        validated_df.filter("is_valid"),
        ["station_id", "issue_date"],
        "fetched_at, response_id",
    )


def provider_forecasts(validated_df: DataFrame) -> DataFrame:
    """Explode the first valid forecast per station and issue date into one row per target date."""
    issued_df = get_first_issued_forecasts(validated_df)
    daily_df = _explode_daily_rows(
        issued_df,
        ["response_id", "station_id", "issue_date"],
        FORECAST_VARIABLES,
        "target_date",
    )
    with_lead_df = daily_df.selectExpr(
        "*", "datediff(target_date, issue_date) AS lead_days"
    )
    return with_lead_df.selectExpr(*tables.PROVIDER_FORECASTS.columns)
