"""Track the schemas that each source has sent and detect schema drift. Drift is recorded but never applied."""

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.operators import documents, station_files
from frostline.operators.rows import first_per_key, summarise, with_previous
from frostline.sources.feeds import STATION_FEED, Feed
from frostline.sources.tables import SOURCE_KEY


def sightings(feed: Feed, deliveries_df: DataFrame) -> DataFrame:
    """Extract the observed schema of each delivery, including invalid deliveries."""
    if feed is STATION_FEED:
        with_schema_df = station_files.with_schema(deliveries_df)
    else:
        with_schema_df = documents.with_schema(documents.with_document(deliveries_df))
    return with_schema_df.selectExpr(
        f"{sql_literal(feed.code)} AS source_code",
        f"{feed.id_column} AS delivery_id",
        "load_id",
        "station_id",
        "fetched_at",
        "inline(CASE WHEN fields IS NOT NULL THEN array(struct(fields, names, units)) END)",
    )


def schema_registry(
    observed_schemas_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per source, station and schema, with its first and last occurrence.

    If given, the registry ``existing_df`` is merged in. It must not already count any row of ``observed_schemas_df``.
    """
    key_columns = [*SOURCE_KEY, "fields"]
    occurrence_expr = "struct(fetched_at AS seen_at, delivery_id, load_id)"
    entries_df = observed_schemas_df.selectExpr(
        *key_columns,
        "1L AS times_seen",
        f"{occurrence_expr} AS oldest",
        f"{occurrence_expr} AS newest",
    )
    if existing_df is not None:
        first_last_exprs = (
            f"struct({prefix}_seen_at, {prefix}_delivery_id, {prefix}_load_id)"
            for prefix in ("first", "last")
        )
        entries_df = entries_df.union(
            existing_df.selectExpr(*key_columns, "times_seen", *first_last_exprs)
        )
    totals_df = summarise(
        entries_df,
        key_columns,
        "sum(times_seen) AS times_seen",
        "min(oldest) AS oldest",
        "max(newest) AS newest",
    )
    return totals_df.selectExpr(
        *key_columns,
        "md5(fields) AS schema_hash",
        "times_seen",
        "oldest.seen_at AS first_seen_at",
        "oldest.load_id AS first_load_id",
        "newest.seen_at AS last_seen_at",
        "newest.load_id AS last_load_id",
        "oldest.delivery_id AS first_delivery_id",
        "newest.delivery_id AS last_delivery_id",
    )


def _sorted_difference(left: str, right: str) -> str:
    return f"sort_array(array_except({left}, {right}))"


def detect_schema_changes(observed_schemas_df: DataFrame) -> DataFrame:
    """Compare the first occurrence of each schema with the schema observed immediately before it."""
    lagged_df = with_previous(
        observed_schemas_df,
        SOURCE_KEY,
        "fetched_at",
        "delivery_id",
        ["fields", "names", "units"],
    )
    changes_df = lagged_df.filter("NOT previous.fields <=> fields")
    first_seen_df = first_per_key(
        changes_df, [*SOURCE_KEY, "fields"], "fetched_at, delivery_id"
    ).filter("previous IS NOT NULL")
    unit_changes_expr = "filter(array_intersect(names, previous.names), name -> NOT units[name] <=> previous.units[name])"
    return first_seen_df.selectExpr(
        "source_code",
        "delivery_id",
        "station_id",
        "fetched_at",
        f"{_sorted_difference('names', 'previous.names')} AS added",
        f"{_sorted_difference('previous.names', 'names')} AS removed",
        f"sort_array({unit_changes_expr}) AS unit_changes",
    ).selectExpr(
        "*", "size(added) + size(removed) + size(unit_changes) = 0 AS reordered"
    )


def valid_headers(validated_files_df: DataFrame) -> DataFrame:
    """Return the header of each valid station file, without the file contents."""
    return validated_files_df.filter("is_valid").select(
        "file_id", "station_id", "file_year", "fetched_at", "header"
    )


def detect_header_drift(headers_df: DataFrame) -> DataFrame:
    """Return the versions of each yearly file whose header differs from the previous version's."""
    lagged_df = with_previous(
        headers_df,
        ["station_id", "file_year"],
        "fetched_at",
        "file_id",
        ["file_id", "header"],
    )
    return (
        lagged_df.filter("header != previous.header")
        .selectExpr(
            "file_id",
            "station_id",
            "file_year",
            "previous.file_id AS previous_file_id",
            f"{_sorted_difference('header', 'previous.header')} AS added",
            f"{_sorted_difference('previous.header', 'header')} AS removed",
        )
        .selectExpr("*", "size(added) + size(removed) = 0 AS reordered")
    )
