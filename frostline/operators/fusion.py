"""Merge the station and grid history feeds into one golden record per station day.

Station data is measured on site but has gaps. Grid data is complete but covers a wider area, so it is corrected by the
mean station-minus-grid bias for the calendar month before it is used to fill those gaps.
"""

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.functions.numbers import MEASURE, round_measure
from frostline.operators.dimensions import nullify_unknown_codes
from frostline.operators.rows import summarise
from frostline.operators.running_sums import RunningSums
from frostline.settings import Settings
from frostline.sources.tables import BIAS_SUMS, DAY_KEY, FACT_VALUE_COLUMNS

TEMPERATURES = ("temp_mean", "temp_min", "temp_max")
STATION_COLUMNS = (
    "file_id",
    *TEMPERATURES,
    "is_model_temp",
    "precip_mm",
    "precip_source",
)  # all non-key columns read


def _prepare_station_days(station_df: DataFrame, settings: Settings) -> DataFrame:
    """Rename station columns to avoid collisions with the grid's, and distinguish observed from modelled values."""
    return station_df.selectExpr(
        *DAY_KEY,
        "file_id",
        *(f"{name} AS {name}_station" for name in TEMPERATURES),
        "temp_mean IS NOT NULL AND NOT is_model_temp AS is_observed",
        f"CASE WHEN NOT precip_source <=> {sql_literal(settings.model_tag)} THEN precip_mm END AS observed_precip",
    )


def compute_source_differences(
    grid_df: DataFrame, station_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute station-minus-grid temperature differences for days in the bias period where both sources have a mean."""
    joined_df = grid_df.join(
        _prepare_station_days(station_df, settings).hint("merge"), list(DAY_KEY)
    )
    return joined_df.filter(
        f"{define_bias_sums(settings).in_period} AND is_observed AND temp_mean IS NOT NULL"
    ).selectExpr(
        *DAY_KEY,
        *(
            f"try_cast({name}_station - {name} AS {MEASURE}) AS {name}"
            for name in TEMPERATURES
        ),
    )


def define_bias_sums(settings: Settings) -> RunningSums:
    """Define the running sums and counts of station-minus-grid differences by calendar month."""
    sum_terms = {f"{name}_sum": name for name in TEMPERATURES}
    sum_terms |= {f"{name}_count": f"nvl2({name}, 1, 0)" for name in TEMPERATURES}
    in_period = f"obs_date BETWEEN {sql_literal(settings.bias_from)} AND {sql_literal(settings.bias_to)}"
    return RunningSums(
        BIAS_SUMS, in_period, TEMPERATURES, {"month": "month(obs_date)"}, sum_terms
    )


def compute_bias_from_sums(sums_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the monthly bias from running sums, omitting months whose days have all been retracted."""
    average_exprs = {
        name: f"coalesce(try_divide({name}_sum, {name}_count), 0)"
        for name in TEMPERATURES
    }
    return sums_df.filter("temp_mean_count > 0").selectExpr(
        *BIAS_SUMS.key,
        *(
            f"{round_measure(average, 2)} AS {name}_bias"
            for name, average in average_exprs.items()
        ),
        "temp_mean_count AS days",
        f"{sql_literal(settings.bias_from)} AS period_from",
        f"{sql_literal(settings.bias_to)} AS period_to",
    )


def monthly_bias(
    grid_df: DataFrame, station_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the mean station-minus-grid difference per station and calendar month over the bias period."""
    return compute_bias_from_sums(
        define_bias_sums(settings).of(
            compute_source_differences(grid_df, station_df, settings)
        ),
        settings,
    )


def with_bias(df: DataFrame, bias_df: DataFrame, date_column: str) -> DataFrame:
    """Add the station's three temperature biases for the month of ``date_column``, null where there are none.

    Each station's monthly biases are joined as a single map, so rows already partitioned by station aren't reshuffled.
    """
    bias_columns = [f"{name}_bias" for name in TEMPERATURES]
    bias_map_expr = f"map_from_entries(collect_list(struct(month, struct({', '.join(bias_columns)})))) AS _biases"
    joined_df = df.join(
        summarise(bias_df.filter("month IS NOT NULL"), ["station_id"], bias_map_expr),
        "station_id",
        "left",
    )
    lookup_exprs = (
        f"try_element_at(_biases, month({date_column})).{name} AS {name}"
        for name in bias_columns
    )
    return joined_df.selectExpr("* EXCEPT (_biases)", *lookup_exprs)


def golden_record(
    grid_df: DataFrame,
    station_df: DataFrame,
    bias_df: DataFrame,
    codes_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build one record per station day that has a mean temperature, with source lineage.

    The sources for temperatures and precipitation are chosen independently; all other measures come from the grid.
    """
    joined_df = grid_df.join(
        _prepare_station_days(station_df, settings), list(DAY_KEY), "full"
    ).filter(
        f"obs_date >= {sql_literal(settings.history_start)} AND (is_observed OR temp_mean IS NOT NULL)"
    )
    merge_exprs = (
        {
            name: f"""coalesce(CASE WHEN is_observed THEN {name}_station END,
                           {round_measure(f"{name} + coalesce({name}_bias, 0)", 1)})"""
            for name in TEMPERATURES
        }
        | {
            "temp_source": "if(is_observed, 'station', 'grid_adjusted')",
            "temp_mean_grid": "temp_mean",
            "precip_mm": "coalesce(observed_precip, precip_mm)",
            "precip_source": """CASE WHEN observed_precip IS NOT NULL THEN 'station'
                                 WHEN precip_mm IS NOT NULL THEN 'grid' END""",
        }
    )
    merged_df = with_bias(
        nullify_unknown_codes(joined_df, codes_df), bias_df, "obs_date"
    ).selectExpr(
        *DAY_KEY,
        *(f"{merge_exprs.get(name, name)} AS {name}" for name in FACT_VALUE_COLUMNS),
        "response_id",
        "file_id",
    )
    return merged_df.selectExpr("*", f"{row_hash_expr()} AS row_hash")


def row_hash_expr() -> str:
    """Return a SQL expression that hashes a row's value columns, excluding lineage.

    Nulls keep their position, so (null, 1) and (1, null) hash differently.
    """
    values_sql = ", ".join(
        f"coalesce(CAST({name} AS string), '')" for name in FACT_VALUE_COLUMNS
    )
    return f"md5(concat_ws('|', {values_sql}))"
