"""Climate norms per station and day of year, aggregated over a circular 15-day window.

Observations are pre-aggregated by day of year, and only those partial sums are exploded into their 15 windows. This
avoids a self-join, and no further shuffle is needed after repartitioning by station.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.functions.numbers import MEASURE, round_measure
from frostline.operators.rows import summarise
from frostline.operators.running_sums import RunningSums
from frostline.settings import Settings
from frostline.sources.tables import NORM_SUMS

_DAYS_IN_LEAP_YEAR = (
    366  # Used for every year; day of year is not adjusted for leap years
)
_HALF_WINDOW = 7
_YEARS_PER_MASK = 60
_MILLION = 10**6

_NORM_COLUMNS = {
    "temp_mean": "temp_mean_norm",
    "temp_min": "temp_min_norm",
    "temp_max": "temp_max_norm",
    "precip_mm": "precip_norm_mm",
}


def _aggregate_day_windows(
    days: DataFrame, totals: dict[str, str], bitmasks: dict[str, str]
) -> DataFrame:
    """Aggregate the window around each station and ``day_of_year``, summing ``totals`` and OR-ing ``bitmasks``."""
    daily_totals = summarise(
        days.repartition("station_id"),
        ["station_id", "dayofyear(obs_date) AS own_day"],
        *(f"{aggregate} AS {name}" for name, aggregate in (totals | bitmasks).items()),
    )
    return _roll_up_daily_totals(daily_totals, totals, bitmasks)


def _roll_up_daily_totals(
    daily_totals: DataFrame, sum_columns: Iterable[str], bitmask_columns: Iterable[str]
) -> DataFrame:
    return summarise(
        daily_totals.selectExpr(
            "*", f"explode(sequence(-{_HALF_WINDOW}, {_HALF_WINDOW})) AS shift"
        ),
        [
            "station_id",
            f"pmod(own_day - 1 + shift, {_DAYS_IN_LEAP_YEAR}) + 1 AS day_of_year",
        ],
        *(f"try_sum({name}) AS {name}" for name in sum_columns),
        *(f"bit_or({name}) AS {name}" for name in bitmask_columns),
    )


def _millionths_expr(measure: str) -> str:
    """Return SQL scaling a measure to integer millionths, which sum as exactly as decimals but several times faster."""
    return f"CAST({measure} * {_MILLION} AS bigint)"


def _squared_expr(measure: str) -> str:
    return f"CAST({_millionths_expr(measure)} AS decimal(18,0)) * {_millionths_expr(measure)}"


def _in_period_expr(settings: Settings) -> str:
    start_date = date(settings.norm_from_year, 1, 1)
    end_date = date(settings.norm_to_year, 12, 31)
    return f"obs_date BETWEEN {sql_literal(start_date)} AND {sql_literal(end_date)}"


def _rounded_stddev_expr(count: str, total: str, sum_of_squares: str) -> str:
    """Return SQL for the sample standard deviation s, rounded exactly to one decimal place.

    ``total`` and ``sum_of_squares`` are computed from values in millionths. Floating point could round a tie such as
    0.05 either way, so this relies on 10s rounding to (floor(20s) + 1) DIV 2. Here floor(20s) is the integer square
    root of floor(400s^2), which integer arithmetic gives exactly.
    """
    variance_numerator = f"try_subtract(try_multiply({sum_of_squares}, {count}), CAST({total} AS decimal(19,0)) * {total})"
    variance_times_400 = f"{variance_numerator} DIV (nullif({count} * ({count} - 1), 0) * {_MILLION**2 // 400})"
    return f"CAST(((floor(sqrt({variance_times_400})) + 1) DIV 2) * 0.1 AS {MEASURE})"


def climate_norm(days: DataFrame, settings: Settings) -> DataFrame:
    """Compute the published norm over the norm period.

    It contains the means and standard deviation, rounded to one decimal place, and the count of distinct years.
    """
    first_year = settings.norm_from_year
    last_year = settings.norm_to_year
    totals = {
        **{
            f"{name}_sum": f"try_sum({_millionths_expr(name)})"
            for name in _NORM_COLUMNS
        },
        **{f"{name}_count": f"count({name})" for name in _NORM_COLUMNS},
        "squares": f"try_sum({_squared_expr('temp_mean')})",
    }
    # Use one bit per year to count the distinct years in a window without a second shuffle.
    bitmasks = {
        f"years_from_{start}": f"""bit_or(if(year(obs_date) - {start} BETWEEN 0 AND {_YEARS_PER_MASK - 1},
                                             shiftleft(1L, year(obs_date) - {start}), 0))"""
        for start in range(first_year, last_year + 1, _YEARS_PER_MASK)
    }
    return _build_published_norm(
        _aggregate_day_windows(
            days.filter(_in_period_expr(settings)), totals, bitmasks
        ),
        bitmasks,
        settings,
    )


def define_norm_sums(settings: Settings) -> RunningSums:
    """Define the stored day-of-year totals used to maintain the norm incrementally.

    Each day of year occurs at most once per year, so the year bitmasks are additive too.
    """
    bit_position = (
        f"pmod(year(obs_date) - {settings.norm_from_year}, {_YEARS_PER_MASK})"
    )
    groups = {
        "own_day": "dayofyear(obs_date)",
        "first_year": f"year(obs_date) - {bit_position}",
    }
    terms = {
        **{f"{name}_sum": _millionths_expr(name) for name in _NORM_COLUMNS},
        **{f"{name}_count": f"nvl2({name}, 1, 0)" for name in _NORM_COLUMNS},
        "squares": _squared_expr("temp_mean"),
        "year_bits": f"shiftleft(1L, {bit_position})",
    }
    return RunningSums(
        NORM_SUMS, _in_period_expr(settings), tuple(_NORM_COLUMNS), groups, terms
    )


def compute_norm_from_sums(sums: DataFrame, settings: Settings) -> DataFrame:
    """Compute the published norm from the stored running sums, without scanning the daily facts."""
    integer_columns = [
        f"{name}_{suffix}" for name in _NORM_COLUMNS for suffix in ("sum", "count")
    ]
    start_years = range(
        settings.norm_from_year, settings.norm_to_year + 1, _YEARS_PER_MASK
    )
    bitmasks = {
        f"years_from_{start}": f"if(first_year = {start}, year_bits, 0)"
        for start in start_years
    }
    daily_totals = sums.filter("temp_mean_count > 0").selectExpr(
        "station_id",
        "own_day",
        "squares",
        *(f"try_cast({name} AS bigint) AS {name}" for name in integer_columns),
        *(f"{bitmask} AS {name}" for name, bitmask in bitmasks.items()),
    )
    return _build_published_norm(
        _roll_up_daily_totals(
            daily_totals.repartition("station_id"),
            [*integer_columns, "squares"],
            bitmasks,
        ),
        bitmasks,
        settings,
    )


def _build_published_norm(
    window_totals: DataFrame, bitmask_columns: Iterable[str], settings: Settings
) -> DataFrame:
    averages = {
        norm_column: round_measure(
            f"try_divide(CAST({name}_sum AS decimal(19,0)), {name}_count * {_MILLION})",
            1,
        )
        for name, norm_column in _NORM_COLUMNS.items()
    }
    return window_totals.selectExpr(
        "station_id",
        "day_of_year",
        *(f"{average} AS {norm_column}" for norm_column, average in averages.items()),
        f"{_rounded_stddev_expr('temp_mean_count', 'temp_mean_sum', 'squares')} AS temp_mean_std",
        f"{' + '.join(f'bit_count({bitmask})' for bitmask in bitmask_columns)} AS years",
        f"'{settings.norm_from_year}-{settings.norm_to_year}' AS period",
    )


def compute_seasonal_norm(days: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Compute the models' unrounded mean temperature ``norm``, using only days before ``cutoff`` to prevent leakage."""
    training_days = (
        days if cutoff is None else days.filter(f"obs_date < {sql_literal(cutoff)}")
    )
    window_totals = _aggregate_day_windows(
        training_days,
        {"total": f"try_sum({_millionths_expr('temp_mean')})", "days": "count(*)"},
        {},
    )
    return window_totals.selectExpr(
        "station_id", "day_of_year", "days", f"total / (days * {_MILLION}) AS norm"
    )


def compute_network_norm(days: DataFrame, cutoff: date) -> DataFrame:
    """Compute the seasonal ``norm`` across all stations, with map-side aggregation before the shuffle."""
    totals = {
        "total": f"sum(CAST({_millionths_expr('temp_mean')} AS decimal(19,0)))",
        "days": "count(*)",
    }
    daily_totals = summarise(
        days.filter(f"obs_date < {sql_literal(cutoff)}"),
        ["'' AS station_id", "dayofyear(obs_date) AS own_day"],
        *(f"{aggregate} AS {name}" for name, aggregate in totals.items()),
    )
    return _roll_up_daily_totals(daily_totals, totals, ()).selectExpr(
        "day_of_year", f"double(total) / days / {_MILLION} AS norm"
    )


def with_norms(df: DataFrame, norm: DataFrame, value_column: str) -> DataFrame:
    """Add ``norms``, a per-station map from day of year to ``value_column``, for use with ``norm_lookup_expr``.

    Using the station as the only join key preserves the partitioning of per-station windows and supports any number
    of lookups per row. Each map has at most 366 entries.
    """
    norm_maps = summarise(
        norm,
        ["station_id"],
        f"map_from_entries(collect_list(struct(day_of_year, {value_column}))) AS norms",
    )
    return df.join(norm_maps.hint("merge"), "station_id", "left")


def norm_lookup_expr(date_expr: str) -> str:
    """Return SQL that looks up a date in the ``norms`` map, yielding null if there is no entry."""
    return f"try_element_at(norms, dayofyear({date_expr}))"


def with_anomaly(df: DataFrame, norm: DataFrame, date_expr: str) -> DataFrame:
    """Add ``temp_norm`` from the published norm, and ``temp_anomaly`` as ``temp_mean`` minus ``temp_norm``."""
    return (
        with_norms(df, norm, "temp_mean_norm")
        .selectExpr("* EXCEPT (norms)", f"{norm_lookup_expr(date_expr)} AS temp_norm")
        .selectExpr("*", f"{round_measure('temp_mean - temp_norm', 1)} AS temp_anomaly")
    )
