"""Build labelled examples from daily station data. Apart from the climate norm, features never use future data."""

from datetime import date

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.operators.decisions import STATION_SERIES
from frostline.operators.norms import norm_lookup_expr, with_norms
from frostline.operators.rows import summarise
from frostline.settings import Settings
from frostline.sources.tables import DAY_KEY

_DAYS_PER_YEAR = 365.25


def _lag_days(measure: str, days: int) -> str:
    return f"lag({measure}, {days}) OVER ({STATION_SERIES})"


def _day_of_year_angle(date_expr: str) -> str:
    return f"2 * pi() * dayofyear({date_expr}) / {_DAYS_PER_YEAR}"


def _rolling_mean(days: int) -> str:
    return f"avg(temp_mean) OVER ({STATION_SERIES} ROWS {days - 1} PRECEDING)"


MEASURES = (
    "temp_mean",
    "temp_min",
    "temp_max",
    "precip_mm",
    "pressure_hpa",
    "humidity_pct",
    "cloud_cover_pct",
    "wind_speed_ms",
    "snow_depth_cm",
    "dew_point_c",
)
_SERIES_FEATURES = {
    "temp_0": "temp_mean",
    **{f"temp_{days}": _lag_days("temp_mean", days) for days in range(1, 7)},
    "tmin_0": "temp_min",
    "tmax_0": "temp_max",
    **{f"mean_{days}": _rolling_mean(days) for days in (3, 7, 30)},
    "diff_1": f"temp_mean - {_lag_days('temp_mean', 1)}",
    "precip_0": "precip_mm",
    "pressure_0": "pressure_hpa",
    "pressure_diff_1": f"pressure_hpa - {_lag_days('pressure_hpa', 1)}",
    "humidity_0": "humidity_pct",
    "cloud_0": "cloud_cover_pct",
    "wind_0": "wind_speed_ms",
    "snow_0": "snow_depth_cm",
    "dew_0": "dew_point_c",
}
DAY_FEATURES = (*_SERIES_FEATURES, "norm_0", "anom_0", "anom_7")
TARGET_FEATURES = ("norm_target", "doy_sin", "doy_cos")
FEATURES = (*DAY_FEATURES, *TARGET_FEATURES)
SPLITS = ("train", "validation", "test")


def dense_history(daily_df: DataFrame) -> DataFrame:
    """Fill the date gaps between each station's first and last day, so that row offsets equal day offsets.

    Each row is exploded into the missing dates that follow it, which avoids a calendar join.
    """
    spans_df = daily_df.selectExpr(
        *DAY_KEY,
        *MEASURES,
        f"datediff(lead(obs_date) OVER ({STATION_SERIES}), obs_date) AS days_to_next",
    )
    return spans_df.selectExpr(
        "*", "explode(sequence(0, coalesce(days_to_next, 1) - 1)) AS step"
    ).selectExpr(
        "station_id",
        "date_add(obs_date, step) AS obs_date",
        "step > 0 AS is_gap",
        *(
            f"CASE WHEN step = 0 THEN CAST({name} AS double) END AS {name}"
            for name in MEASURES
        ),
    )


def _build_daily_features(
    history_df: DataFrame, norm_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build each day's features, plus ``labels`` and ``target_norms`` arrays with one element per horizon."""
    labels_sql = ", ".join(
        f"lead(temp_mean, {horizon}) OVER ({STATION_SERIES})"
        for horizon in settings.horizons
    )
    target_norms_sql = ", ".join(
        norm_lookup_expr(f"obs_date + {horizon}") for horizon in settings.horizons
    )
    series_df = history_df.selectExpr(
        *DAY_KEY,
        *(
            f"{feature_expr} AS {name}"
            for name, feature_expr in _SERIES_FEATURES.items()
        ),
        f"array({labels_sql}) AS labels",
        f"lead(obs_date) OVER ({STATION_SERIES}) IS NULL AS is_last_day",
    )
    return (
        with_norms(series_df, norm_df, "norm")
        .selectExpr(
            "* EXCEPT (norms)",
            f"{norm_lookup_expr('obs_date')} AS norm_0",
            f"array({target_norms_sql}) AS target_norms",
        )
        .selectExpr("*", "temp_0 - norm_0 AS anom_0", "mean_7 - norm_0 AS anom_7")
    )


def lag_features(
    history_df: DataFrame, norm_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the 24 lag, rolling and anomaly features for each day of a dense history."""
    return _build_daily_features(history_df, norm_df, settings).selectExpr(
        *DAY_KEY, *DAY_FEATURES
    )


def assign_split(target_date_expr: str, settings: Settings) -> str:
    """Return the SQL expression for an example's split. Splitting by target date prevents label leakage."""
    return f"""CASE WHEN {target_date_expr} < {sql_literal(settings.validation_from)} THEN 'train'
                    WHEN {target_date_expr} < {sql_literal(settings.test_from)} THEN 'validation'
                    ELSE 'test' END"""


def forecast_cases(
    history_df: DataFrame, norm_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per day and horizon with all 27 features. ``label`` is null if the target day is unobserved."""
    angle_expr = _day_of_year_angle("target_date")
    return (
        _build_daily_features(history_df, norm_df, settings)
        .selectExpr(
            "* EXCEPT (labels)", "posexplode_outer(labels) AS (lead_index, label)"
        )
        .selectExpr(
            "*",
            "lead_index + 1 AS horizon",
            "date_add(obs_date, lead_index + 1) AS target_date",
        )
        .selectExpr(
            *DAY_KEY,
            "horizon",
            "target_date",
            f"{assign_split('target_date', settings)} AS split",
            "label",
            *DAY_FEATURES,
            "target_norms[lead_index] AS norm_target",
            f"sin({angle_expr}) AS doy_sin",
            f"cos({angle_expr}) AS doy_cos",
            "is_last_day",
        )
    )


def horizon_examples(
    history_df: DataFrame, norm_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the examples that have a label."""
    return (
        forecast_cases(history_df, norm_df, settings)
        .filter("label IS NOT NULL")
        .drop("is_last_day")
    )


def cases_by_day(
    history_df: DataFrame,
    norm_df: DataFrame,
    settings: Settings,
    cutoff: date | None = None,
) -> DataFrame:
    """Return one row per day, with its 24 daily features and the per-horizon fields nested in the array ``ahead``.

    ``is_training`` is true for labelled targets before ``cutoff`` and false for the targets to predict: the remaining
    labelled ones or, without a cutoff, the days after the last observation. It is null for all other horizons.
    """

    def build_horizon_struct(horizon: int) -> str:
        target_expr = f"date_add(obs_date, {horizon})"
        label_expr = f"labels[{horizon - 1}]"
        if cutoff is None:
            is_training = (
                f"if({label_expr} IS NOT NULL OR is_last_day, NOT is_last_day, NULL)"
            )
        else:
            is_training = f"if({label_expr} IS NOT NULL, {target_expr} < {sql_literal(cutoff)}, NULL)"
        return f"""struct({horizon} AS horizon, unix_date({target_expr}) AS target_day, {is_training} AS is_training,
            {label_expr} AS label, target_norms[{horizon - 1}] AS norm_target,
            sin({_day_of_year_angle(target_expr)}) AS doy_sin, cos({_day_of_year_angle(target_expr)}) AS doy_cos)"""

    horizons_expr = (
        f"array({', '.join(map(build_horizon_struct, settings.horizons))}) AS ahead"
    )
    return _build_daily_features(history_df, norm_df, settings).selectExpr(
        *DAY_KEY, *DAY_FEATURES, horizons_expr
    )


def is_by_day(examples_df: DataFrame) -> bool:
    """Return whether ``examples_df`` has one row per day rather than one per day and horizon."""
    return "ahead" in examples_df.columns


def split_sizes(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Count each station's examples per split at the largest horizon.

    The result includes the station's ``last_date`` and ``enough``, true if every split has the minimum row count.
    """
    is_target = (
        f"obs_date >= min(obs_date) OVER (PARTITION BY station_id) + {settings.horizon}"
    )
    targets_df = daily_df.selectExpr(
        *DAY_KEY,
        f"CASE WHEN {is_target} THEN {assign_split('obs_date', settings)} END AS split",
    )
    count_exprs = (f"count_if(split = '{split}') AS {split}_rows" for split in SPLITS)
    return summarise(
        targets_df, ["station_id"], *count_exprs, "max(obs_date) AS last_date"
    ).selectExpr(
        "*",
        f"least(train_rows, validation_rows, test_rows) >= {settings.min_split_rows} AS enough",
    )
