"""Brute-force pandas reference implementations of the models, run per station to validate the Spark jobs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from frostline.models.features import FEATURES
from tests.comparing import DuckDBReference

VALIDATION_FROM, TEST_FROM, NEVER = (
    pd.Timestamp(text) for text in ("2019-01-01", "2022-01-01", "2200-01-01")
)
HORIZONS = range(1, 8)
_PASSTHROUGH_FEATURES = {
    "tmin_0": "temp_min",
    "tmax_0": "temp_max",
    "precip_0": "precip_mm",
    "pressure_0": "pressure_hpa",
    "humidity_0": "humidity_pct",
    "cloud_0": "cloud_cover_pct",
    "wind_0": "wind_speed_ms",
    "snow_0": "snow_depth_cm",
    "dew_0": "dew_point_c",
}


def iter_station_histories(
    reference: DuckDBReference, eligible_only: bool = True
) -> Iterator[tuple[str, pd.DataFrame]]:
    """Yield each station's ID and date-indexed dense history. By default, skip stations with insufficient data."""
    eligible_stations = {
        row["station_id"]
        for row in reference.result("split_sizes").to_pylist()
        if row["enough"]
    }
    for station, history in (
        reference.result("dense_history")
        .to_pandas(date_as_object=False)
        .groupby("station_id")
    ):
        if station in eligible_stations or not eligible_only:
            yield station, history.set_index("obs_date").sort_index()


def build_examples(
    history: pd.DataFrame, norm_cutoff: pd.Timestamp, horizon: int
) -> pd.DataFrame:
    """Build the features and label for each day, indexed by target date."""
    mean = history["temp_mean"]
    observed = mean[mean.index < norm_cutoff].dropna()
    gap = np.abs(np.arange(367)[:, None] - observed.index.dayofyear.to_numpy())
    norm = np.array(
        [
            observed.to_numpy()[mask].mean() if mask.any() else np.nan
            for mask in (gap <= 7) | (gap >= 359)
        ]
    )
    targets = history.index + pd.Timedelta(days=horizon)
    columns = {
        feature: history[measure] for feature, measure in _PASSTHROUGH_FEATURES.items()
    }
    columns |= {f"temp_{lag}": mean.shift(lag) for lag in range(7)}
    columns |= {
        f"mean_{window_days}": mean.rolling(f"{window_days}D").mean()
        for window_days in (3, 7, 30)
    }
    columns |= {
        "diff_1": mean.diff(),
        "pressure_diff_1": history["pressure_hpa"].diff(),
        "label": mean.shift(-horizon),
    }
    phase = np.exp(2j * np.pi * targets.dayofyear.to_numpy() / 365.25)
    examples = pd.DataFrame(columns).assign(
        norm_0=norm[history.index.dayofyear],
        norm_target=norm[targets.dayofyear],
        doy_sin=phase.imag,
        doy_cos=phase.real,
    )
    return examples.eval("anom_0 = temp_0 - norm_0\nanom_7 = mean_7 - norm_0").set_axis(
        targets
    )


def fit_predict_ridge(
    train_df: pd.DataFrame, eval_df: pd.DataFrame, alpha: float
) -> tuple[pd.Series, pd.Series]:
    """Return ridge predictions and weights, solved as least squares with one extra penalty row per feature."""
    x_train, x_eval = (df[list(FEATURES)].to_numpy() for df in (train_df, eval_df))
    medians = np.ma.median(np.ma.masked_invalid(x_train), axis=0).filled(0)
    x_train, x_eval = (np.where(np.isnan(x), medians, x) for x in (x_train, x_eval))
    center = x_train.mean(axis=0)
    scale = np.where(x_train.std(axis=0).round(10) > 0, x_train.std(axis=0), 1.0)
    design_matrix = np.block(
        [
            [(x_train - center) / scale, np.ones((len(x_train), 1))],
            [np.sqrt(alpha) * np.eye(len(FEATURES)), np.zeros((len(FEATURES), 1))],
        ]
    )
    *weights, intercept = np.linalg.lstsq(
        design_matrix, np.r_[train_df["label"], np.zeros(len(FEATURES))]
    )[0]
    return pd.Series(
        (x_eval - center) / scale @ weights + intercept, eval_df.index
    ), pd.Series(weights, FEATURES)


def backtest_ridge(
    history: pd.DataFrame, split: str, horizon: int, alpha: float
) -> tuple[pd.DataFrame, pd.Series]:
    """Return a split's ``actual`` and ``prediction`` values by target date, along with the fitted weights."""
    start, end = {
        "validation": (VALIDATION_FROM, TEST_FROM),
        "test": (TEST_FROM, NEVER),
    }[split]
    examples = build_examples(history, start, horizon).dropna(subset="label")
    eval_df = examples[(examples.index >= start) & (examples.index < end)]
    predictions, weights = fit_predict_ridge(
        examples[examples.index < start], eval_df, alpha
    )
    return (
        pd.DataFrame({"actual": eval_df["label"], "prediction": predictions}),
        weights,
    )


def compute_ridge_mae(
    history: pd.DataFrame, split: str, horizon: int, alpha: float
) -> float:
    scored_df, _ = backtest_ridge(history, split, horizon, alpha)
    return (scored_df["prediction"] - scored_df["actual"]).abs().mean()


def compute_validation_errors(history: pd.DataFrame) -> dict[int, float]:
    """Average the rounded validation MAEs across horizons for each candidate alpha, in ascending alpha order."""
    return {
        alpha: sum(
            round(1000 * compute_ridge_mae(history, "validation", horizon, alpha))
            for horizon in HORIZONS
        )
        / 7000
        for alpha in (1, 10, 100, 1000)
    }


def forecast_with_ridge(history: pd.DataFrame, horizon: int, alpha: float) -> float:
    """Train on the full history and forecast from its last day."""
    examples = build_examples(history, NEVER, horizon)
    return fit_predict_ridge(examples.dropna(subset="label"), examples.tail(1), alpha)[
        0
    ].iloc[0]
