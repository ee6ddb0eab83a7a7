"""Feature engineering, backtesting and hyperparameter tuning for the in-house temperature models."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.literals import sql_literal
from frostline.layers import Layers
from frostline.models import backtest, features, params, scaling
from frostline.models.fitting import predictions_of
from frostline.models.scoring import score, top_features
from frostline.operators.forecasts import join_actuals
from frostline.operators.norms import compute_seasonal_norm
from frostline.operators.placement import repartition_by_station
from frostline.operators.rows import union_all
from frostline.plans import evaluate
from frostline.queries.context import DEFAULT_NOW, open_layers, open_warehouse
from frostline.runtime import checkpoint
from frostline.settings import Boosting, Settings

_PREDICTION_COLUMNS = ("station_id", "horizon", "target_date", "actual", "prediction")


def dense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free daily series per station, with nulls on the dates that have no facts."""
    return features.dense_history(
        open_layers(spark, data_dir).by_station().current_days
    )


def training_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal norm as of the start of the validation period and the start of the test period."""
    layers = open_layers(spark, data_dir).by_station()
    return union_all(
        compute_seasonal_norm(layers.current_days, cutoff).selectExpr(
            "station_id",
            f"{sql_literal(cutoff)} AS cutoff",
            "day_of_year",
            "days",
            "norm",
        )
        for cutoff in (layers.settings.validation_from, layers.settings.test_from)
    )


def _build_history_and_norm(
    observations: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return features.dense_history(
        repartition_by_station(observations)
    ), compute_seasonal_norm(observations, settings.validation_from)


def _build_examples(observations: DataFrame, settings: Settings) -> DataFrame:
    return features.horizon_examples(
        *_build_history_and_norm(observations, settings), settings
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24 lag, rolling and anomaly features for every station day."""
    layers = open_layers(spark, data_dir).by_station(*features.MEASURES)
    return features.lag_features(
        *_build_history_and_norm(layers.current_days, layers.settings), layers.settings
    )


def horizon_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples for horizons of one to seven days, with 27 features, split by time."""
    layers = open_layers(spark, data_dir).by_station(*features.MEASURES)
    return _build_examples(layers.current_days, layers.settings)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station has enough history in the train, validation and test splits to be evaluated."""
    layers = open_layers(spark, data_dir).by_station()
    return features.split_sizes(layers.current_days, layers.settings).drop("last_date")


def impute_and_scale(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute and standardise all examples using training statistics, write them, and return those statistics."""
    layers = open_layers(spark, data_dir).by_station(*features.MEASURES)
    settings = layers.settings
    cutoff = layers.settings.validation_from
    history, norm = _build_history_and_norm(layers.current_days, settings)
    training_set = features.cases_by_day(history, norm, settings, cutoff).filter(
        f"obs_date < {sql_literal(cutoff)}"
    )
    scaling_stats = checkpoint(scaling.scaling(training_set))
    standardised = scaling.standardise(
        features.horizon_examples(history, norm, settings), scaling_stats
    )
    write_result = open_warehouse(spark, warehouse_dir).replace(
        scaling.SCALED_EXAMPLES, standardised
    )
    return scaling.scaling_report(scaling_stats, write_result.rows)


def approximate_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each measure before the test period, without sorting."""
    layers = open_layers(spark, data_dir).by_station()
    return scaling.approximate_medians(layers.current_days, layers.settings.test_from)


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Backtest the persistence and climatology baselines on the validation and test periods, and store the metrics."""
    observations = open_layers(spark, data_dir).by_station().current_days
    return evaluate.backtest_baselines(
        observations, open_warehouse(spark, warehouse_dir), now
    )


def score_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score issued in-house forecasts across all stations by model and lead time, using the backtest metrics."""
    layers = open_layers(spark, data_dir)
    forecasts_with_actuals = join_actuals(layers.issued_forecasts, layers.current_days)
    return score(forecasts_with_actuals, ["model_code", "lead_days"], layers.settings)


def _build_test_cases_and_defaults(
    observations: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    eligible_stations = checkpoint(
        features.split_sizes(observations, settings).filter("enough")
    )
    cases = backtest.backtest_cases(
        observations.join(eligible_stations, "station_id", "left_semi"),
        "test",
        settings,
        by_day=True,
    )
    return cases, params.default_params(eligible_stations, settings)


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each day of the test period with a ridge regression trained on the station's earlier history."""
    layers = open_layers(spark, data_dir).by_station(*features.MEASURES)
    fits = backtest.ridge_fits(
        *_build_test_cases_and_defaults(layers.current_days, layers.settings)
    )
    return predictions_of(fits).selectExpr(*_PREDICTION_COLUMNS)


def _fit_untuned_boosted_models(layers: Layers, boosting: Boosting) -> DataFrame:
    settings = replace(layers.settings, boosting=boosting)
    observations = layers.by_station(*features.MEASURES).current_days
    return checkpoint(
        backtest.boosted_fits(
            *_build_test_cases_and_defaults(observations, settings), settings
        )
    )


def boosted_forecast(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Predict each day of the test period with boosted trees trained on the station's earlier history."""
    fits = _fit_untuned_boosted_models(open_layers(spark, data_dir), boosting)
    return predictions_of(fits).selectExpr(*_PREDICTION_COLUMNS)


def tune_ridge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Tune and store each station's ridge penalty; return the validation metrics for every candidate."""
    observations = (
        open_layers(spark, data_dir).by_station(*features.MEASURES).current_days
    )
    report = backtest.penalty_report(
        evaluate.tune_ridge(observations, open_warehouse(spark, warehouse_dir), now)
    )
    return report.selectExpr(
        "station_id", "CAST(alpha AS int) AS alpha", "n", "mean_mae", "chosen"
    )


def tune_boosted(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Tune and store each station's tree size and tree counts; return the metrics for every candidate and horizon."""
    observations = (
        open_layers(spark, data_dir).by_station(*features.MEASURES).current_days
    )
    trials = evaluate.tune_boosted(
        observations, open_warehouse(spark, warehouse_dir), now
    )
    return trials.selectExpr(
        "station_id",
        "num_leaves",
        "horizon",
        "n",
        "trees",
        "round(mae, 3) AS mae",
        "chosen",
    )


def ridge_feature_importance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rank and store each station's top ten ridge features by importance, in °C per standard deviation."""
    observations = (
        open_layers(spark, data_dir).by_station(*features.MEASURES).current_days
    )
    ranked = evaluate.explain_ridge(
        observations, open_warehouse(spark, warehouse_dir), now
    )
    return ranked.selectExpr("station_id", "feature", "place", "importance")


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the top ten features of each station's boosted trees, ranked by share of total gain."""
    ranked = top_features(
        _fit_untuned_boosted_models(open_layers(spark, data_dir), boosting)
    )
    return ranked.selectExpr(
        "station_id", "place", "feature", "round(importance, 4) AS importance"
    )


def current_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current model parameters and whether it needs re-evaluation."""
    layers = open_layers(spark, data_dir)
    station_ids = union_all(
        df.selectExpr("station_id")
        for df in (layers.station_listings, layers.model_runs)
    ).distinct()
    return params.model_params(station_ids, layers.model_runs, layers.settings)
