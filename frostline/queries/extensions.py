"""Examples of a user-defined model and feed. No built-in job depends on either."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.dates import local_date
from frostline.models.catalogue import CustomModel
from frostline.models.params import model_params
from frostline.operators.rows import summarise
from frostline.plans.evaluate import evaluate_models
from frostline.plans.forecast import issue_forecasts
from frostline.queries.context import DEFAULT_NOW, open_layers, open_warehouse
from frostline.settings import Settings
from frostline.sources import tables
from frostline.sources.feeds import make_row_feed
from frostline.sources.tables import Table

_STATION_ATTRIBUTES = ("wmo_id", "station_name", "latitude", "longitude", "elevation_m")

# Station listings as a custom feed. A listing is valid if no attribute is null, and covers its local listing date.
LISTING_FEED = make_row_feed(
    code="listing",
    deliveries=Table(
        "inbox", "listings", tables.STATION_LISTINGS.schema, ("listing_id",)
    ),
    fault=f"CASE WHEN {' OR '.join(f'{name} IS NULL' for name in _STATION_ATTRIBUTES)} THEN 'missing_value' END",
    repeats_in=_STATION_ATTRIBUTES,
    last_date=lambda settings: local_date("listed_at", settings.time_zone),
    fetched_at="listed_at",
)


def damped_anomaly(train: DataFrame, rows: DataFrame, params: dict) -> DataFrame:
    """Predict the target day's norm plus the current anomaly, damped by a factor fitted per station and horizon."""
    anomaly_expr = f"coalesce({params['feature']}, 0)"
    key_columns = ["station_id", "horizon"]
    damping_expr = f"sum({anomaly_expr} * (label - norm_target)) / (1 + sum({anomaly_expr} * {anomaly_expr})) AS share_left"
    damping_factors = summarise(
        train.filter("norm_target IS NOT NULL"), key_columns, damping_expr
    )
    prediction_expr = (
        f"norm_target + coalesce(share_left, 0) * {anomaly_expr} AS prediction"
    )
    return rows.join(damping_factors, key_columns, "left").selectExpr(
        "*", prediction_expr
    )


DAMPED_MODEL = CustomModel(
    "damped",
    damped_anomaly,
    default={"feature": "anom_7"},
    candidates=[{"feature": "anom_0"}],
)


def add_custom_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Evaluate and run ``DAMPED_MODEL`` with the baselines; return its setting, test error and forecast by horizon."""
    settings = Settings(
        models=("persistence", "climatology", DAMPED_MODEL.code),
        added_models=(DAMPED_MODEL,),
    )
    observations = open_layers(spark, data_dir).by_station().current_days
    warehouse = open_warehouse(spark, warehouse_dir)
    join_keys = ["station_id", "horizon"]
    model_filter = f"model_code = '{DAMPED_MODEL.code}'"
    test_metrics = evaluate_models(observations, warehouse, now, settings).filter(
        f"{model_filter} AND split = 'test'"
    )
    forecasts = issue_forecasts(observations, warehouse, now, settings).filter(
        model_filter
    )
    return (
        model_params(
            observations.select("station_id").distinct(),
            warehouse.read(tables.MODEL_RUNS),
            settings,
        )
        .selectExpr("*", f"explode(sequence(1, {settings.horizon})) AS horizon")
        .join(test_metrics, join_keys, "left")
        .join(
            forecasts.selectExpr("station_id", "lead_days + 1 AS horizon", "temp_mean"),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys,
            f"get_json_object({DAMPED_MODEL.setting}, '$.feature') AS setting",
            "coalesce(n, 0) AS test_n",
            "mae AS test_mae",
            "temp_mean",
        )
    )
