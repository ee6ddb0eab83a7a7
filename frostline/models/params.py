"""Serialise and parse the model parameters that evaluation runs store in their ``params`` JSON."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from frostline.functions.dates import iso_date
from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.models.catalogue import known_models
from frostline.operators.documents import get_document_field, with_document
from frostline.operators.rows import first_per_key, summarise
from frostline.settings import Settings
from frostline.sources import tables

# A tuning run stores new parameters but no metrics, so it does not supersede the latest evaluation.
TUNING = "tuning"


def _evaluation_periods(settings: Settings) -> dict[str, date]:
    """Return the period boundaries that an evaluation depends on. Changing any of them requires re-evaluation."""
    return {
        "validation_from": settings.validation_from,
        "test_from": settings.test_from,
        "bias_period_from": settings.bias_from,
        "bias_period_to": settings.bias_to,
    }


def latest_evaluations(
    runs_df: DataFrame, kinds: Sequence[str] = ("evaluate",)
) -> DataFrame:
    """Return each station's latest successful run of the given ``kinds``, with its params parsed as ``document``."""
    successful_df = runs_df.filter(
        f"kind IN ({sql_literal_list(kinds)}) AND status = 'success'"
    )
    return with_document(
        first_per_key(successful_df, ["station_id"], "model_run_id DESC"), "params"
    )


def model_quality(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return the metrics of each station's latest successful evaluation, with the periods it used."""
    evaluations_df = latest_evaluations(runs_df).selectExpr(
        "station_id",
        "model_run_id",
        "finished_at AS evaluated_at",
        *(
            f"{iso_date(get_document_field(name, 'string'))} AS {name}"
            for name in ("validation_from", "test_from")
        ),
        "data_until",
    )
    return metrics_df.join(evaluations_df, "model_run_id").selectExpr(
        *tables.MODEL_QUALITY.columns
    )


def _resolve_params(settings: Settings) -> list[str]:
    """Return SQL expressions that read every known model's parameters from ``document``, falling back to defaults."""
    return [
        column
        for model in known_models(settings).values()
        for column in model.setting_columns(settings)
    ]


def default_params(stations_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the default model parameters, used for stations that have never been evaluated."""
    null_document_df = stations_df.selectExpr(
        "station_id", "CAST(NULL AS variant) AS document"
    )
    return null_document_df.selectExpr("station_id", *_resolve_params(settings))


def model_params(
    stations_df: DataFrame, runs_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return each station's active model parameters, taken from its latest evaluation or tuning run.

    ``model_run_id`` identifies the latest evaluation, which is stale if its periods or models differ from ``settings``.
    """
    period_conditions = (
        f"{get_document_field(name, 'string')} = {sql_literal(str(day))}"
        for name, day in _evaluation_periods(settings).items()
    )
    model_codes_expr = (
        f"sort_array(map_keys({get_document_field('models', 'map<string, variant>')}))"
    )
    is_current = " AND ".join(
        [
            *period_conditions,
            f"{model_codes_expr} = array({sql_literal_list(sorted(settings.models))})",
        ]
    )
    evaluations_df = latest_evaluations(runs_df).selectExpr(
        "station_id", "model_run_id", f"{is_current} AS is_current"
    )
    active_params_df = latest_evaluations(runs_df, ("evaluate", TUNING)).select(
        "station_id", "document"
    )
    return (
        stations_df.select("station_id")
        .join(evaluations_df, "station_id", "left")
        .join(active_params_df, "station_id", "left")
        .selectExpr(
            "station_id",
            "model_run_id",
            *_resolve_params(settings),
            "is_current IS NOT TRUE AS is_stale",
        )
    )


def importance_lists(top_features_df: DataFrame, model: str) -> DataFrame:
    """Collect each station's ranked features into ``<model>_importance`` for ``params_json``, rounded to 4 decimals."""
    ranked_expr = "sort_array(collect_list(struct(place, feature, round(importance, 4) AS importance)))"
    return summarise(
        top_features_df, ["station_id"], f"{ranked_expr} AS {model}_importance"
    )


def params_json(
    settings: Settings,
    models: Sequence[str],
    models_with_importance: Sequence[str] = (),
) -> str:
    """Return the SQL expression for a run's ``params`` JSON.

    It holds the evaluation periods, the parameters of ``models`` and the top features of ``models_with_importance``.
    """
    fields = [
        f"{sql_literal(str(day))} AS {name}"
        for name, day in _evaluation_periods(settings).items()
    ]
    model_entries = (
        f"'{code}', {known_models(settings)[code].stored_setting}" for code in models
    )
    fields.append(f"named_struct({', '.join(model_entries)}) AS models")
    if models_with_importance:
        fields.append(
            f"struct({', '.join(f'{model}_importance AS {model}' for model in models_with_importance)}) AS importance"
        )
    return f"to_json(struct({', '.join(fields)}))"
