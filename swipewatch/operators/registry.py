"""Model registry operations: run tracking, version assignment and champion promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swipewatch.functions.sql import array
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.ordered import (
    BLOCK_COLUMN,
    assign_blocks_by_range,
    with_preceding_aggregates,
)
from swipewatch.operators.selection import select_best_candidates
from swipewatch.settings import PromotionGates
from swipewatch.sources.tables import RUN_METRICS

_MODEL = ["model_name"]
_ORDER = ["trained_at", "training_id"]
_REGISTRATION_COLUMNS = (*_MODEL, *_ORDER, "model_type", "run_id", "validation_pr_auc")
_COMPARISON_METRICS = ("validation_precision", "validation_recall", "validation_f1")

# Parameter values of this many characters or more are not tracked.
_PARAMETER_LENGTH_LIMIT = 250

PROMOTION_MESSAGE = """if(promoted,
    format_string('Promoted %s as champion version %d.', model_type, model_version),
    format_string('Registered %s without champion promotion.', model_type))"""


def unpivot_runs(runs: DataFrame) -> DataFrame:
    """Unpivot runs into one row per metric or parameter. Untracked runs (null ``run_id``) are excluded."""
    metrics_sql = array(
        f"struct('metric' AS kind, '{name}' AS entry_name, {name} AS metric_value, string(NULL) AS param_value)"
        for name in ("threshold", *RUN_METRICS)
    )
    # Exclude any parameter named "type", which would collide with the model_type entry.
    params_sql = f"""transform(
        array_prepend(
            filter(coalesce(params, array()), param -> param.param_name != 'type'
                   AND coalesce(length(param.param_value), 0) < {_PARAMETER_LENGTH_LIMIT}),
            struct('type' AS param_name, model_type AS param_value)),
        param -> struct('param' AS kind, concat('model_', param.param_name) AS entry_name,
                        double(NULL) AS metric_value, coalesce(param.param_value, 'None') AS param_value))"""
    entries_sql = f"inline(concat(filter({metrics_sql}, entry -> entry.metric_value IS NOT NULL), {params_sql}))"
    return runs.filter("run_id IS NOT NULL").selectExpr(
        "training_id", "model_type", "run_id", entries_sql
    )


def select_best_runs(
    runs: DataFrame, gates: PromotionGates = PromotionGates()
) -> DataFrame:
    """Return the best run per ``training_id``, with only the columns needed for selection and registration."""
    return select_best_candidates(
        runs.select(*_REGISTRATION_COLUMNS, *_COMPARISON_METRICS),
        ["training_id"],
        gates,
    )


def _assign_versions_in_blocks(
    best_runs: DataFrame, registry_state: DataFrame | None
) -> DataFrame:
    tracked_runs = best_runs.filter("run_id IS NOT NULL").select(
        *_REGISTRATION_COLUMNS, "eligible"
    )
    initial_values = None
    if registry_state is not None:
        initial_values = registry_state.selectExpr(
            *_MODEL,
            "latest_version AS model_version",
            "champion_pr_auc AS score_to_beat",
        )
    # Promotion never lowers the champion's score, so that score is the running maximum over eligible runs.
    cumulative = with_preceding_aggregates(
        assign_blocks_by_range(tracked_runs, _MODEL, _ORDER),
        _MODEL,
        _ORDER,
        sums={"model_version": "1L"},
        maxima={"score_to_beat": "if(eligible, validation_pr_auc, NULL)"},
        start=initial_values,
    )
    versions = with_sql_columns(
        cumulative,
        model_version="model_version + 1",
        score_to_beat="coalesce(score_to_beat, -1D)",
    )
    return with_sql_columns(
        versions, promoted="eligible AND validation_pr_auc >= score_to_beat"
    )


def assign_versions(
    best_runs: DataFrame, registry_state: DataFrame | None = None
) -> DataFrame:
    """Assign each tracked run its model's next ``model_version`` and flag whether it is ``promoted`` to champion.

    A run is promoted if it passes the gates and its validation PR-AUC is at least ``score_to_beat``: the champion's
    PR-AUC, or -1 if there is no champion. Version numbers and champion scores resume from ``registry_state``, if given.
    """
    return _assign_versions_in_blocks(best_runs, registry_state).drop(BLOCK_COLUMN)


def build_champion_history(best_runs: DataFrame) -> DataFrame:
    """Extend ``assign_versions`` with the ``champion_version`` after each registration and a status ``message``."""
    versions = _assign_versions_in_blocks(best_runs, None)
    history = with_preceding_aggregates(
        versions,
        _MODEL,
        _ORDER,
        maxima={"champion_version": "if(promoted, model_version, NULL)"},
    )
    champion_sql = "if(promoted, model_version, champion_version)"
    return with_sql_columns(
        history, champion_version=champion_sql, message=PROMOTION_MESSAGE
    ).drop(BLOCK_COLUMN)


def summarize_models(versions: DataFrame) -> DataFrame:
    """Return each model's latest version, promotion count and current champion, if any."""
    champion_sql = "max(if(promoted, struct(model_version, run_id, validation_pr_auc), NULL)) AS champion"
    return aggregate(
        versions,
        _MODEL,
        "max(model_version) AS latest_version",
        "count_if(promoted) AS promotions",
        champion_sql,
    ).selectExpr(
        *_MODEL,
        "latest_version",
        "promotions",
        "champion.model_version AS champion_version",
        "champion.run_id AS champion_run_id",
        "champion.validation_pr_auc AS champion_pr_auc",
    )
