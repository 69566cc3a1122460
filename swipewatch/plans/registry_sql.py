"""DuckDB reference SQL for the queries in ``registry``."""

from swipewatch.plans.common_sql import SELECTION_REASON

PROMOTION_GATES = """
    SELECT training_id, model_type, validation_recall >= 0.8::DOUBLE AS recall_ok,
           validation_precision >= 0.2::DOUBLE AS precision_ok, recall_ok AND precision_ok AS eligible
    FROM training_runs"""

_BEST_RUNS = f"""(
    SELECT *, count(*) OVER (PARTITION BY training_id) AS n_candidates
    FROM training_runs JOIN ({PROMOTION_GATES}) USING (training_id, model_type)
    QUALIFY row_number() OVER (PARTITION BY training_id ORDER BY
        eligible DESC, validation_pr_auc DESC, validation_f1 DESC, validation_recall DESC, model_type) = 1)"""

SELECTED_CANDIDATES = f"""
    SELECT training_id, n_candidates, model_type AS selected_model, validation_pr_auc, eligible, {SELECTION_REASON}
    FROM {_BEST_RUNS}"""

RUN_ENTRIES = """
    WITH tracked AS (FROM training_runs WHERE run_id IS NOT NULL)
    SELECT training_id, model_type, run_id, 'metric' AS kind, entry_name, metric_value, NULL::VARCHAR AS param_value
    FROM (UNPIVOT tracked ON COLUMNS('^(threshold|validation_.*|test_.*)$') INTO NAME entry_name VALUE metric_value)
    UNION ALL
    SELECT training_id, model_type, run_id, 'param', 'model_type', NULL, model_type FROM tracked
    UNION ALL
    SELECT training_id, model_type, run_id, 'param', 'model_' || param_name, NULL, coalesce(param_value, 'None')
    FROM (SELECT *, unnest(params, recursive := true) FROM tracked)
    WHERE param_name != 'type' AND length(coalesce(param_value, 'None')) < 250"""

MODEL_VERSIONS = f"""
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY trained_at, training_id) AS model_version,
           model_type, run_id, make_timestamp(epoch_us(trained_at)) AS trained_at, validation_pr_auc
    FROM {_BEST_RUNS} WHERE run_id IS NOT NULL"""

CHAMPION_HISTORY = f"""
    WITH versions AS (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY trained_at, training_id) AS model_version
        FROM {_BEST_RUNS} WHERE run_id IS NOT NULL),
    assessed AS (
        SELECT *, coalesce(max(validation_pr_auc) FILTER (eligible) OVER (PARTITION BY model_name ORDER BY model_version
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS score_to_beat,
               eligible AND validation_pr_auc >= score_to_beat AS promoted
        FROM versions)
    SELECT model_name, model_version, training_id, validation_pr_auc, eligible, score_to_beat, promoted,
           max(model_version) FILTER (promoted) OVER (PARTITION BY model_name ORDER BY model_version)
               AS champion_version,
           if(promoted, 'Promoted ' || model_type || ' as champion version ' || model_version || '.',
              'Registered ' || model_type || ' without champion promotion.') AS message
    FROM assessed"""

MODEL_STANDINGS = f"""
    SELECT model_name, max(model_version) AS latest_version, count(*) FILTER (promoted) AS promotions,
           max(model_version) FILTER (promoted) AS champion_version,
           arg_max(run_id, model_version) FILTER (promoted) AS champion_run_id,
           arg_max(validation_pr_auc, model_version) FILTER (promoted) AS champion_pr_auc
    FROM ({CHAMPION_HISTORY}) JOIN (SELECT training_id, run_id FROM {_BEST_RUNS}) USING (training_id)
    GROUP BY model_name"""
