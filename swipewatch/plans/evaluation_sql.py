"""DuckDB SQL reference implementations of the queries in ``evaluation``."""

from swipewatch.plans.common_sql import (
    ELIGIBLE,
    THRESHOLD_GRID,
    RATES,
    SELECTION_REASON,
    confusion_counts_sql,
)

# isfinite() is needed because DuckDB optimizes away range predicates implied by file statistics, which exclude NaN.
_VALID_SCORES = "(SELECT * FROM candidate_scores WHERE class_label IN (0, 1) AND score BETWEEN 0 AND 1 AND isfinite(score))"
_SPLIT_KEYS = "trial_id, model_type, split_name"
_THRESHOLD_SORT_ORDER = 'f1 DESC, recall DESC, "precision" DESC, threshold'

CONFUSION_MATRIX = f"SELECT {_SPLIT_KEYS}, {confusion_counts_sql('score >= 0.5')}, {RATES} FROM {_VALID_SCORES} GROUP BY {_SPLIT_KEYS}"

THRESHOLD_SWEEP = f"""
    SELECT trial_id, model_type, grid_index, threshold, {confusion_counts_sql("score >= threshold")}, {RATES}, {ELIGIBLE}
    FROM {_VALID_SCORES}, {THRESHOLD_GRID} WHERE split_name = 'validation' GROUP BY trial_id, model_type, grid_index, threshold"""

CHOSEN_THRESHOLDS = f"""
    SELECT * EXCLUDE (tn, fp, fn, tp),
           first_value(threshold) OVER (PARTITION BY trial_id, model_type ORDER BY {_THRESHOLD_SORT_ORDER}) AS ungated_threshold
    FROM ({THRESHOLD_SWEEP})
    QUALIFY row_number() OVER (PARTITION BY trial_id, model_type ORDER BY eligible DESC, {_THRESHOLD_SORT_ORDER}) = 1"""

ROC_AUC = f"""
    WITH pairs AS (
        SELECT {_SPLIT_KEYS}, avg((sign(fraud.score - legit.score) + 1) / 2) AS roc_auc
        FROM {_VALID_SCORES} AS fraud JOIN {_VALID_SCORES} AS legit USING ({_SPLIT_KEYS})
        WHERE fraud.class_label = 1 AND legit.class_label = 0 GROUP BY ALL)
    SELECT {_SPLIT_KEYS}, count(*) FILTER (class_label = 1) AS n_fraud, count(*) FILTER (class_label = 0) AS n_legit, roc_auc
    FROM {_VALID_SCORES} LEFT JOIN pairs USING ({_SPLIT_KEYS}) GROUP BY ALL"""

AVERAGE_PRECISION = f"""
    SELECT {_SPLIT_KEYS}, count(*) AS n_rows, count(*) FILTER (class_label = 1) AS n_fraud,
           avg(share) FILTER (class_label = 1) AS pr_auc
    FROM (SELECT *, avg(class_label) OVER (PARTITION BY {_SPLIT_KEYS} ORDER BY score DESC) AS share FROM {_VALID_SCORES})
    GROUP BY ALL"""

CANDIDATE_EVALUATION = f"""
    SELECT counts.*, roc_auc, pr_auc
    FROM (SELECT {_SPLIT_KEYS}, threshold, {confusion_counts_sql("score >= threshold")}, {RATES}
          FROM {_VALID_SCORES} JOIN (SELECT trial_id, model_type, threshold FROM ({CHOSEN_THRESHOLDS}))
          USING (trial_id, model_type) GROUP BY {_SPLIT_KEYS}, threshold) AS counts
    JOIN ({ROC_AUC}) USING ({_SPLIT_KEYS}) JOIN ({AVERAGE_PRECISION}) USING ({_SPLIT_KEYS})"""

TRIAL_WINNERS = f"""
    WITH results AS MATERIALIZED ({CANDIDATE_EVALUATION}),
    validated AS (
        SELECT *, coalesce(pr_auc, 0) AS area, {ELIGIBLE} FROM results WHERE split_name = 'validation'),
    winners AS (
        FROM (SELECT *, max(area) OVER (PARTITION BY trial_id, eligible) - area <= 1e-12 AS leads FROM validated)
        QUALIFY row_number() OVER (
            PARTITION BY trial_id ORDER BY eligible DESC, leads DESC, f1 DESC, recall DESC, model_type) = 1)
    SELECT trial_id, model_type AS selected_model, {SELECTION_REASON}, eligible, winners.threshold,
           area AS validation_pr_auc, coalesce(tested.precision, 0) AS test_precision,
           coalesce(tested.recall, 0) AS test_recall, coalesce(tested.f1, 0) AS test_f1
    FROM winners LEFT JOIN (FROM results WHERE split_name = 'test') AS tested USING (trial_id, model_type)"""
