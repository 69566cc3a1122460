"""DuckDB reference SQL for the queries in ``scoring``."""

from swipewatch.plans.common_sql import (
    ACCEPTED_REQUESTS,
    CLEAN_TRANSACTIONS,
    ELIGIBLE,
    FOREST_BUNDLES,
    THRESHOLD_GRID,
    LINEAR_BUNDLES,
    FEATURE_NAME_LIST,
    LATEST_LINEAR_BUNDLE,
    RATES,
    SCORABLE_TRANSACTIONS,
    confusion_counts_sql,
    forest_scores_sql,
    linear_scores_sql,
)

LINEAR_PREDICTIONS = f"SELECT txn_id, fraud_probability, predicted_class, model_version FROM {linear_scores_sql(SCORABLE_TRANSACTIONS)}"

FOREST_PREDICTIONS = f"""
    SELECT id AS txn_id, fraud_probability, predicted_class, model_version FROM {forest_scores_sql(SCORABLE_TRANSACTIONS)}"""

SHADOW_COMPARISON = f"""
    WITH accepted AS MATERIALIZED {ACCEPTED_REQUESTS},
    decisions AS (
        SELECT forest.predicted_class AS forest_class, linear.predicted_class AS linear_class, x[30] AS amount,
               abs(forest.fraud_probability - linear.fraud_probability) AS gap
        FROM {forest_scores_sql("accepted")} AS forest JOIN {linear_scores_sql("accepted")} AS linear USING (id))
    SELECT forest_class, linear_class, count(gap) AS n_requests, coalesce(sum(amount), 0) AS total_amount,
           avg(gap) AS mean_gap
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS pairs(forest_class, linear_class)
    LEFT JOIN decisions USING (forest_class, linear_class) GROUP BY ALL"""

BACKTEST = f"""
    WITH predictions AS (
        SELECT id, model_version, fraud_probability, predicted_class FROM {linear_scores_sql(CLEAN_TRANSACTIONS, LINEAR_BUNDLES)}
        UNION ALL
        FROM {forest_scores_sql(CLEAN_TRANSACTIONS, f"(FROM {FOREST_BUNDLES} ANTI JOIN {LINEAR_BUNDLES} USING (model_version))")}),
    ranked AS (
        SELECT *, avg(class_label) OVER (PARTITION BY model_version ORDER BY fraud_probability DESC) AS share
        FROM predictions JOIN {CLEAN_TRANSACTIONS} USING (id))
    SELECT model_version, {confusion_counts_sql("predicted_class = 1")}, {RATES}, avg(share) FILTER (class_label = 1) AS pr_auc,
           {ELIGIBLE}
    FROM ranked GROUP BY model_version"""

RETUNED_THRESHOLD = f"""
    SELECT * FROM (
        SELECT choice, threshold, {confusion_counts_sql("fraud_probability >= threshold")}, {RATES}, {ELIGIBLE}
        FROM (SELECT class_label, fraud_probability FROM {linear_scores_sql(CLEAN_TRANSACTIONS)}),
             (SELECT 'current' AS choice, threshold FROM {LATEST_LINEAR_BUNDLE}
              UNION ALL SELECT 'tuned', threshold FROM {THRESHOLD_GRID})
        GROUP BY choice, threshold)
    QUALIFY row_number() OVER (
        PARTITION BY choice ORDER BY eligible DESC, f1 DESC, recall DESC, "precision" DESC, threshold) = 1"""

ALERT_EXPLANATIONS = f"""
    WITH parts AS (
        SELECT txn_id, predicted_class, i,
               weights[i] * (x[i] - avg(x[i]) OVER (PARTITION BY i)) / scales[i] AS contribution
        FROM {linear_scores_sql(SCORABLE_TRANSACTIONS)}, range(1, 31) AS features(i))
    SELECT txn_id, (row_number() OVER (PARTITION BY txn_id ORDER BY contribution DESC, i))::INT AS rank_no,
           {FEATURE_NAME_LIST}[i] AS feature, contribution
    FROM parts WHERE predicted_class = 1 QUALIFY rank_no <= 3"""
