"""DuckDB reference SQL for the queries in ``streams``."""

from swipewatch.plans.common_sql import (
    ACCEPTED_REQUESTS,
    ALL_FINITE,
    FEATURE_COLUMNS,
    MESSAGES,
    SCORABLE_MESSAGES,
    SUCCESSFUL_REQUESTS,
    forest_scores_sql,
    linear_scores_sql,
    period_start_sql,
)
from swipewatch.plans.drift_sql import (
    DRIFT_FLAG_EXPR,
    MONITORED_VALUES,
    REPLICA_ROLLING_DRIFT,
    ROLLING_DRIFT,
    MEAN_SHIFT_EXPR,
)
from swipewatch.plans.monitoring_sql import PROBABILITY_BUCKETS

_OUTCOME = (
    "if(predicted_class = class_label, 't', 'f') || if(predicted_class = 1, 'p', 'n')"
)

ROUTED_MESSAGES = f"""
    SELECT message_id, 'prediction' AS route, x[1] AS time_s, x[30] AS amount, fraud_probability, predicted_class,
           model_version
    FROM {linear_scores_sql(SCORABLE_MESSAGES)}
    UNION ALL BY NAME
    SELECT message_id, 'dead_letter' AS route, if(decodable, 'non_finite_value', 'schema_validation_failed') AS reason,
           payload AS source_payload
    FROM {MESSAGES} WHERE NOT scorable"""

STRICTLY_ROUTED_MESSAGES = f"""
    SELECT message_id, if(reason IS NULL, 'prediction', 'dead_letter') AS route, reason, fraud_probability,
           predicted_class
    FROM {linear_scores_sql(f"(SELECT * REPLACE (if(reason IS NULL, x, NULL) AS x) FROM {MESSAGES})")}"""

FOREST_MESSAGE_PREDICTIONS = f"""
    SELECT id AS message_id, fraud_probability, predicted_class, model_version
    FROM {forest_scores_sql(SCORABLE_MESSAGES)}"""

REPLAY_OUTCOMES = f"""
    SELECT CASE WHEN x IS NULL THEN 'dead_letter' WHEN class_label IN (0, 1) THEN {_OUTCOME} ELSE 'unlabelled' END
               AS outcome,
           count(*) AS n_messages, avg(fraud_probability) AS mean_probability
    FROM {linear_scores_sql(f"(SELECT class_label, if({ALL_FINITE}, [{FEATURE_COLUMNS}], NULL) AS x FROM transactions)")}
    GROUP BY outcome"""

HOURLY_RECONCILIATION = f"""
    SELECT {period_start_sql("produced_at", 3600)} AS hour_start, count(*) AS n_predictions,
           count(*) FILTER (predicted_class = 1) AS n_alerts, avg(fraud_probability) AS mean_probability,
           sum(predicted_class * x[30]) AS alert_amount
    FROM {linear_scores_sql(SCORABLE_MESSAGES)} GROUP BY hour_start"""

SERVICE_METRICS = f"""
    WITH scored AS MATERIALIZED {linear_scores_sql(ACCEPTED_REQUESTS)},
    gauges AS MATERIALIZED (FROM ({ROLLING_DRIFT}) QUALIFY observation_no = max(observation_no) OVER ())
    SELECT 'requests_total' AS metric, 'success' AS metric_label, count(*)::DOUBLE AS metric_value FROM scored
    UNION ALL
    SELECT 'requests_total', 'validation_error', count(*) FROM api_requests ANTI JOIN scored USING (request_no)
    UNION ALL
    SELECT 'predictions_total', class::VARCHAR, (SELECT count(*) FROM scored WHERE predicted_class = class)
    FROM range(2) AS classes(class)
    UNION ALL
    SELECT 'probability_bucket', upper_bound,
           (SELECT count(*) FROM scored WHERE fraud_probability <= upper_bound::DOUBLE)
    FROM {PROBABILITY_BUCKETS}
    UNION ALL
    SELECT 'drift_score', feature, mean_shift FROM gauges
    UNION ALL
    SELECT 'drift_flag', feature, drift_flag::INT FROM gauges"""

REPLICA_DRIFT = f"""
    SELECT replica_name, observation_no, feature, window_size, current_mean, ref_mean, mean_shift, drift_flag
    FROM {REPLICA_ROLLING_DRIFT}"""

HOURLY_DRIFT = f"""
    SELECT {period_start_sql("received_at", 3600)} AS hour_start, feature, count(*) AS n_rows, avg(number) AS current_mean,
           stddev_samp(number) AS current_std, {MEAN_SHIFT_EXPR}, current_std / greatest(ref_std, 1e-9) AS std_ratio, {DRIFT_FLAG_EXPR}
    FROM {MONITORED_VALUES} GROUP BY hour_start, feature, ref_mean, ref_std"""

LABEL_MATCHES = f"""
    SELECT DISTINCT label_id, request_id, model_version, {_OUTCOME} AS outcome,
           (epoch_us(labelled_at) - epoch_us(logged_at)) / 1e6 AS delay_seconds
    FROM fraud_labels JOIN {SUCCESSFUL_REQUESTS} USING (request_id)
    WHERE class_label IN (0, 1) AND predicted_class IN (0, 1) AND delay_seconds BETWEEN 0 AND 72 * 3600"""
