"""DuckDB SQL reference implementations of the queries in ``monitoring``."""

from swipewatch.plans.common_sql import (
    ELIGIBLE,
    DEDUPLICATED_LOG,
    RATES,
    SUCCESSFUL_REQUESTS,
    confusion_counts_sql,
    period_start_sql,
)

PROBABILITY_BUCKETS = """(
    SELECT unnest(['0.01', '0.05', '0.1', '0.25', '0.5', '0.75', '0.9', '0.99', '+Inf']) AS upper_bound)"""
_LATENCY_BUCKETS = """(SELECT unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0',
    '2.5', '5.0', '7.5', '10.0', '+Inf']) AS upper_bound)"""
_ERRORS = f"""(
    SELECT *, if(status = 'error', 'internal_error', status) AS error_kind FROM {DEDUPLICATED_LOG}
    WHERE status IN ('validation_error', 'model_missing', 'error'))"""

CURRENT_LABELS = """
    SELECT request_id, label_id, make_timestamp(epoch_us(labelled_at)) AS labelled_at, class_label,
           count(*) OVER (PARTITION BY request_id) AS n_verdicts
    FROM (SELECT DISTINCT * FROM fraud_labels WHERE class_label IN (0, 1))
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labelled_at DESC, label_id DESC) = 1"""


def _bucket_p95_sql(source_sql: str) -> str:
    """Build SQL for the bucket-interpolated p95 of finite ``latency_seconds`` values per ``moment``."""
    return f"""(
        WITH buckets AS (
            SELECT moment, high, count(*) AS n, count(*) FILTER (latency_seconds <= high) AS reached
            FROM {source_sql}, (SELECT *, upper_bound::DOUBLE AS high FROM {_LATENCY_BUCKETS})
            WHERE isfinite(latency_seconds) GROUP BY ALL),
        spans AS (
            SELECT *, lag(high, 1, 0) OVER rising AS low, lag(reached, 1, 0) OVER rising AS below
            FROM buckets WINDOW rising AS (PARTITION BY moment ORDER BY high))
        SELECT moment, n, if(isinf(high), 10, low + (high - low) * (0.95 * n - below) / (reached - below)) AS p95
        FROM spans WHERE below < 0.95 * n AND reached >= 0.95 * n)"""


DASHBOARD = f"""
    WITH requests AS (SELECT *, {period_start_sql("logged_at", 300)} AS moment FROM {DEDUPLICATED_LOG})
    SELECT moment AS interval_start, count(*) / 300 AS request_rate,
           count(*) FILTER (status IN ('validation_error', 'model_missing', 'error')) / 300 AS error_rate,
           (sum(count(*) FILTER (status = 'success' AND predicted_class = 0)) OVER so_far)::BIGINT AS legit_total,
           (sum(count(*) FILTER (status = 'success' AND predicted_class = 1)) OVER so_far)::BIGINT AS fraud_total,
           avg(fraud_probability) FILTER (status = 'success' AND isfinite(fraud_probability)) AS mean_probability,
           max(p95) AS latency_p95
    FROM requests LEFT JOIN {_bucket_p95_sql("(FROM requests WHERE status = 'success')")} USING (moment)
    GROUP BY moment WINDOW so_far AS (ORDER BY moment)"""

REQUEST_COUNTS = "SELECT endpoint, status, count(DISTINCT request_id) AS n_requests FROM api_log GROUP BY ALL"

ERROR_COUNTS = f"SELECT error_kind, count(*) AS n_errors FROM {_ERRORS} GROUP BY ALL"

CLASS_COUNTS = f"""
    SELECT predicted_class, {period_start_sql("logged_at", 15, "1")} AS scrape_at, count(*) AS n_new,
           (sum(count(*)) OVER (PARTITION BY predicted_class ORDER BY scrape_at))::BIGINT AS n_total
    FROM {SUCCESSFUL_REQUESTS} WHERE predicted_class IS NOT NULL GROUP BY predicted_class, scrape_at"""

PROBABILITY_HISTOGRAM = f"""
    SELECT upper_bound, count(*) FILTER (fraud_probability <= upper_bound::DOUBLE) AS cumulative_count,
           count(fraud_probability) AS total_count, coalesce(sum(fraud_probability), 0) AS total_sum
    FROM {PROBABILITY_BUCKETS} LEFT JOIN {SUCCESSFUL_REQUESTS} ON isfinite(fraud_probability) GROUP BY upper_bound"""

LATENCY_HISTOGRAM = f"""
    SELECT replica_name, upper_bound, count(*) FILTER (latency_seconds <= upper_bound::DOUBLE) AS cumulative_count,
           count(*) AS total_count, sum(latency_seconds) AS total_sum
    FROM {SUCCESSFUL_REQUESTS}, {_LATENCY_BUCKETS} WHERE isfinite(latency_seconds) GROUP BY replica_name, upper_bound"""

REQUEST_RATE = f"""
    SELECT {period_start_sql("logged_at", 15, "step")} AS window_end, endpoint, status, count(*) AS n_requests,
           count(*) / 60 AS requests_per_second
    FROM {DEDUPLICATED_LOG}, range(1, 5) AS steps(step) GROUP BY ALL"""

ERROR_RATE = f"""
    SELECT {period_start_sql("logged_at", 15, "step")} AS window_end, error_kind, count(*) AS n_errors,
           count(*) / 300 AS errors_per_second
    FROM {_ERRORS}, range(1, 21) AS steps(step) GROUP BY ALL"""

_WINDOWED_LATENCIES = f"""(
    SELECT {period_start_sql("logged_at", 15, "step")} AS moment, latency_seconds
    FROM {SUCCESSFUL_REQUESTS}, range(1, 21) AS steps(step))"""

LATENCY_P95 = f"""
    SELECT moment AS window_end, n AS n_requests, p95 AS p95_seconds FROM {_bucket_p95_sql(_WINDOWED_LATENCIES)}"""

REJECTION_REASONS = f"""
    SELECT log_date, reason, count(*) AS n_rejected,
           count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share_of_day,
           count(DISTINCT replica_name) AS n_replicas, min(moment) AS first_at, max(moment) AS last_at
    FROM (SELECT make_timestamp(epoch_us(logged_at)) AS moment, moment::DATE AS log_date, replica_name,
                 coalesce(reason, 'unknown') AS reason
          FROM {DEDUPLICATED_LOG} WHERE status = 'validation_error')
    GROUP BY log_date, reason"""

PREDICTION_LINEAGE = f"""
    SELECT request_id, model_version, trained_at IS NOT NULL AS is_known, model_name,
           if(is_known, coalesce(model_type, 'logistic_regression'), NULL) AS model_type, threshold,
           len(feature_columns)::INT AS feature_count, run_id, dataset_fingerprint,
           make_timestamp(epoch_us(trained_at)) AS trained_at
    FROM {SUCCESSFUL_REQUESTS} LEFT JOIN model_bundles USING (model_version)"""

ROLLOUT = f"""
    WITH changes AS (
        SELECT *, model_version IS DISTINCT FROM lag(model_version) OVER served AS changed
        FROM {SUCCESSFUL_REQUESTS} WHERE model_version IS NOT NULL
        WINDOW served AS (PARTITION BY replica_name ORDER BY logged_at, request_id)),
    stints AS (
        SELECT *, (sum(changed::INT) OVER served)::BIGINT AS stint_no FROM changes
        WINDOW served AS (PARTITION BY replica_name ORDER BY logged_at, request_id))
    SELECT replica_name, stint_no, model_version, make_timestamp(min(epoch_us(logged_at))) AS first_at,
           make_timestamp(max(epoch_us(logged_at))) AS last_at, count(*) AS n_requests
    FROM stints GROUP BY ALL"""

MODEL_OUTAGES = f"""
    WITH placed AS (
        SELECT *, count(*) FILTER (status != 'model_missing') OVER served AS answered_before,
               min(epoch_us(logged_at)) FILTER (status != 'model_missing')
                   OVER (served ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery
        FROM {DEDUPLICATED_LOG} WINDOW served AS (PARTITION BY replica_name ORDER BY logged_at, request_id))
    SELECT replica_name, make_timestamp(min(epoch_us(logged_at))) AS first_at,
           make_timestamp(max(epoch_us(logged_at))) AS last_at, make_timestamp(max(recovery)) AS recovered_at,
           count(*) AS n_refused
    FROM placed WHERE status = 'model_missing' GROUP BY replica_name, answered_before"""

STALE_TRAFFIC = f"""
    WITH lags AS (
        SELECT replica_name, own.trained_at IS NOT NULL AS known,
               (SELECT (epoch_us(logged_at) - min(epoch_us(newer.trained_at))) / 1e6 FROM model_bundles AS newer
                WHERE newer.trained_at > own.trained_at AND newer.trained_at <= logged_at) AS seconds
        FROM {SUCCESSFUL_REQUESTS} LEFT JOIN model_bundles AS own USING (model_version))
    SELECT replica_name, count(*) FILTER (known AND seconds IS NULL) AS n_current, count(seconds) AS n_stale,
           count(*) FILTER (NOT known) AS n_unknown, max(seconds) AS max_lag_seconds
    FROM lags GROUP BY replica_name"""

LIVE_PERFORMANCE = f"""
    SELECT model_version, {period_start_sql("logged_at", 86400)}::DATE AS log_date, count(*) AS n_predictions,
           {confusion_counts_sql("predicted_class = 1")}, {RATES}, {ELIGIBLE}
    FROM {SUCCESSFUL_REQUESTS} LEFT JOIN ({CURRENT_LABELS}) USING (request_id)
    WHERE predicted_class IN (0, 1) AND model_version IS NOT NULL GROUP BY model_version, log_date"""

VERSION_COMPARISON = f"""
    WITH decided AS (
        SELECT model_version, {period_start_sql("logged_at", 3600)} AS moment, predicted_class AS alert, class_label
        FROM {SUCCESSFUL_REQUESTS} LEFT JOIN ({CURRENT_LABELS}) USING (request_id)
        WHERE predicted_class IN (0, 1) AND model_version IS NOT NULL),
    trials AS (
        SELECT model_version, moment, 'alert_rate' AS metric, alert AS hit FROM decided
        UNION ALL
        SELECT model_version, moment, 'precision', class_label FROM decided WHERE alert = 1 AND class_label >= 0
        UNION ALL SELECT model_version, moment, 'recall', alert FROM decided WHERE class_label = 1),
    hours AS (
        SELECT model_version, moment, metric, count(*)::DOUBLE AS n, sum(hit)::DOUBLE AS h FROM trials GROUP BY ALL),
    tests AS (
        SELECT a.model_version AS version_a, b.model_version AS version_b, metric, count(*) AS n_hours,
               sum(a.n)::BIGINT AS n_a, sum(b.n)::BIGINT AS n_b,
               sum(a.h) / sum(a.n) AS rate_a, sum(b.h) / sum(b.n) AS rate_b,
               sum((a.h * b.n - b.h * a.n) / (a.n + b.n)) / nullif(sqrt(sum(
                   a.n * b.n * (a.h + b.h) * (a.n + b.n - a.h - b.h) / (a.n + b.n) ^ 2 / (a.n + b.n - 1))), 0)
                   AS z_score
        FROM hours a JOIN hours b USING (moment, metric) WHERE a.model_version < b.model_version GROUP BY ALL)
    SELECT *, coalesce(abs(z_score) >= 1.96, false) AS significant FROM tests"""
