"""DuckDB SQL reference implementations of the queries in ``drift``."""

from swipewatch.plans.common_sql import (
    ACCEPTED_REQUESTS,
    CLEAN_TRANSACTIONS,
    FEATURE_NAME_LIST,
    SUCCESSFUL_REQUESTS,
    period_start_sql,
)

MEAN_SHIFT_EXPR = "abs(current_mean - ref_mean) / greatest(ref_std, 1e-9) AS mean_shift"
DRIFT_FLAG_EXPR = "mean_shift >= 3 AS drift_flag"
MONITORED_VALUES = f"""(
    FROM (SELECT request_no, received_at, replica_name, unnest({FEATURE_NAME_LIST}) AS feature, unnest(x) AS number FROM {ACCEPTED_REQUESTS})
    JOIN drift_baseline USING (feature))"""


def _rolling_drift_sql(partition_by: str) -> str:
    return f"""(
        SELECT *, row_number() OVER latest AS observation_no, (count(*) OVER latest)::INT AS window_size,
               avg(number) OVER latest AS current_mean, {MEAN_SHIFT_EXPR}, {DRIFT_FLAG_EXPR}
        FROM {MONITORED_VALUES}
        WINDOW latest AS (PARTITION BY {partition_by} ORDER BY request_no ROWS BETWEEN 499 PRECEDING AND CURRENT ROW)
        QUALIFY observation_no % 100 = 0)"""


REPLICA_ROLLING_DRIFT = _rolling_drift_sql("replica_name, feature")
_LATEST_REPLICA_DRIFT = f"""(
    FROM {REPLICA_ROLLING_DRIFT} QUALIFY observation_no = max(observation_no) OVER (PARTITION BY replica_name))"""

BASELINE_STATISTICS = f"""
    SELECT feature, avg(number) AS ref_mean, stddev_samp(number) AS ref_std
    FROM (SELECT unnest({FEATURE_NAME_LIST}) AS feature, unnest(x) AS number FROM {CLEAN_TRANSACTIONS})
    WHERE feature IN ('Amount', 'Time', 'V1', 'V2', 'V3', 'V4') GROUP BY feature"""

MEAN_SHIFT = f"""
    SELECT feature, count(*) AS n_rows, avg(number) AS current_mean, ref_mean, {MEAN_SHIFT_EXPR}, {DRIFT_FLAG_EXPR}
    FROM {MONITORED_VALUES} GROUP BY feature, ref_mean, ref_std"""

ROLLING_DRIFT = f"""
    SELECT observation_no, feature, request_no, window_size, current_mean, ref_mean, mean_shift, drift_flag
    FROM {_rolling_drift_sql("feature")}"""

DRIFT_EPISODES = f"""
    WITH calculations AS MATERIALIZED ({ROLLING_DRIFT})
    SELECT feature, min(observation_no) AS first_observation_no, max(observation_no) AS last_observation_no,
           count(*) AS n_calculations, max(mean_shift) AS peak_shift,
           max(observation_no) = (SELECT max(observation_no) FROM calculations) AS still_open
    FROM (SELECT *, observation_no - 100 * row_number() OVER (PARTITION BY feature ORDER BY observation_no) AS episode
          FROM calculations WHERE drift_flag)
    GROUP BY feature, episode"""

DRIFT_GAUGES = f"""
    SELECT replica_name, feature, observation_no, mean_shift AS drift_score, drift_flag::INT AS drift_flag
    FROM {_LATEST_REPLICA_DRIFT}"""

DRIFT_SNAPSHOT = f"""
    WITH totals AS (
        SELECT replica_name, count(id) AS total_observations
        FROM api_requests LEFT JOIN (SELECT id FROM {ACCEPTED_REQUESTS}) ON id = request_no GROUP BY replica_name)
    SELECT replica_name, total_observations, 500 AS window_capacity, least(total_observations, 500)::INT AS window_size,
           make_timestamp(max(epoch_us(received_at))) AS last_calculated_at, max(mean_shift) AS max_shift,
           (count(*) FILTER (drift_flag))::INT AS n_flagged
    FROM totals LEFT JOIN {_LATEST_REPLICA_DRIFT} USING (replica_name) GROUP BY replica_name, total_observations"""

AMOUNT_DISTRIBUTION_SHIFT = f"""
    WITH live AS MATERIALIZED (SELECT {period_start_sql("received_at", 3600)} AS hour_start, x[30] AS amount FROM {ACCEPTED_REQUESTS}),
    pooled AS (
        SELECT hour_start, amount, 1 AS is_live FROM live
        UNION ALL
        SELECT hour_start, amount, 0 FROM {CLEAN_TRANSACTIONS}, (SELECT DISTINCT hour_start FROM live)),
    gaps AS (
        SELECT *, abs(sum(is_live) OVER up_to / sum(is_live) OVER whole
                      - sum(1 - is_live) OVER up_to / nullif(sum(1 - is_live) OVER whole, 0)) AS gap
        FROM pooled WINDOW whole AS (PARTITION BY hour_start), up_to AS (PARTITION BY hour_start ORDER BY amount))
    SELECT hour_start, sum(is_live)::BIGINT AS n_live, sum(1 - is_live)::BIGINT AS n_reference, max(gap) AS ks_distance
    FROM gaps GROUP BY hour_start"""

FRAUD_RATE_SHIFT = f"""
    SELECT {period_start_sql("logged_at", 3600)} AS hour_start, count(*) AS n_predictions,
           count(*) FILTER (predicted_class = 1) AS n_alerts, n_alerts / n_predictions AS alert_rate, reference_rate,
           alert_rate / nullif(reference_rate, 0) AS rate_ratio
    FROM {SUCCESSFUL_REQUESTS}, (SELECT avg(class_label) AS reference_rate FROM {CLEAN_TRANSACTIONS})
    WHERE predicted_class IN (0, 1) GROUP BY hour_start, reference_rate"""
