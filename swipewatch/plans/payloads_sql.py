"""DuckDB SQL reference implementations of the queries in ``payloads``."""

from swipewatch.plans.common_sql import (
    MESSAGES,
    REQUESTS,
    SCORABLE_MESSAGES,
    UNPACKED_FEATURES,
    linear_scores_sql,
    period_start_sql,
)

DECODED_MESSAGES = f"""
    SELECT message_id, make_timestamp(epoch_us(produced_at)) AS produced_at, {UNPACKED_FEATURES}
    FROM {MESSAGES} WHERE decodable"""

RECOVERED_DEAD_LETTERS = f"""
    SELECT message_id, coerced_features, x[30] AS amount, fraud_probability, predicted_class, model_version
    FROM {linear_scores_sql(f"(SELECT * FROM {MESSAGES} WHERE reason IS NULL AND NOT decodable)")}"""

ENRICHED_PREDICTIONS = f"""
    SELECT message_id, {UNPACKED_FEATURES}, fraud_probability, predicted_class, model_version,
           make_timestamp(epoch_us(produced_at)) AS processed_at
    FROM {linear_scores_sql(SCORABLE_MESSAGES)}"""

DISPLAYED_PREDICTIONS = f"""
    SELECT message_id, try_cast(trunc(x[1]) AS BIGINT) AS time_s, round(x[30], 2) AS amount,
           round(fraud_probability, 6) AS fraud_probability, predicted_class, model_version[:16] AS model_version,
           strftime({period_start_sql("produced_at", 1)}, '%Y-%m-%d %H:%M:%S') AS processed_at
    FROM {linear_scores_sql(SCORABLE_MESSAGES)}"""

VALIDATOR_DISAGREEMENT = f"""
    SELECT if(decodable, 'pass', 'dead_letter') AS stream_verdict,
           CASE WHEN absent IS NOT NULL THEN 'missing' WHEN fault LIKE '%finite.' THEN 'not_finite'
                WHEN fault IS NOT NULL THEN 'not_numeric' WHEN x[30] < 0 THEN 'negative_amount'
                ELSE 'accepted' END AS request_verdict,
           count(*) AS n_messages, min(message_id) AS first_message_id
    FROM {MESSAGES} GROUP BY ALL"""

VALIDATED_PAYLOADS = f"""
    SELECT request_no, reason IS NULL AS accepted, reason, {UNPACKED_FEATURES}
    FROM (SELECT * REPLACE (if(reason IS NULL, x, NULL) AS x) FROM {REQUESTS})"""
