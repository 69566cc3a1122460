"""DuckDB SQL reference implementations of the queries in ``datasets``."""

from swipewatch.plans.common_sql import (
    CLEAN_TRANSACTIONS,
    FEATURE_COLUMNS,
    FEATURE_NAME_LIST,
    LATEST_LINEAR_BUNDLE,
    SCORABLE_TRANSACTIONS,
)

_CELLS = f"""(
    SELECT txn_id, unnest({FEATURE_NAME_LIST} || ['Class']) AS name, unnest(range(31)) AS place,
           unnest([{FEATURE_COLUMNS}, class_label::DOUBLE]) AS number
    FROM transactions)"""

_CHECKS = f"""(
    SELECT *, CASE step_no
        WHEN 1 THEN number IS NULL OR isnan(number)
        WHEN 2 THEN isinf(number)
        WHEN 3 THEN name = 'Amount' AND number < 0
        WHEN 4 THEN name = 'Class' AND number NOT IN (0, 1) END AS broken
    FROM {_CELLS}, (VALUES
        (1, 'Dataset contains missing values.'), (2, 'Dataset contains non-finite values.'),
        (3, 'Amount must be non-negative.'), (4, 'Class must contain only 0 and 1.')) AS rules(step_no, message))"""

FILE_FINGERPRINTS = """
    SELECT file_id, file_path, strlen(coalesce(csv_text, '')) AS n_bytes, sha256(coalesce(csv_text, '')) AS fingerprint,
           fingerprint IS DISTINCT FROM lag(fingerprint) OVER (PARTITION BY file_path ORDER BY delivered_at, file_id)
               AS changed
    FROM dataset_files"""

RULE_REPORT = f"""
    SELECT *, coalesce(step_no = min(step_no) FILTER (failing_rows > 0) OVER (), false) AS is_verdict
    FROM (SELECT step_no, message, count(DISTINCT txn_id) FILTER (broken) AS failing_rows,
                 count(*) FILTER (broken) AS failing_cells, min(txn_id) FILTER (broken) AS first_txn_id
          FROM {_CHECKS} GROUP BY ALL)"""

QUARANTINED_TRANSACTIONS = f"""
    SELECT txn_id, message AS reason, name AS bad_column FROM {_CHECKS} WHERE broken
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY step_no, place) = 1"""

DATASET_PROFILE = f"""
    SELECT count(*) AS n_rows, count(*) FILTER (class_label = 1) AS fraud_rows,
           count(*) FILTER (class_label = 0) AS legit_rows, n_rows - fraud_rows - legit_rows AS unlabelled_rows,
           (SELECT count(*) FROM {CLEAN_TRANSACTIONS}) AS clean_rows, fraud_rows / nullif(fraud_rows + legit_rows, 0) AS fraud_rate
    FROM transactions"""

FEATURE_PROFILE = f"""
    SELECT name AS feature, count(*) FILTER (number IS NULL OR isnan(number)) AS n_missing,
           count(*) FILTER (isinf(number)) AS n_infinite, count(finite) AS n_finite, min(finite) AS min_value,
           max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_value
    FROM (SELECT *, if(isfinite(number), number, NULL) AS finite FROM {_CELLS} WHERE name != 'Class')
    GROUP BY name"""

FIRST_ROWS = f"""
    SELECT txn_id, row_number() OVER (ORDER BY txn_id) AS row_no, {FEATURE_COLUMNS}, class_label
    FROM transactions ORDER BY txn_id LIMIT 100"""

# With two classes, the largest remainder method rounds class 0's quota of the retained rows half up.
SPLIT_SIZES = f"""
    WITH sizes AS (SELECT count(*) AS n, count(*) FILTER (class_label = 0) AS legit FROM {CLEAN_TRANSACTIONS}),
    quotas AS (
        SELECT *, n - (n + 4) // 5 AS rest, (2 * legit * rest + n) // (2 * n) AS legit_rest,
               rest - (rest + 4) // 5 AS train, (2 * legit_rest * train + rest) // (2 * rest) AS legit_train
        FROM sizes),
    splits AS (
        SELECT unnest(['train', 'validation', 'test']) AS split_name, unnest([train, rest - train, n - rest]) AS total,
               unnest([legit_train, legit_rest - legit_train, legit - legit_rest]) AS legits
        FROM quotas)
    SELECT split_name, class_label, if(class_label = 0, legits, total - legits) AS n_rows, n_rows AS n_distinct_ids,
           0::BIGINT AS n_changed
    FROM splits, (VALUES (0), (1)) AS classes(class_label) WHERE n_rows > 0"""

SCALED_TRANSACTIONS = f"""
    SELECT txn_id, if(isfinite(time_s), (time_s - time_mean) / time_std, NULL) AS scaled_time,
           if(isfinite(amount), (amount - amount_mean) / amount_std, NULL) AS scaled_amount
    FROM transactions, (
        SELECT avg(time_s) AS time_mean, coalesce(nullif(stddev_pop(time_s), 0), 1) AS time_std,
               avg(amount) AS amount_mean, coalesce(nullif(stddev_pop(amount), 0), 1) AS amount_std
        FROM {CLEAN_TRANSACTIONS})"""

FEATURE_VECTORS = f"""
    SELECT txn_id,
           [(time_s - centers[1]) / scales[1], (amount - centers[30]) / scales[30]] || x[2:29] AS feature_vector,
           class_label
    FROM {SCORABLE_TRANSACTIONS}, {LATEST_LINEAR_BUNDLE}"""

CLASS_WEIGHTS = f"""
    SELECT txn_id, class_label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY class_label)) AS class_weight
    FROM {CLEAN_TRANSACTIONS}"""
