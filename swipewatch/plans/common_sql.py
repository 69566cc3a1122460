"""Shared table expressions for the DuckDB reference queries in this package.

The reference queries follow each definition directly, using plain window functions and pairwise comparisons where
applicable. They are intended for verifying results on small inputs and share no logic with the Spark code.
"""

from swipewatch.schema import FEATURE_NAMES, FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_NAME_LIST = str(list(FEATURE_NAMES))
UNPACKED_FEATURES = ", ".join(
    f"x[{index}] AS {column}" for index, column in enumerate(FEATURES, start=1)
)
ALL_FINITE = " AND ".join(f"isfinite({column})" for column in FEATURES)

SCORABLE_TRANSACTIONS = f"(SELECT *, txn_id AS id, [{FEATURE_COLUMNS}] AS x FROM transactions WHERE {ALL_FINITE} AND amount >= 0)"
CLEAN_TRANSACTIONS = (
    f"(SELECT * FROM {SCORABLE_TRANSACTIONS} WHERE class_label IN (0, 1))"
)
DEDUPLICATED_LOG = "(SELECT DISTINCT * FROM api_log)"
SUCCESSFUL_REQUESTS = f"(SELECT * FROM {DEDUPLICATED_LOG} WHERE status = 'success')"

LINEAR_BUNDLES = """(
    SELECT *, row_number() OVER (ORDER BY trained_at DESC, model_version DESC) AS age FROM model_bundles
    WHERE intercept IS NOT NULL AND centers IS NOT NULL AND scales IS NOT NULL AND weights IS NOT NULL)"""
LATEST_LINEAR_BUNDLE = f"(SELECT * FROM {LINEAR_BUNDLES} WHERE age = 1)"
FOREST_BUNDLES = "(SELECT * FROM model_bundles WHERE model_version IN (SELECT model_version FROM forest_nodes))"
LATEST_FOREST_BUNDLE = f"(SELECT * FROM {FOREST_BUNDLES} ORDER BY trained_at DESC, model_version DESC LIMIT 1)"

THRESHOLD_GRID = """(
    SELECT i::INT AS grid_index,
           if(i = 180, 0.95::DOUBLE, i * ((0.95::DOUBLE - 0.05::DOUBLE) / 180) + 0.05::DOUBLE) AS threshold
    FROM range(181) AS points(i))"""
RATES = """
    if(tp + fp = 0, 0, tp / (tp + fp))::DOUBLE AS precision,
    if(tp + fn = 0, 0, tp / (tp + fn))::DOUBLE AS recall,
    if(2 * tp + fp + fn = 0, 0, 2 * tp / (2 * tp + fp + fn))::DOUBLE AS f1"""
ELIGIBLE = 'recall >= 0.8::DOUBLE AND "precision" >= 0.2::DOUBLE AS eligible'
SELECTION_REASON = """if(eligible, 'highest validation PR-AUC among candidates passing promotion gates',
    'highest validation PR-AUC; no candidate passed all promotion gates') AS selection_reason"""

_NUMERIC_STRING = r"(?i)\s*[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|nan|inf|infinity)\s*"


def confusion_counts_sql(alert_condition: str) -> str:
    """Return SQL aggregates for the four confusion counts."""
    return f"""
        count(*) FILTER (class_label = 0 AND NOT ({alert_condition})) AS tn,
        count(*) FILTER (class_label = 0 AND {alert_condition}) AS fp,
        count(*) FILTER (class_label = 1 AND NOT ({alert_condition})) AS fn,
        count(*) FILTER (class_label = 1 AND {alert_condition}) AS tp"""


def period_start_sql(timestamp: str, period_seconds: int, offset: str = "0") -> str:
    """Return SQL for the start of the fixed-length period containing ``timestamp``, shifted by ``offset`` periods."""
    return f"make_timestamp((floor(epoch_us({timestamp}) / {period_seconds}000000)::BIGINT + {offset}) * {period_seconds}000000)"


def parsed_payloads_sql(table: str, key: str) -> str:
    """Return a subquery adding each payload's coerced features ``x`` and its stream and request validation results."""
    return rf"""(
        WITH tokens AS (
            SELECT {key} AS id, place, name, json_type(document, '$.' || name) AS kind,
                   json_extract_string(document, '$.' || name) AS token
            FROM (SELECT {key}, if(json_valid(payload), payload, 'null') AS document FROM {table}),
                 (SELECT unnest({FEATURE_NAME_LIST}) AS name, unnest(range(1, 31)) AS place)),
        cells AS (
            SELECT *, coalesce(kind IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS unquoted,
                   CASE WHEN kind = 'BOOLEAN' THEN (token = 'true')::DOUBLE
                        WHEN unquoted OR kind = 'VARCHAR' AND regexp_full_match(token, '{_NUMERIC_STRING}')
                        THEN regexp_replace(token, '[\s_]', '', 'g')::DOUBLE END AS number
            FROM tokens),
        assessed AS (
            SELECT id, list(number ORDER BY place) AS x, bool_and(unquoted) AS decodable,
                   (count(*) FILTER (NOT unquoted))::INT AS coerced_features,
                   string_agg('''' || name || '''', ', ' ORDER BY place) FILTER (kind IS NULL) AS absent,
                   arg_min(name || if(number IS NULL, ' must be numeric.', ' must be finite.'), place)
                       FILTER (number IS NULL OR NOT isfinite(number)) AS fault
            FROM cells GROUP BY id)
        SELECT *, decodable AND fault IS NULL AS scorable,
               coalesce('Missing required feature columns: [' || absent || ']', fault,
                        if(x[30] < 0, 'Amount must be non-negative.', NULL)) AS reason
        FROM {table} JOIN assessed ON id = {key})"""


MESSAGES = parsed_payloads_sql("txn_messages", "message_id")
SCORABLE_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE scorable)"
REQUESTS = parsed_payloads_sql("api_requests", "request_no")
ACCEPTED_REQUESTS = f"(SELECT * FROM {REQUESTS} WHERE reason IS NULL)"


def linear_scores_sql(table: str, bundles: str = LATEST_LINEAR_BUNDLE) -> str:
    """Return a subquery that cross joins ``table`` with the linear bundles and scores the features ``x``."""
    return f"""(
        SELECT *, list_sum([weights[i] * (x[i] - centers[i]) / scales[i] FOR i IN range(1, 31)]) AS terms,
               1 / (1 + exp(-(intercept + terms))) AS fraud_probability,
               (fraud_probability >= threshold)::INT AS predicted_class
        FROM {table}, {bundles})"""


def forest_scores_sql(table: str, bundles: str = LATEST_FOREST_BUNDLE) -> str:
    """Return a subquery that scores the features ``x``, giving one prediction per row ``id`` and forest."""
    return f"""(
        WITH RECURSIVE
        nodes AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY model_version, tree_no) AS tree,
                   node_no = min(node_no) OVER (PARTITION BY model_version, tree_no) AS is_root,
                   if(split_value + left_no + right_no IS NULL, NULL, list_position({FEATURE_NAME_LIST}, feature)) AS place
            FROM forest_nodes JOIN (SELECT model_version, threshold FROM {bundles}) USING (model_version)),
        walk AS (
            SELECT id, x, tree, NULL::DOUBLE AS share, node_no AS next_no FROM {table}, nodes WHERE is_root
            UNION ALL
            SELECT id, x, nodes.tree, fraud_share, [right_no, left_no][1 + (x[place] <= split_value)::INT]
            FROM walk JOIN nodes ON nodes.tree = walk.tree AND node_no = next_no)
        SELECT id, model_version, list_sum(list(share ORDER BY tree)) / count(*) AS fraud_probability,
               (fraud_probability >= threshold)::INT AS predicted_class
        FROM walk JOIN nodes USING (tree) WHERE is_root AND next_no IS NULL
        GROUP BY id, model_version, threshold)"""
