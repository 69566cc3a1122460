"""Test batch request scoring and prediction table maintenance. Malformed payloads are synthetic test data."""

import uuid

from swipewatch.jobs.datasets import publish_transactions
from swipewatch.jobs.predictions import PredictionTable, process_requests
from swipewatch.operators import messages, monitoring
from swipewatch.plans import common_sql, payloads
from swipewatch.schema import FEATURE_NAMES, FEATURES
from swipewatch.sources.channels import MessageFolder
from swipewatch.sources.stored import StoredTable
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_csv_text,
    make_df,
    make_linear_bundle,
    payload,
    collect_rows,
)


def test_requests_are_processed_and_logged_without_features(spark, tmp_path):
    bodies = [payload(), payload(), '{"Amount": 10.0}', None]
    requests_df = make_df(
        spark,
        "api_requests",
        [(request_no, START, "a", body) for request_no, body in enumerate(bodies)],
    )
    responses_df = process_requests(requests_df, make_linear_bundle(), tmp_path)
    assert_same_rows(
        responses_df.select(
            "request_no",
            "http_status",
            "fraud_probability",
            "predicted_class",
            "model_name",
            "reason",
        ),
        [
            (0, 200, 0.5, 1, "test-model", None),
            (1, 200, 0.5, 1, "test-model", None),
            (
                2,
                422,
                None,
                None,
                None,
                f"Missing required feature columns: {list(FEATURE_NAMES[:-1])}",
            ),
            (
                3,
                422,
                None,
                None,
                None,
                f"Missing required feature columns: {list(FEATURE_NAMES)}",
            ),
        ],
    )
    model_missing_df = process_requests(requests_df, None, tmp_path)
    assert collect_rows(
        model_missing_df.select("http_status", "threshold", "reason").distinct()
    ) == [(503, None, None)]
    log_df = StoredTable(spark, tmp_path).read()
    assert not {"payload", *FEATURES}.intersection(log_df.columns)
    counts_df = monitoring.count_requests(log_df).drop("endpoint")
    assert_same_rows(
        counts_df, [("success", 2), ("validation_error", 2), ("model_missing", 4)]
    )


def test_scored_requests_match_sql_and_have_unique_ids(spark, data_dir):
    responses_df = payloads.score_requests(spark, data_dir)
    ids = [
        uuid.UUID(request_id)
        for (request_id,) in collect_rows(responses_df.select("request_id"))
    ]
    assert len(set(ids)) == len(ids) and {request_id.version for request_id in ids} == {
        3
    }
    expected_sql = f"""
        SELECT request_no, if(id IS NULL, 'validation_error', 'success') AS status,
               if(id IS NULL, 422, 200) AS http_status,
               fraud_probability, predicted_class, threshold, model_name, model_type, model_version
        FROM api_requests LEFT JOIN {common_sql.linear_scores_sql(common_sql.ACCEPTED_REQUESTS)} USING (request_no)"""
    assert_matches_sql(responses_df.drop("request_id"), expected_sql, data_dir)


def test_transactions_and_dead_letters_round_trip_through_json(spark, data_dir):
    null_to_nan_sql = ", ".join(
        f"coalesce({column}, 'NaN'::DOUBLE) AS {column}" for column in FEATURES
    )
    published_df = payloads.publish_transactions(spark, data_dir).drop("payload")
    assert_matches_sql(
        published_df, f"SELECT txn_id, {null_to_nan_sql} FROM transactions", data_dir
    )
    rejected_sql = f"""SELECT message_id, payload AS source_payload, 'schema_validation_failed' AS reason
                  FROM {common_sql.MESSAGES} WHERE NOT decodable"""
    assert_matches_sql(
        payloads.dead_letters(spark, data_dir).drop("letter_json"),
        rejected_sql,
        data_dir,
    )


def test_publish_returns_message_count_and_treats_zero_limit_as_unlimited(
    spark, tmp_path
):
    csv_path = tmp_path / "data.csv"
    csv_path.write_text(
        make_csv_text(
            *({"Time": str(second)} for second in (5, 3, 4)), names=FEATURE_NAMES
        )
    )
    channel = MessageFolder(str(tmp_path / "messages"))
    assert [
        publish_transactions(spark, csv_path, channel, limit) for limit in (2, 0)
    ] == [2, 3]
    assert sorted(
        collect_rows(messages.decode(channel.read(spark)).select("time_s"))
    ) == [(3,), (3,), (4,), (5,), (5,)]


def test_backfill_upserts_predictions_and_is_idempotent(spark, tmp_path):
    messages_df = make_df(
        spark,
        "txn_messages",
        [(n, timestamp_at(microseconds=n - 1), payload()) for n in range(3)],
    )
    table = PredictionTable(spark, tmp_path)
    table.score(
        messages_df.filter("message_id < 2"), make_linear_bundle("old", intercept=-1.0)
    )
    for _ in range(2):
        table.backfill(
            messages_df, make_linear_bundle("new", trained_at=timestamp_at(hours=23))
        )
        result_df = table.read().select(
            "message_id", "model_version", "predicted_class", "previous_class"
        )
        assert_same_rows(
            result_df, [(0, "old", 0, None), (1, "new", 1, 0), (2, "new", 1, None)]
        )


def test_redrive_retains_unrecoverable_messages_and_is_idempotent(spark, tmp_path):
    dead_letters_df = make_df(
        spark,
        "txn_messages",
        [(1, START, payload(V1=True, Amount=" 2_5 ")), (2, START, payload(V1="x"))],
    )
    table = PredictionTable(spark, tmp_path / "predictions")
    for version in ("first", "second"):
        table.redrive(dead_letters_df, make_linear_bundle(version), tmp_path / "lost")
    recovered_df = table.read().select(
        "message_id", "coerced_features", "amount", "model_version"
    )
    assert collect_rows(recovered_df) == [(1, 2, 25, "first")]
    assert collect_rows(StoredTable(spark, tmp_path / "lost").read()) == [
        (2, START, payload(V1="x"), "V1 must be numeric.")
    ]
