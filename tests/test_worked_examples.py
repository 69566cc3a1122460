"""Tests for queries on small inputs with hand-computed expected results. Malformed payloads are synthetic."""

import math

import pytest

from swipewatch.plans import datasets, drift, monitoring, payloads, streams
from swipewatch.schema import FEATURE_NAMES
from swipewatch.sources.tables import get_table_path
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_log_row,
    payload,
    make_transaction,
)

TODAY = START.date()
TOMORROW = timestamp_at(days=1).date()

# The log-odds equal V1. Time is standardized with center 100 and scale 50, Amount with center 10 and scale 2.
BUNDLE = {
    "model_version": "1",
    "model_name": "cards",
    "threshold": 0.5,
    "feature_columns": FEATURE_NAMES,
    "run_id": "run",
    "trained_at": START,
    "intercept": 0.0,
    "centers": [100.0, *[0.0] * 28, 10.0],
    "scales": [50.0, *[1.0] * 28, 2.0],
    "weights": [0.0, 1.0, *[0.0] * 28],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Each api_log row is written twice to simulate redelivery."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            df = make_df(spark, name, rows * 2 if name == "api_log" else rows)
            df.coalesce(1).write.parquet(get_table_path(tmp_path, name))
        return query(spark, tmp_path)

    return run_query


def test_error_counts(run):
    statuses = [
        "error",
        "error",
        "model_missing",
        "validation_error",
        "success",
        "Error",
    ]
    result = run(
        monitoring.error_counts,
        api_log=[make_log_row(n, START, status) for n, status in enumerate(statuses)],
    )
    assert_same_rows(
        result, [("internal_error", 2), ("model_missing", 1), ("validation_error", 1)]
    )


def test_class_counts(run):
    predictions = [(0, 0), (14, 0), (15, 0), (15, 1), (86_400, 0), (1, None)]
    log_rows = [
        make_log_row(n, timestamp_at(seconds=second), predicted_class=label)
        for n, (second, label) in enumerate(predictions)
    ]
    assert_same_rows(
        run(
            monitoring.class_counts,
            api_log=[*log_rows, make_log_row("failed", START, "error")],
        ),
        [
            (0, timestamp_at(seconds=15), 2, 2),
            (0, timestamp_at(seconds=30), 1, 3),
            (1, timestamp_at(seconds=30), 1, 1),
            (0, timestamp_at(seconds=86_415), 1, 4),
        ],
    )


def test_rejection_reasons(run):
    rejections = [
        (0, "a", "short"),
        (5, "b", "short"),
        (9, "b", "short"),
        (23, "a", None),
        (24, "a", "short"),
    ]
    log_rows = [
        make_log_row(
            h,
            timestamp_at(hours=h),
            "validation_error",
            replica_name=replica,
            reason=reason,
        )
        for h, replica, reason in rejections
    ]
    assert_same_rows(
        run(
            monitoring.rejection_reasons,
            api_log=[*log_rows, make_log_row("fine", START, reason="short")],
        ),
        [
            (TODAY, "short", 3, 0.75, 2, START, timestamp_at(hours=9)),
            (
                TODAY,
                "unknown",
                1,
                0.25,
                1,
                timestamp_at(hours=23),
                timestamp_at(hours=23),
            ),
            (
                TOMORROW,
                "short",
                1,
                1.0,
                1,
                timestamp_at(hours=24),
                timestamp_at(hours=24),
            ),
        ],
    )


def test_model_outages(run):
    statuses = [
        "success",
        "model_missing",
        "model_missing",
        "error",
        "success",
        "model_missing",
    ]
    log_rows = [
        make_log_row(minute, timestamp_at(minutes=minute), status)
        for minute, status in enumerate(statuses)
    ]
    assert_same_rows(
        run(
            monitoring.model_outages,
            api_log=[
                *log_rows,
                make_log_row("other", timestamp_at(seconds=90), replica_name="b"),
            ],
        ),
        [
            (
                "a",
                timestamp_at(minutes=1),
                timestamp_at(minutes=2),
                timestamp_at(minutes=3),
                2,
            ),
            ("a", timestamp_at(minutes=5), timestamp_at(minutes=5), None, 1),
        ],
    )


def test_model_lineage(run):
    log_rows = [
        make_log_row("known", START),
        make_log_row("unknown", START, model_version="9"),
        make_log_row("failed", START, "error"),
    ]
    assert_same_rows(
        run(monitoring.model_lineage, api_log=log_rows, model_bundles=[BUNDLE]),
        [
            (
                "known",
                "1",
                True,
                "cards",
                "logistic_regression",
                0.5,
                30,
                "run",
                None,
                START,
            ),
            ("unknown", "9", False, *[None] * 7),
        ],
    )


def test_fraud_rate_shift(run):
    train_rows = [
        *(make_transaction(n, int(n == 0)) for n in range(10)),
        make_transaction(10, 1, amount=-1.0),
    ]
    log_rows = [
        make_log_row(n, timestamp_at(minutes=15 * n), predicted_class=label)
        for n, label in enumerate([1, 0, 0, 0, 0, 2])
    ]
    assert_same_rows(
        run(drift.fraud_rate_shift, api_log=log_rows, transactions=train_rows),
        [(START, 4, 1, 0.25, 0.1, 2.5), (timestamp_at(hours=1), 1, 0, 0.0, 0.1, 0.0)],
    )


def test_live_performance(run):
    log_rows = [
        make_log_row(n, START, predicted_class=label)
        for n, label in enumerate([1, 1, 1, 0, 0, 0])
    ]
    label_rows = [
        (n, str(n), START, label) for n, label in enumerate([1, 1, 0, 1, 0, None])
    ]
    result = run(
        monitoring.live_performance,
        api_log=log_rows,
        fraud_labels=[*label_rows, (9, "1", timestamp_at(days=3), 0)],
    )
    metric_columns = ("tp", "fp", "fn", "tn", "precision", "recall", "f1", "eligible")
    columns = ("model_version", "log_date", "n_predictions", *metric_columns)
    assert_same_rows(
        result.select(*columns), [("1", TODAY, 6, 1, 2, 1, 1, 1 / 3, 0.5, 0.4, False)]
    )


def test_versions_are_compared_only_in_overlapping_hours(run):
    predictions = [
        *((0, "1", label) for label in (1, 1, 1, 0)),
        *[(0, "2", 0)] * 4,
        (1, "1", 0),
    ]
    log_rows = [
        make_log_row(n, timestamp_at(hours=h), model_version=v, predicted_class=c)
        for n, (h, v, c) in enumerate(predictions)
    ]
    # With 3 alerts in 8 requests, the expected count for version 1 is 1.5, with variance 4 * 4 * 3 * 5 / (8 * 8 * 7).
    assert_same_rows(
        run(
            monitoring.ab_test_versions,
            api_log=log_rows,
            fraud_labels=[(1, "3", START, 1), (2, "4", START, 1)],
        ),
        [
            (
                "1",
                "2",
                "alert_rate",
                1,
                4,
                4,
                0.75,
                0.0,
                1.5 / math.sqrt(15 / 28),
                True,
            ),
            ("1", "2", "recall", 1, 1, 1, 0.0, 0.0, None, False),
        ],
    )


def test_assemble_features(run):
    rows = [
        make_transaction(1, 1, time_s=200.0, amount=4.0, v1=7.0, v28=8.0),
        make_transaction(2, v3=math.nan),
    ]
    result = run(
        datasets.assemble_features,
        transactions=rows,
        model_bundles=[BUNDLE],
        forest_nodes=[],
    )
    assert_same_rows(result, [(1, [2.0, -3.0, 7.0, *[0.0] * 26, 8.0], 1)])


def test_replay_and_score(run):
    labels_and_odds = [(1, 3), (1, 1), (0, 4), (1, 1 / 4), (0, 1 / 9), (None, 1)]
    rows = [
        *(
            make_transaction(n, label, v1=math.log(odds))
            for n, (label, odds) in enumerate(labels_and_odds)
        ),
        make_transaction(9, v2=None),
    ]
    assert_same_rows(
        run(
            streams.replay_and_score,
            transactions=rows,
            model_bundles=[BUNDLE],
            forest_nodes=[],
        ),
        [
            ("tp", 2, 0.625),
            ("fp", 1, 0.8),
            ("fn", 1, 0.2),
            ("tn", 1, 0.1),
            ("unlabelled", 1, 0.5),
            ("dead_letter", 1, None),
        ],
    )


def test_validator_disagreement(run):
    bodies = [
        payload(),
        payload(),
        payload(V1="1.5"),
        payload(V1=math.nan),
        payload(Amount=-1),
        payload(V1="x"),
        "[]",
    ]
    assert_same_rows(
        run(
            payloads.validator_disagreement,
            txn_messages=[(n, START, body) for n, body in enumerate(bodies)],
        ),
        [
            ("pass", "accepted", 2, 0),
            ("dead_letter", "accepted", 1, 2),
            ("pass", "not_finite", 1, 3),
            ("pass", "negative_amount", 1, 4),
            ("dead_letter", "not_numeric", 1, 5),
            ("dead_letter", "missing", 1, 6),
        ],
    )
