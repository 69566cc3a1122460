"""Tests for request log metrics and lineage, including bucket and window boundaries."""

import json
import math

import pytest

from swipewatch.functions.histograms import PROBABILITY_BOUNDS
from swipewatch.jobs.predictions import write_audit_events
from swipewatch.jobs.reports import refresh_dashboard, refresh_dashboard_from_files
from swipewatch.operators import lineage, monitoring, requests
from swipewatch.operators.profiling import estimate_quantiles
from swipewatch.plans import drift as drift_plans
from swipewatch.plans import monitoring as monitoring_plans
from swipewatch.plans import payloads
from swipewatch.schema import NAME_TO_COLUMN, MONITORED_NAMES
from swipewatch.sources.stored import StoredTable
from swipewatch.sources.tables import read_table
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_log_row,
    collect_rows,
)


def make_duplicated_log_df(spark, *rows):
    """Build an API log DataFrame containing each row twice to simulate duplicate delivery."""
    return make_df(spark, "api_log", rows * 2)


def test_histogram_upper_bounds_are_inclusive(spark):
    rows = [
        make_log_row(n, START, fraud_probability=p)
        for n, p in enumerate([0.05, 1.0, None, math.nan, math.inf])
    ]
    log_df = make_duplicated_log_df(
        spark, *rows, make_log_row(9, START, "error", fraud_probability=0.0)
    )
    buckets = collect_rows(
        monitoring.compute_histogram(log_df, "fraud_probability", PROBABILITY_BOUNDS)
    )
    assert [bucket[1] for bucket in buckets] == [0, 1, 1, 1, 1, 1, 1, 1, 2] and buckets[
        -1
    ] == ("+Inf", 2, 2, 1.05)
    empty_histogram_df = monitoring.compute_histogram(
        make_duplicated_log_df(spark), "fraud_probability", PROBABILITY_BOUNDS
    )
    assert collect_rows(empty_histogram_df.drop("upper_bound")) == [(0, 0, 0.0)] * 9


@pytest.mark.parametrize(
    ("latencies", "p95"),
    [
        ([0.02] * 90 + [0.04] * 10, 0.0375),
        ([0.001], 0.00475),
        ([60.0], 10.0),
        ([0.01] * 19 + [60.0], 0.01),
    ],
)
def test_p95_is_interpolated_within_bucket(spark, latencies, p95):
    log_df = make_duplicated_log_df(
        spark,
        *(
            make_log_row(n, START, latency_seconds=latency)
            for n, latency in enumerate(latencies)
        ),
    )
    expected = [
        (timestamp_at(seconds=15 * step), len(latencies), p95) for step in range(1, 21)
    ]
    assert_same_rows(monitoring.estimate_latency_percentile(log_df), expected)


@pytest.mark.parametrize("days", [0, -30_000], ids=["now", "before 1970"])
def test_window_includes_start_and_excludes_end(spark, days):
    log_df = make_duplicated_log_df(
        spark,
        make_log_row(1, timestamp_at(days=days)),
        make_log_row(2, timestamp_at(days=days, microseconds=-1)),
    )
    counts_df = monitoring.compute_request_rate(log_df).select(
        "window_end", "n_requests"
    )
    assert_same_rows(
        counts_df,
        [
            (timestamp_at(days=days, seconds=15 * step), n)
            for step, n in enumerate([1, 2, 2, 2, 1])
        ],
    )


def test_dashboard_refresh_overwrites_existing_intervals(spark, tmp_path):
    initial_rows = [
        make_log_row(1, START, "error", predicted_class=1),
        make_log_row(2, timestamp_at(days=2), predicted_class=1),
    ]
    refresh_dashboard(make_duplicated_log_df(spark, *initial_rows), tmp_path)
    late_row = make_log_row(
        3, timestamp_at(seconds=299), fraud_probability=0.25, latency_seconds=99.0
    )
    assert_same_rows(
        refresh_dashboard(
            make_duplicated_log_df(spark, *initial_rows, late_row), tmp_path
        ),
        [
            (START, 2 / 300, 1 / 300, 1, 0, 0.25, 10.0),
            (timestamp_at(days=2), 1 / 300, 0.0, 1, 1, None, None),
        ],
    )


def test_incremental_refresh_recomputes_only_intervals_in_new_files(spark, tmp_path):
    log_path = f"{tmp_path}/the log"
    dashboard_path = tmp_path / "dashboard"
    late_rows = [
        make_log_row(2, timestamp_at(hours=2)),
        make_log_row(9, timestamp_at(hours=2)),
    ]
    for rows in (
        [make_log_row(hour, timestamp_at(hours=hour)) for hour in range(4)],
        late_rows,
    ):
        make_duplicated_log_df(spark, *rows).write.parquet(log_path, mode="append")
        result_df = refresh_dashboard_from_files(spark, log_path, dashboard_path)
    expected_totals = [
        (timestamp_at(hours=hour), total) for hour, total in enumerate([1, 2, 4, 5])
    ]
    assert_same_rows(result_df.select("interval_start", "legit_total"), expected_totals)
    latest_dirs = (
        StoredTable(spark, table_path).folders()[-1]
        for table_path in (dashboard_path / "measures", dashboard_path)
    )
    measures_df, dashboard_df = map(spark.read.parquet, latest_dirs)
    assert (measures_df.count(), dashboard_df.count()) == (1, 2)
    assert_same_rows(
        refresh_dashboard_from_files(spark, log_path, dashboard_path), result_df
    )


def test_model_is_stale_once_newer_version_is_trained(spark):
    trained_at_by_version = {
        "1": START,
        "twin": START,
        "2": timestamp_at(hours=1),
        "3": timestamp_at(hours=2),
    }
    bundles_df = make_df(
        spark,
        "model_bundles",
        [
            {"model_version": v, "trained_at": t}
            for v, t in trained_at_by_version.items()
        ],
    )
    request_by_replica = {
        "early": ("1", 59),
        "just": ("1", 60),
        "long": ("1", 180),
        "newest": ("3", 999),
        "unknown": (None, 0),
    }
    rows = (
        make_log_row(name, timestamp_at(minutes=m), replica_name=name, model_version=v)
        for name, (v, m) in request_by_replica.items()
    )
    assert sorted(
        collect_rows(
            lineage.summarize_stale_traffic(
                make_duplicated_log_df(spark, *rows), bundles_df
            )
        )
    ) == [
        ("early", 1, 0, 0, None),
        ("just", 0, 1, 0, 0.0),
        ("long", 0, 1, 0, 7200.0),
        ("newest", 1, 0, 0, None),
        ("unknown", 0, 0, 1, None),
    ]


def test_audit_events_preserve_nulls_special_characters_and_non_finite_numbers(
    spark, tmp_path
):
    # The reason string deliberately mimics the enclosing JSON.
    reason = 'a\r\nb ゼ \\ "latency_seconds":"NaN"'
    log_df = make_duplicated_log_df(
        spark,
        make_log_row(
            1,
            START,
            latency_seconds=math.inf,
            fraud_probability=0.1 + 0.2,
            model_version=None,
        ),
        make_log_row(2, START, "validation_error", reason=reason),
        make_log_row(3, START, "error"),
        make_log_row(4, START, "model_missing"),
    )
    events = sorted(
        collect_rows(requests.describe_events(write_audit_events(log_df, tmp_path)))
    )
    completed, rejected, failed = documents = [json.loads(event[3]) for event in events]
    assert [event[2] for event in events] == [
        ",".join(sorted(document)) for document in documents
    ]
    assert (completed["latency_seconds"], completed["fraud_probability"]) == (
        math.inf,
        0.1 + 0.2,
    )
    assert completed["model_version"] is None and len(completed) == 7
    assert rejected == {
        "event": "prediction_rejected",
        "reason": reason,
        "request_id": "2",
    }
    assert failed == {
        "error_type": None,
        "event": "prediction_error",
        "request_id": "3",
    }


def test_audit_events_round_trip_on_shared_dataset(spark, data_dir):
    log_by_request_id = {
        row.request_id: row for row in read_table(spark, data_dir, "api_log").collect()
    }
    events = payloads.audit_events(spark, data_dir).collect()
    audited_ids = [
        request_id
        for request_id, row in log_by_request_id.items()
        if row.status != "model_missing"
    ]
    assert sorted(event.request_id for event in events) == sorted(audited_ids)
    for event in events:
        document = json.loads(event.event_json)
        assert document.pop("event") == event.event
        assert document == {
            field: log_by_request_id[event.request_id][field] for field in document
        }


def assert_near_quantiles(estimates, values):
    count, *quantiles = estimates
    assert count == len(values)
    for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
        ranks = [
            rank
            for rank, value in enumerate(sorted(values), start=1)
            if value == estimate
        ]
        assert any(
            abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
        )


def test_approx_quantiles_are_within_tolerance_after_sketch_compression_and_merge(
    spark,
):
    values_df = spark.range(0, 200_000, 1, 50).selectExpr("double(hash(id)) AS value")
    (estimates,) = collect_rows(estimate_quantiles(values_df, [], "value", "n_rows"))
    assert_near_quantiles(estimates, values_df.toPandas().value)


def test_approx_latency_quantiles_are_within_tolerance_on_shared_dataset(
    spark, data_dir
):
    log_pdf = (
        read_table(spark, data_dir, "api_log").toArrow().to_pandas().drop_duplicates()
    )
    valid_pdf = log_pdf[
        (log_pdf.status == "success") & (log_pdf.latency_seconds.abs() < math.inf)
    ]
    latency_groups = valid_pdf.groupby(
        [valid_pdf.logged_at.dt.floor("h"), "model_version"]
    ).latency_seconds
    result = sorted(
        collect_rows(monitoring_plans.approx_latency_quantiles(spark, data_dir))
    )
    for row, (key, values) in zip(result, latency_groups, strict=True):
        assert row[:2] == key
        assert_near_quantiles(row[2:], values)


def test_approx_feature_quantiles_are_within_tolerance_on_shared_dataset(
    spark, data_dir
):
    accepted_pdf = (
        requests.get_accepted_requests(read_table(spark, data_dir, "api_requests"))
        .toArrow()
        .to_pandas()
    )
    days = accepted_pdf.received_at.dt.date
    result = collect_rows(drift_plans.approx_feature_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (day, name) for day in set(days) for name in MONITORED_NAMES
    )
    for day, name, *estimates in result:
        assert_near_quantiles(
            estimates, accepted_pdf[days == day][NAME_TO_COLUMN[name]]
        )
