"""Tests for batch and streaming drift monitoring against an in-memory reference implementation."""

import math
import random
import statistics

import pytest

from swipewatch.jobs.baselines import load_baseline, save_baseline
from swipewatch.operators import drift
from swipewatch.operators.requests import get_accepted_requests, validate_payloads
from swipewatch.settings import DriftWindow
from swipewatch.streaming.drift import HourlyDrift, RollingDrift
from tests.support import (
    START,
    FileStreamSource,
    assert_same_rows,
    timestamp_at,
    force_batch_replay,
    make_df,
    payload,
    collect_rows,
    make_transaction,
)

BASELINE = drift.Baseline({"Amount": (10.0, 2.0)})
CALCULATION_COLUMNS = (
    "replica_name",
    "observation_no",
    "request_no",
    "window_size",
    "current_mean",
)


def make_request_rows(observations):
    return [
        (request_no, timestamp_at(minutes=request_no), replica, payload(Amount=amount))
        for request_no, replica, amount in observations
    ]


def make_requests_df(spark, *amounts):
    return make_df(
        spark,
        "api_requests",
        make_request_rows(
            (n, "a", amount) for n, amount in enumerate(amounts, start=1)
        ),
    )


def calculations(monitor, requests_df):
    return monitor.calculations(
        monitor.panes(monitor.observations(get_accepted_requests(requests_df)))
    )


@pytest.fixture(scope="module")
def observed():
    """Generate requests skewed across three replicas. Negative amounts fail validation."""
    rng = random.Random(7)
    replicas = rng.choices(["busy", "quiet", "idle"], [20, 5, 1], k=150)
    return [(3 * i, replica, rng.uniform(-2, 20)) for i, replica in enumerate(replicas)]


def expected_calculations(observations, window):
    amounts_by_replica, results = {}, []
    for request_no, replica, amount in observations:
        if amount >= 0:
            amounts_by_replica[replica] = amounts = [
                *amounts_by_replica.get(replica, []),
                amount,
            ]
            if len(amounts) % window.interval == 0:
                window_amounts = amounts[-window.size :]
                results.append(
                    (
                        replica,
                        len(amounts),
                        request_no,
                        len(window_amounts),
                        statistics.fmean(window_amounts),
                    )
                )
    return results


@pytest.mark.parametrize(("size", "interval"), [(20, 5), (6, 4), (2, 6), (1, 1)])
def test_rolling_drift_matches_reference(spark, observed, size, interval):
    window = DriftWindow(size, interval)
    monitor = drift.RollingMonitor(BASELINE, ("replica_name",), window)
    result_df = calculations(
        monitor, make_df(spark, "api_requests", make_request_rows(observed[::-1]))
    )
    assert_same_rows(
        result_df.select(*CALCULATION_COLUMNS), expected_calculations(observed, window)
    )


def test_streaming_drift_matches_reference_across_batches_restarts_and_replay(
    spark, tmp_path, observed
):
    monitor = drift.RollingMonitor(BASELINE, ("replica_name",), DriftWindow(12, 8))
    source = FileStreamSource(spark, tmp_path, "api_requests")
    for batch in (observed[:3], observed[3:70], observed[70:71], [], observed[71:]):
        force_batch_replay(tmp_path, only=1)
        job = RollingDrift(spark, tmp_path, monitor)
        job.follow(source.deliver(make_request_rows(batch[::-1])), until_idle=True)
    assert_same_rows(
        job.read().select(*CALCULATION_COLUMNS),
        expected_calculations(observed, monitor.window),
    )
    validated_df = validate_payloads(
        make_df(spark, "api_requests", make_request_rows(observed))
    )
    assert_same_rows(job.snapshot(), monitor.snapshot(validated_df))


def test_running_monitor_reloads_updated_baseline(spark, tmp_path):
    baseline_path = tmp_path / "baseline"

    def update_baseline(*amounts):
        rows = [
            make_transaction(txn_id, amount=amount)
            for txn_id, amount in enumerate(amounts)
        ]
        save_baseline(make_df(spark, "transactions", rows), baseline_path)
        return drift.Baseline.of(load_baseline(spark, baseline_path))

    monitor = drift.RollingMonitor(
        update_baseline(9.0, 10.0, 11.0), window=DriftWindow(2, 1)
    )
    job = RollingDrift(spark, tmp_path, monitor, baseline_path)
    job.add(make_requests_df(spark, 20), 0)
    update_baseline(19.0, 20.0, 21.0)
    job.add(make_requests_df(spark, 22), 1)
    assert_same_rows(
        job.read().filter("feature = 'Amount'").select("observation_no", "mean_shift"),
        [(1, 10), (2, 1)],
    )


def test_flags_shift_of_exactly_three_stddevs_but_not_undefined_shift(spark):
    baseline_rows = [
        ("Amount", 10.0, 2.0),
        ("V1", 0.0, 0.0),
        ("V2", 5.0, math.nan),
        ("V3", 5.0, None),
        ("V29", 0.0, 1.0),
    ]
    baseline = drift.Baseline.of(make_df(spark, "drift_baseline", baseline_rows))
    shifts_df = drift.mean_shift(
        get_accepted_requests(make_requests_df(spark, 15, "17", -1)), baseline
    )
    assert_same_rows(
        shifts_df.select("feature", "mean_shift", "drift_flag"),
        [
            ("Amount", 3.0, True),
            ("V1", 0.0, False),
            ("V2", math.nan, False),
            ("V3", None, False),
        ],
    )
    assert drift.mean_shift(
        get_accepted_requests(make_requests_df(spark, -1)), baseline
    ).isEmpty()


def test_episode_ends_at_first_calculation_without_drift(spark):
    monitor = drift.RollingMonitor(BASELINE, window=DriftWindow(1, 1))
    episodes_df = monitor.episodes(
        calculations(monitor, make_requests_df(spark, 20, 10, 10, 16, 30, 10, 2, 0))
    )
    expected = [(1, 1, 1, 5.0, False), (4, 5, 2, 10.0, False), (7, 8, 2, 5.0, True)]
    assert_same_rows(episodes_df.drop("feature"), expected)


@pytest.mark.parametrize(
    ("baseline", "found"),
    [(BASELINE, (5.0, 1)), (drift.Baseline({}), (None, 0))],
    ids=["amount", "no features"],
)
def test_snapshot_includes_every_replica(spark, baseline, found):
    observations = [
        *((n, "full", 20) for n in range(1, 5)),
        (5, "full", 999),
        (6, "young", 20),
        (7, "refused", -1),
    ]
    monitor = drift.RollingMonitor(baseline, ("replica_name",), DriftWindow(4, 2))
    snapshot_df = monitor.snapshot(
        validate_payloads(
            make_df(spark, "api_requests", make_request_rows(observations))
        )
    )
    assert sorted(collect_rows(snapshot_df)) == [
        ("full", 5, 4, 4, timestamp_at(minutes=4), *found),
        ("refused", 0, 4, 0, None, None, 0),
        ("young", 1, 4, 1, None, None, 0),
    ]


def test_late_request_updates_its_event_time_hour_after_restart(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "api_requests")
    for batch in ([(1, "a", 10), (60_000, "a", 30)], [(2, "a", 14)], [(3, "a", 12)]):
        force_batch_replay(tmp_path, only=1)
        job = HourlyDrift(spark, tmp_path, BASELINE)
        job.follow(source.deliver(make_request_rows(batch)), until_idle=True)
    assert_same_rows(
        job.read(),
        [
            (START, "Amount", 3, 12.0, 2.0, 1.0, 1.0, False),
            (timestamp_at(hours=1000), "Amount", 1, 30.0, None, 10.0, None, True),
        ],
    )


@pytest.mark.parametrize("training_size", [60, 0])
def test_kolmogorov_smirnov_distance_is_exact_with_ties(
    spark, many_blocks, training_size
):
    rng = random.Random(8)
    training_values = [float(rng.randrange(5, 15)) for _ in range(training_size)]
    live_by_hour = {
        1: training_values[:20] or [1.0],
        2: [0.0, -0.0],
        3: [99.0],
        4: [9.5, 10.0, 10.0, 20.0],
        5: [14.0],
        6: [5.0],
    }

    def compute_ks_distance(values):
        ecdf_diffs = (
            abs(
                statistics.fmean(v <= x for v in values)
                - statistics.fmean(t <= x for t in training_values)
            )
            for x in values + training_values
        )
        return max(ecdf_diffs) if training_values else None

    result_df = drift.compute_distribution_shift(
        make_df(
            spark,
            "hour int, amount double",
            [
                (hour, value)
                for hour, values in live_by_hour.items()
                for value in values
            ],
        ),
        make_df(spark, "amount double", [(value,) for value in training_values]),
        "amount",
        "hour",
    )
    assert_same_rows(
        result_df,
        [
            (hour, len(values), training_size, compute_ks_distance(values))
            for hour, values in live_by_hour.items()
        ],
    )


@pytest.mark.parametrize(
    ("keys", "expected"),
    [((), [(9, 3)]), (("replica_name",), [("a", 9, 2), ("b", 2, 0)])],
)
def test_reports_out_of_order_requests(spark, tmp_path, caplog, keys, expected):
    job = RollingDrift(spark, tmp_path, drift.RollingMonitor(BASELINE, keys))
    for batch_id, batch in enumerate(
        [[(5, "a", 1)], [(3, "a", 1), (4, "a", 1), (9, "a", 1), (2, "b", 1)]]
    ):
        job.add(make_df(spark, "api_requests", make_request_rows(batch)), batch_id)
    assert_same_rows(job.arrivals.read(), expected)
    assert "out of order" in caplog.text
