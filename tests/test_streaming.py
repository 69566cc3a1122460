"""Tests for streaming jobs across micro-batches, restarts and replays. Malformed payloads are synthetic."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from swipewatch.jobs.baselines import save_baseline
from swipewatch.jobs.predictions import PredictionTable
from swipewatch.models import estimators, online
from swipewatch.models.bundle import BundleNotFound, load_bundle, save_bundle
from swipewatch.models.catalog import Catalog
from swipewatch.operators import messages, monitoring
from swipewatch.operators.drift import Baseline, RollingMonitor
from swipewatch.operators.labels import match_verdicts
from swipewatch.operators.requests import build_responses
from swipewatch.plans.inputs import read_clean_transactions
from swipewatch.plans.payloads_sql import RECOVERED_DEAD_LETTERS
from swipewatch.plans.streams_sql import LABEL_MATCHES
from swipewatch.schema import FEATURE_NAMES
from swipewatch.session import concurrently, setting
from swipewatch.settings import DriftWindow
from swipewatch.sources.channels import MessageFolder
from swipewatch.sources.stored import StoredTable
from swipewatch.sources.tables import read_table, stream_table, get_table_path
from swipewatch.streaming import running, scoring
from swipewatch.streaming.drift import RollingDrift
from swipewatch.streaming.labels import CurrentLabels, VerdictMatches
from swipewatch.streaming.learning import OnlineLearner
from swipewatch.streaming.ledger import DeduplicationStore
from swipewatch.streaming.metrics import HourlyRollups, Latencies, RequestRates
from swipewatch.streaming.service import MonitoredService
from tests.support import (
    START,
    FileStreamSource,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    force_batch_replay,
    make_df,
    make_linear_bundle,
    make_log_row,
    payload,
    get_executed_plan,
    roc_auc,
    collect_rows,
    make_transaction,
)


def test_scores_each_message_once_with_model_loaded_at_startup(spark, tmp_path):
    file_source = FileStreamSource(spark, tmp_path, "txn_messages")
    model_path = tmp_path / "model"
    source, predictions, dead_letters = map(
        MessageFolder, (file_source.path, f"{tmp_path}/scored", f"{tmp_path}/dead")
    )

    def run_scoring():
        sinks = (predictions, dead_letters)
        checkpoint = tmp_path / "checkpoint"
        scoring.score_stream(
            spark, source, *sinks, model_path, checkpoint, console=True, until_idle=True
        )
        scoring.audit_predictions(
            spark, source, f"{tmp_path}/audit", model_path, checkpoint, until_idle=True
        )

    with pytest.raises(BundleNotFound):
        run_scoring()
    for day in (0, -1):
        file_source.deliver(
            [
                (10 + day, timestamp_at(days=day), payload(Amount=-1)),
                (20 + day, START, "junk"),
            ]
        )
        save_bundle(spark, make_linear_bundle(f"day {day}"), model_path)
        run_scoring()
    force_batch_replay(tmp_path)
    run_scoring()

    routed_df = messages.union_routed_outputs(
        predictions.read(spark), dead_letters.read(spark)
    )
    expected = [
        (10, "day 0", None),
        (9, "day -1", None),
        (20, None, "junk"),
        (19, None, "junk"),
    ]
    assert_same_rows(
        routed_df.select("message_id", "model_version", "source_payload"), expected
    )
    expected_fields = [
        *FEATURE_NAMES,
        "fraud_probability",
        "predicted_class",
        "model_version",
        "processed_at",
    ]
    assert list(json.loads(predictions.read(spark).first().payload)) == expected_fields
    audit_df = scoring.read_audit(spark, f"{tmp_path}/audit").select(
        "message_id", "produced_on"
    )
    assert_same_rows(audit_df, [(10, START.date()), (9, timestamp_at(days=-1).date())])


def test_all_queries_stop_when_one_fails_or_is_stopped(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path, "txn_messages").deliver(
        [(1, START, "made-up failure")]
    )

    def build_writers(second_stream):
        return {
            "first": stream.writeStream.format("noop"),
            "second": second_stream.writeStream.format("noop"),
        }

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        running.run(
            build_writers(stream.selectExpr("raise_error(payload)")),
            tmp_path / "failing",
            until_idle=False,
        )
    assert not spark.streams.active
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            running.run, build_writers(stream), tmp_path / "stopped", until_idle=False
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.05)
        spark.streams.active[0].stop()
        future.result(timeout=60)
    assert not spark.streams.active


def test_streaming_metrics_match_batch_with_late_and_duplicate_rows(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        make_log_row(
            request_id,
            timestamp_at(
                days=rng.choice([0, 0, 1, -400]), seconds=rng.randrange(0, 7200, 5)
            ),
            rng.choice(["success", "success", "error", "unheard of"]),
            replica_name=rng.choice("ab"),
            predicted_class=rng.choice([0, 1, None]),
            fraud_probability=rng.choice([rng.random(), None]),
            latency_seconds=rng.choice([rng.random(), float("nan")]),
        )
        for request_id in range(120)
    ]
    source = FileStreamSource(spark, tmp_path, "api_log")
    for batch_rows in (rows[:50] * 2, rows[30:90], rows):
        stream = source.deliver(batch_rows)
        force_batch_replay(tmp_path, only=1)
        jobs = [
            job_cls(spark, tmp_path / job_cls.__name__)
            for job_cls in (RequestRates, Latencies, HourlyRollups)
        ]
        concurrently(
            spark, *(partial(job.follow, stream, until_idle=True) for job in jobs)
        )
    log_df, (rates, latencies, rollups) = make_df(spark, "api_log", rows), jobs
    assert_same_rows(rates.read(), monitoring.compute_request_rate(log_df))
    assert_same_rows(rates.read_errors(), monitoring.compute_error_rate(log_df))
    assert_same_rows(
        latencies.read(50), monitoring.estimate_latency_percentile(log_df, 50)
    )
    assert_same_rows(
        rollups.read(),
        monitoring.finalize_rollups(monitoring.compute_partial_rollups(log_df)),
    )


def test_deduplication_store_prunes_hours_outside_batch(spark, tmp_path):
    store = DeduplicationStore(spark, tmp_path, "id", "moment")
    schema = "id int, moment timestamp"
    store.admit(
        make_df(
            spark,
            schema,
            [(1, START), (2, timestamp_at(hours=1)), (3, timestamp_at(days=9))],
        ),
        0,
    )
    store.admit(make_df(spark, schema, [(4, timestamp_at(days=5))]), 1)
    pruned_df = store.near(
        make_df(spark, schema, [(5, timestamp_at(minutes=59))]), "moment", 2
    )
    assert collect_rows(pruned_df) == [(1, START)]
    assert not [
        path for path in pruned_df.inputFiles() if store.table.folders()[1] in path
    ]


def test_first_log_batch_is_deduplicated_without_rereading_files(spark, tmp_path):
    observed = {}

    class HourlyRollupsSpy(HourlyRollups):
        def add(self, batch_df, batch_id):
            observed["rows cached"] = batch_df.count()
            super().add(batch_df, batch_id)

        def summarize(self, requests_df):
            observed["files read"] = requests_df.inputFiles()
            return super().summarize(requests_df)

    rows = [make_log_row(request_id, START) for request_id in range(10)]
    job = HourlyRollupsSpy(spark, tmp_path)
    job.follow(
        FileStreamSource(spark, tmp_path, "api_log").deliver(rows + rows[:3]),
        until_idle=True,
    )
    assert observed == {"rows cached": 10, "files read": []}
    assert collect_rows(job.read().select("n_requests")) == [(10,)]


# A row from before 1970 is behind the watermark even in the first batch.
@pytest.mark.parametrize(
    "earliest",
    [timestamp_at(days=-400), START.replace(year=1969)],
    ids=["on time", "too late"],
)
def test_rollups_count_edge_case_rows_once_after_first_batch_replay(
    spark, tmp_path, earliest
):
    rows = [
        make_log_row("earliest", earliest),
        make_log_row("no time", None),
        make_log_row("no values", START, None, replica_name=None, predicted_class=None),
        make_log_row(
            "not finite", START, fraud_probability=float("nan"), latency_seconds=-0.0
        ),
        make_log_row("no id", START) | {"request_id": None},
        make_log_row("same id", START, latency_seconds=1.0),
        make_log_row("same id", START, latency_seconds=2.0),
    ]
    source = FileStreamSource(spark, tmp_path, "api_log")
    job = HourlyRollups(spark, tmp_path)
    with setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        job.follow(source.deliver(rows + rows[:5]), until_idle=True)
    force_batch_replay(tmp_path)
    job.follow(source.deliver([rows[0], *rows[2:]]), until_idle=True)
    assert_same_rows(
        job.read(),
        monitoring.finalize_rollups(
            monitoring.compute_partial_rollups(make_df(spark, "api_log", rows))
        ),
    )
    stored_df = job.requests.table.read()
    assert stored_df.count() == len(rows)
    assert len(stored_df.inputFiles()) == stored_df.select("day_no").distinct().count()


def test_rollups_handle_empty_first_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "api_log")
    job = HourlyRollups(spark, tmp_path)
    job.follow(source.deliver([]), until_idle=True)
    assert job.read().isEmpty()
    job.follow(source.deliver([make_log_row(1, START)] * 2), until_idle=True)
    assert collect_rows(job.read().select("hour_start", "n_requests")) == [(START, 1)]


def test_older_label_never_overwrites_newer_label(spark, tmp_path):
    latest_label = (5, "r", timestamp_at(days=2), 1)
    older_label = (6, "r", timestamp_at(days=1), 0)
    source = FileStreamSource(spark, tmp_path, "fraud_labels")
    for batch_rows in (
        [
            latest_label,
            latest_label,
            (1, "tie", START, 0),
            (7, "undecided", START, None),
        ],
        [
            older_label,
            latest_label,
            (8, "r", timestamp_at(days=3), 2),
            (2, "tie", START, 1),
        ],
        [older_label],
    ):
        force_batch_replay(tmp_path, only=1)
        job = CurrentLabels(spark, tmp_path)
        job.follow(source.deliver(batch_rows), until_idle=True)
    assert_same_rows(
        job.read(), [("r", 5, timestamp_at(days=2), 1, 2), ("tie", 2, START, 1, 2)]
    )


def test_joins_labels_to_predictions_regardless_of_arrival_order(spark, tmp_path):
    log_source = FileStreamSource(spark, tmp_path, "api_log")
    label_source = FileStreamSource(spark, tmp_path, "fraud_labels")
    early_request = make_log_row("early", START, predicted_class=1)
    late_request = make_log_row("late", START, model_version=None)
    pending_label = (1, "late", timestamp_at(hours=72), 1)
    after_window = (3, "early", timestamp_at(hours=72, microseconds=1), 1)
    before_window = (4, "early", timestamp_at(microseconds=-1), 1)
    other_requests = [
        make_log_row("failed", START, "error"),
        make_log_row("next year", timestamp_at(days=400)),
    ]
    for requests, labels in (
        ([early_request, *other_requests], [pending_label, (9, "early", START, 1)]),
        (
            [early_request],
            [
                (2, "early", timestamp_at(hours=72), 0),
                after_window,
                before_window,
                (5, "failed", START, 1),
            ],
        ),
        ([late_request, late_request], []),
        ([], [pending_label, (6, "late", timestamp_at(seconds=1.5), 0)]),
    ):
        force_batch_replay(tmp_path, only=1)
        job = VerdictMatches(spark, tmp_path)
        job.follow(
            log_source.deliver(requests), label_source.deliver(labels), until_idle=True
        )
    assert sorted(collect_rows(job.read())) == [
        (1, "late", None, "fn", 72 * 3600.0),
        (2, "early", "1", "fp", 72 * 3600.0),
        (6, "late", None, "tn", 1.5),
        (9, "early", "1", "tp", 0.0),
    ]


def test_backlog_joins_only_labelled_predictions_without_reading_deduplication_store(
    spark, tmp_path, monkeypatch
):
    join_calls = []

    def join_spy(predictions_df, labels_df, max_delay):
        join_calls.append(
            (
                sorted(collect_rows(predictions_df.select("request_id"))),
                predictions_df.inputFiles() + labels_df.inputFiles(),
            )
        )
        return match_verdicts(predictions_df, labels_df, max_delay)

    monkeypatch.setattr("swipewatch.streaming.labels.match_verdicts", join_spy)
    log_stream = FileStreamSource(spark, tmp_path, "api_log").deliver(
        [make_log_row(request_id, START) for request_id in range(20)] * 2
    )
    label_stream = FileStreamSource(spark, tmp_path, "fraud_labels").deliver(
        [(1, "1", START, 1), (2, "2", timestamp_at(hours=72), 0)] * 2
    )
    job = VerdictMatches(spark, tmp_path)
    job.follow(log_stream, label_stream, until_idle=True)
    assert join_calls == [([("1",), ("2",)], [])]
    assert_same_rows(job.read().select("label_id", "outcome"), [(1, "fn"), (2, "tn")])
    stored_df = job.decisions.table.read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (20, 1)


@pytest.mark.parametrize(
    ("moment", "versions"),
    [(START, [None]), (START, ["1", "2"]), (START.replace(year=1969), ["1"])],
    ids=["copies", "one id on different rows", "too late for the state"],
)
def test_label_join_matches_edge_case_rows_once_after_backlog_replay(
    spark, tmp_path, moment, versions
):
    requests = [
        make_log_row("odd", moment, model_version=version) for version in versions
    ]
    requests += [
        make_log_row("no time", None),
        make_log_row("no id", START) | {"request_id": None},
        make_log_row("waiting", START),
    ]
    labels = [(label_id, "odd", moment, 1) for label_id in (1, 2, 3, None)]
    labels += [
        (4, "odd", None, 1),
        (5, None, START, 1),
        (6, "no time", START, 1),
        (7, "odd", moment, None),
    ]
    log_source = FileStreamSource(spark, tmp_path, "api_log")
    label_source = FileStreamSource(spark, tmp_path, "fraud_labels")
    job = VerdictMatches(spark, tmp_path)
    with setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        job.follow(
            log_source.deliver(requests * 2),
            label_source.deliver(labels * 2),
            until_idle=True,
        )
    force_batch_replay(tmp_path)
    job.follow(
        log_source.deliver([]),
        label_source.deliver([labels[0], (8, "waiting", START, 1)]),
        until_idle=True,
    )
    expected = [
        (8, "1"),
        *((label_id, version) for label_id in (1, 2, 3) for version in versions),
    ]
    assert_same_rows(job.read().select("label_id", "model_version"), expected)


def test_label_join_handles_empty_backlog(spark, tmp_path):
    log_source = FileStreamSource(spark, tmp_path, "api_log")
    label_source = FileStreamSource(spark, tmp_path, "fraud_labels")
    job = VerdictMatches(spark, tmp_path)
    job.follow(log_source.deliver([]), label_source.deliver([]), until_idle=True)
    assert job.read().isEmpty()


def test_label_join_matches_reference_sql_with_out_of_order_input(
    spark, tmp_path, data_dir
):
    for name in ("api_log", "fraud_labels"):
        read_table(spark, data_dir, name).repartition(3).write.parquet(
            get_table_path(tmp_path, name)
        )
    job = VerdictMatches(spark, tmp_path / "job")
    log_stream, label_stream = (
        stream_table(spark, tmp_path, name, files_per_batch=1)
        for name in ("api_log", "fraud_labels")
    )
    job.follow(log_stream, label_stream, until_idle=True)
    assert len(job.matches.folders()) == 3
    job.matches.compact()
    assert_matches_sql(job.read(), LABEL_MATCHES, data_dir)


def test_service_counters_and_drift_window_survive_restarts(spark, tmp_path):
    monitor = RollingMonitor(
        Baseline({"Amount": (10.0, 2.0)}), window=DriftWindow(4, 2)
    )
    source = FileStreamSource(spark, tmp_path, "api_requests")
    request_numbers = iter(range(99))
    for amounts, expected_drift in (
        ([20], None),
        ([20, "x", 8], 5.0),
        ([0], 1.0),
        ([99], 1.0),
    ):
        force_batch_replay(tmp_path, only=1)
        service = MonitoredService(
            spark, tmp_path, make_linear_bundle(intercept=-10.0, amount=1.0), monitor
        )
        requests = [
            (next(request_numbers), START, "a", payload(Amount=amount))
            for amount in amounts
        ]
        service.follow(source.deliver(requests), until_idle=True)
        metrics = {
            (metric, label): value
            for metric, label, value in collect_rows(service.read())
        }
        assert metrics.get(("drift_score", "Amount")) == expected_drift
    assert [
        metrics["requests_total", status] for status in ("success", "validation_error")
    ] == [5, 1]
    assert [
        metrics["predictions_total", predicted_class] for predicted_class in "01"
    ] == [2, 3]
    assert [
        metrics["probability_bucket", bound] for bound in ("0.01", "0.25", "+Inf")
    ] == [1, 2, 5]
    events = [
        json.loads(line)["event"] for (line,) in collect_rows(service.events.read())
    ]
    assert sorted(events) == ["prediction_completed"] * 5 + ["prediction_rejected"]


def test_online_learning_auc_is_close_to_batch_training(spark, tmp_path, data_dir):
    rows = sorted(collect_rows(read_clean_transactions(spark, data_dir)))
    train_rows = rows[:3000]
    holdout_df = make_df(spark, "transactions", rows[3000:])
    source = FileStreamSource(spark, tmp_path, "transactions")
    for start in range(0, 3000, 1000):
        force_batch_replay(tmp_path, only=1)
        learner = OnlineLearner(spark, tmp_path)
        learner.follow(
            source.deliver(
                [*train_rows[start : start + 1000], make_transaction(0, v1=None)]
            ),
            until_idle=True,
        )
    progress = sorted(
        collect_rows(learner.read().select("batch_no", "rows_learned_before", "n_rows"))
    )
    assert (
        progress == [(0, 0, 1000), (1, 1000, 1000), (2, 2000, 1000)]
        and learner.state().seen.rows == 3000
    )

    def compute_holdout_auc(model):
        return roc_auc(
            *zip(
                *collect_rows(
                    model.with_probability(holdout_df).select(
                        "class_label", "fraud_probability"
                    )
                )
            )
        )

    batch_auc = compute_holdout_auc(
        estimators.fit(
            estimators.LOGISTIC_REGRESSION, make_df(spark, "transactions", train_rows)
        )
    )
    assert compute_holdout_auc(load_bundle(spark, learner.model_path).model) > max(
        0.8, batch_auc - 0.02
    )


def test_online_learning_handles_empty_and_single_class_batches(spark):
    def make_batch(*rows):
        return make_df(
            spark,
            "transactions",
            [make_transaction(n, label, v1=v1) for n, (label, v1) in enumerate(rows)],
        )

    assert online.learn(None, make_batch()) is None
    single_class_state = online.learn(None, make_batch(*[(0, -1.0)] * 20))
    assert (
        np.isfinite(single_class_state.coefficients).all()
        and online.learn(single_class_state, make_batch()) is single_class_state
    )
    two_class_df = make_batch(*[(0, -1.0), (1, 1.0)] * 10)
    scored_df = online.learn(
        single_class_state, two_class_df, retention=0.5
    ).linear.with_probability(two_class_df)
    assert scored_df.filter("(fraud_probability >= 0.5) != (class_label = 1)").isEmpty()


def test_online_learning_fits_outlier_batch_or_reports_failure(spark, tmp_path):
    def make_batch(outlier):
        inliers = [
            make_transaction(n, n % 2, v4=(n % 2 - 0.5) * (n % 7 - 1))
            for n in range(200)
        ]
        return make_df(
            spark,
            "transactions",
            [
                *inliers,
                make_transaction(200, 1, v4=outlier),
                make_transaction(201, 0, v4=-outlier),
            ],
        )

    learner = OnlineLearner(spark, tmp_path)
    for batch_id, outlier in enumerate((1e6, -1e200)):
        learner.add(make_batch(outlier).coalesce(1), batch_id)
    # Rows classified correctly by a wide margin add no loss, so their magnitude does not affect the optimum.
    reference_state = online.learn(None, make_batch(50.0).coalesce(1))
    assert learner.state().coefficients == pytest.approx(
        reference_state.coefficients, abs=1e-3
    )
    assert learner.state().seen.rows == learner.unlearned.read().count() == 202
    assert_same_rows(
        learner.read().selectExpr("batch_no", "fault IS NULL"), [(0, True), (1, False)]
    )
    with pytest.raises(online.NotConverged):
        online.learn(None, make_batch(1.0), max_steps=1)


@pytest.mark.parametrize(
    ("make_job", "table", "row"),
    [
        (CurrentLabels, "fraud_labels", lambda n: (n, str(n), START, 1)),
        (HourlyRollups, "api_log", lambda n: make_log_row(n, START)),
        (
            partial(RollingDrift, monitor=RollingMonitor(Baseline({}))),
            "api_requests",
            lambda n: (n, START, "a", payload()),
        ),
    ],
    ids=["labels", "rollups", "drift"],
)
def test_detects_checkpoint_loss_after_first_batch(
    spark, tmp_path, make_job, table, row
):
    source = FileStreamSource(spark, tmp_path, table)
    make_job(spark, tmp_path).follow(source.deliver([row(1)]), until_idle=True)
    (tmp_path / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="checkpoint lost"):
        make_job(spark, tmp_path).follow(source.deliver([row(2)]), until_idle=True)


def test_handles_late_rows_without_scanning_history(spark, tmp_path, monkeypatch):
    log_source = FileStreamSource(spark, tmp_path, "api_log")
    label_source = FileStreamSource(spark, tmp_path, "fraud_labels")
    job_classes = (CurrentLabels, VerdictMatches, RequestRates)
    labels_job, join_job, rates_job = (
        job_cls(spark, tmp_path / job_cls.__name__) for job_cls in job_classes
    )
    with monkeypatch.context() as patch:
        for method in ("read", "read_partitions"):
            patch.delattr(StoredTable, method)
        for hour in range(3):
            late_request = make_log_row(f"late {hour}", timestamp_at(hours=-6))
            log_stream = log_source.deliver(
                [
                    make_log_row(hour, timestamp_at(hours=hour)),
                    make_log_row(0, START),
                    late_request,
                ]
            )
            labels = [
                (hour, "0", timestamp_at(hours=hour), 1),
                (0, "0", START, 1),
                (10 + hour, f"late {hour + 1}", START, 0),
            ]
            label_stream = label_source.deliver(labels)
            concurrently(
                spark,
                partial(labels_job.follow, label_stream, until_idle=True),
                partial(join_job.follow, log_stream, label_stream, until_idle=True),
                partial(rates_job.follow, log_stream, until_idle=True),
            )
    assert_same_rows(
        join_job.read().select("label_id"), [(0,), (1,), (2,), (10,), (11,)]
    )
    assert collect_rows(labels_job.read().filter("request_id = '0'")) == [
        ("0", 2, timestamp_at(hours=2), 1, 3)
    ]
    assert rates_job.read(15).selectExpr("sum(n_requests)").first()[0] == 6


def test_late_prediction_matches_all_pending_labels(spark, tmp_path):
    log_source = FileStreamSource(spark, tmp_path, "api_log")
    label_source = FileStreamSource(spark, tmp_path, "fraud_labels")
    pending_labels = [
        (10 * count + n, str(count), timestamp_at(minutes=n), 1)
        for count in range(1, 5)
        for n in range(count)
    ]
    job = VerdictMatches(spark, tmp_path)
    job.follow(
        log_source.deliver([]), label_source.deliver(pending_labels), until_idle=True
    )
    predictions = [make_log_row(count, START) for count in range(5)]
    job.follow(
        log_source.deliver(predictions),
        label_source.deliver(pending_labels[:1]),
        until_idle=True,
    )
    assert_same_rows(
        job.read().select("label_id", "request_id"),
        [label[:2] for label in pending_labels],
    )


def test_service_runs_before_model_or_baseline_exists(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "api_requests")
    request_numbers = iter(range(999))

    def run_service(amount):
        service = MonitoredService.from_storage(
            spark, tmp_path, tmp_path / "model", tmp_path / "baseline"
        )
        requests = [
            (next(request_numbers), START, "a", payload(Amount=amount))
            for _ in range(100)
        ]
        service.follow(source.deliver(requests), until_idle=True)
        metrics = {
            (metric, label): value
            for metric, label, value in collect_rows(service.read())
        }
        metric_keys = [
            ("model_loaded", ""),
            ("requests_total", "model_missing"),
            ("requests_total", "success"),
        ]
        return [metrics.get(key) for key in (*metric_keys, ("drift_score", "Amount"))]

    assert run_service(99) == [0, 100, 0, None]
    save_bundle(spark, make_linear_bundle("first"), tmp_path / "model")
    assert run_service(20) == [1, 100, 100, None]
    train_df = make_df(
        spark, "transactions", [make_transaction(n, amount=9.0 + n) for n in range(3)]
    )
    save_baseline(train_df, tmp_path / "baseline")
    assert run_service(10) == [1, 100, 200, 5]
    startup_events = [
        json.loads(line)
        for (line,) in collect_rows(
            StoredTable(spark, tmp_path / "starts", "text").read()
        )
    ]
    assert_same_rows(
        [
            (event["event"], event.get("model_version"), "error" in event)
            for event in startup_events
        ],
        [("model_missing", None, True), *[("model_loaded", "first", False)] * 2],
    )


def test_payload_column_is_pruned_when_model_is_missing(spark, tmp_path):
    make_df(spark, "api_requests", [(1, START, "a", payload())]).write.parquet(
        get_table_path(tmp_path, "api_requests")
    )
    requests_df = read_table(spark, tmp_path, "api_requests")
    rejected_df, scored_df = (
        build_responses(requests_df, bundle, "ids")
        for bundle in (None, make_linear_bundle())
    )
    assert "payload#" in get_executed_plan(
        scored_df
    ) and "payload#" not in get_executed_plan(rejected_df)
    assert sorted(rejected_df.dtypes) == sorted(scored_df.dtypes)


def test_responses_are_cached_before_concurrent_writes(spark, tmp_path, monkeypatch):
    def get_fully_cached_rdd_ids():
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            info.id()
            for info in rdd_infos
            if info.numCachedPartitions() == info.numPartitions()
        }

    def concurrently_spy(session, *tasks):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        new_cache_counts.append(len(get_fully_cached_rdd_ids() - initial_rdd_ids))
        return concurrently(session, *tasks)

    initial_rdd_ids = get_fully_cached_rdd_ids()
    new_cache_counts = []
    monkeypatch.setattr("swipewatch.streaming.service.concurrently", concurrently_spy)
    service = MonitoredService(
        spark, tmp_path, make_linear_bundle(), RollingMonitor(Baseline({}))
    )
    service.add(make_df(spark, "api_requests", [(1, START, "a", payload())]), 0)
    assert new_cache_counts == [1]


def test_service_counts_edge_case_and_empty_batches_with_and_without_model(
    spark, tmp_path, caplog
):
    monitor = RollingMonitor(Baseline({"Amount": (4.0, 2.0)}), window=DriftWindow(4, 2))
    edge_cases = [
        (1, START, "a", None),
        (2, None, None, "junk"),
        *[(3, START, "a", payload())] * 2,
    ]
    model = make_linear_bundle()
    for batch_id, (bundle, requests) in enumerate(
        [
            (None, edge_cases),
            (model, [(9, START, "a", payload())]),
            (model, edge_cases),
            (None, edge_cases),
            (model, []),
        ]
    ):
        service = MonitoredService(spark, tmp_path, bundle, monitor)
        service.add(make_df(spark, "api_requests", requests), batch_id)
    expected_counts = [
        ("model_missing", 503, 8),
        ("validation_error", 422, 2),
        ("success", 200, 3),
    ]
    assert_same_rows(
        service.log.read().groupBy("status", "http_status").count(), expected_counts
    )
    metrics = {
        (metric, label): value for metric, label, value in collect_rows(service.read())
    }
    assert [metrics["requests_total", status] for status, _, _ in expected_counts] == [
        8,
        2,
        3,
    ]
    assert metrics["drift_score", "Amount"] == 3
    assert [message for message in caplog.messages if "out of order" in message] == [
        "Batch 2 has 2 requests that are out of order; they count as they came."
    ]


def test_redrives_dead_letters_from_scoring_stream(spark, tmp_path, data_dir):
    bundle = Catalog.read(spark, data_dir).newest_linear()
    save_bundle(spark, bundle, tmp_path / "model")
    channels = list(
        map(
            MessageFolder,
            (
                get_table_path(data_dir, "txn_messages"),
                f"{tmp_path}/a",
                f"{tmp_path}/b",
            ),
        )
    )
    scoring.score_stream(
        spark, *channels, tmp_path / "model", tmp_path / "checkpoint", until_idle=True
    )
    table = PredictionTable(spark, tmp_path / "predictions")
    dead_letters_df = channels[-1].read(spark)
    table.redrive(dead_letters_df.union(dead_letters_df), bundle, tmp_path / "lost")
    columns = (
        "message_id",
        "coerced_features",
        "amount",
        "fraud_probability",
        "predicted_class",
        "model_version",
    )
    assert_matches_sql(table.read().select(*columns), RECOVERED_DEAD_LETTERS, data_dir)
