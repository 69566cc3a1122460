"""Queries that run a streaming job until all available input is processed and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.metrics import outcome
from swipewatch.jobs.datasets import publish_transactions
from swipewatch.models.bundle import Bundle, save_bundle
from swipewatch.models.catalog import Catalog
from swipewatch.operators import messages
from swipewatch.operators.drift import RollingMonitor
from swipewatch.operators.grouping import aggregate
from swipewatch.plans.drift import REPLICA_KEYS, SHIFT_COLUMNS
from swipewatch.plans.inputs import load_saved_baseline
from swipewatch.schema import LABEL, TXN_ID
from swipewatch.session import new_workspace_path
from swipewatch.sources.channels import MessageFolder
from swipewatch.sources.tables import read_table, stream_table, get_table_path
from swipewatch.streaming.drift import HourlyDrift, RollingDrift
from swipewatch.streaming.labels import CurrentLabels, VerdictMatches
from swipewatch.streaming.metrics import Latencies, RequestRates
from swipewatch.streaming.scoring import audit_predictions, read_audit, score_stream
from swipewatch.streaming.service import MonitoredService

_PREDICTION_COLUMNS = ("fraud_probability", "predicted_class", "model_version")


def _get_message_source(data_dir: str) -> MessageFolder:
    return MessageFolder(get_table_path(data_dir, "txn_messages"))


def _run_scoring_stream(
    spark: SparkSession, source: MessageFolder, bundle: Bundle, strict: bool = False
) -> DataFrame:
    workspace_dir = new_workspace_path(spark, "scoring")
    model_path = f"{workspace_dir}/model"
    prediction_sink = MessageFolder(f"{workspace_dir}/predictions")
    dead_letter_sink = MessageFolder(f"{workspace_dir}/dead-letters")
    save_bundle(spark, bundle, model_path)
    score_stream(
        spark,
        source,
        prediction_sink,
        dead_letter_sink,
        model_path,
        f"{workspace_dir}/checkpoint",
        strict=strict,
        until_idle=True,
    )
    return messages.union_routed_outputs(
        prediction_sink.read(spark), dead_letter_sink.read(spark)
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with the latest linear model and return one prediction or dead letter per message."""
    routed_df = _run_scoring_stream(
        spark,
        _get_message_source(data_dir),
        Catalog.read(spark, data_dir).newest_linear(),
    )
    return routed_df.select(
        "message_id",
        "route",
        "time_s",
        "amount",
        *_PREDICTION_COLUMNS,
        "reason",
        "source_payload",
    )


def stream_strict_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream using the request service's validation rules."""
    bundle = Catalog.read(spark, data_dir).newest_linear()
    routed_df = _run_scoring_stream(
        spark, _get_message_source(data_dir), bundle, strict=True
    )
    return routed_df.select(
        "message_id", "route", "reason", "fraud_probability", "predicted_class"
    )


def stream_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with the latest forest model and return the predictions."""
    routed_df = _run_scoring_stream(
        spark,
        _get_message_source(data_dir),
        Catalog.read(spark, data_dir).newest_forest(),
    )
    return routed_df.filter("route = 'prediction'").select(
        "message_id", *_PREDICTION_COLUMNS
    )


def replay_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical transactions through the publisher and stream scorer, and compare outputs with labels."""
    channel = MessageFolder(new_workspace_path(spark, "messages"))
    publish_transactions(spark, get_table_path(data_dir, "transactions"), channel)
    routed_df = _run_scoring_stream(
        spark, channel, Catalog.read(spark, data_dir).newest_linear()
    )
    labels_df = read_table(spark, data_dir, "transactions").selectExpr(
        f"{TXN_ID} AS message_id", LABEL
    )
    outcome_expr = f"if(route = 'dead_letter', route, coalesce({outcome('predicted_class = 1', LABEL)}, 'unlabelled'))"
    return aggregate(
        routed_df.join(labels_df, "message_id"),
        [f"{outcome_expr} AS outcome"],
        "count(*) AS n_messages",
        "avg(fraud_probability) AS mean_probability",
    )


def stream_prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write streaming predictions to an audit directory and return their hourly reconciliation."""
    workspace_dir = new_workspace_path(spark, "prediction-audit")
    model_path = f"{workspace_dir}/model"
    audit_path = f"{workspace_dir}/predictions"
    save_bundle(spark, Catalog.read(spark, data_dir).newest_linear(), model_path)
    audit_predictions(
        spark,
        _get_message_source(data_dir),
        audit_path,
        model_path,
        f"{workspace_dir}/checkpoint",
        until_idle=True,
    )
    return messages.compute_hourly_reconciliation(read_audit(spark, audit_path))


def serve_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the service's counters, histogram and drift gauges."""
    bundle = Catalog.read(spark, data_dir).newest_linear()
    monitor = RollingMonitor(load_saved_baseline(spark, data_dir))
    service = MonitoredService(
        spark, new_workspace_path(spark, "service"), bundle, monitor
    )
    service.follow(stream_table(spark, data_dir, "api_requests"), until_idle=True)
    return service.read().filter(
        "metric != 'model_loaded' AND metric_label != 'model_missing'"
    )


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a drift monitor per replica on the request stream and return the results for every window."""
    job = RollingDrift(
        spark,
        new_workspace_path(spark, "drift"),
        RollingMonitor(load_saved_baseline(spark, data_dir), REPLICA_KEYS),
    )
    job.follow(stream_table(spark, data_dir, "api_requests"), until_idle=True)
    return job.read().select(
        "replica_name", "observation_no", "feature", *SHIFT_COLUMNS
    )


def stream_hourly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly drift report incrementally from the request stream and return it."""
    job = HourlyDrift(
        spark,
        new_workspace_path(spark, "hourly-drift"),
        load_saved_baseline(spark, data_dir),
    )
    job.follow(stream_table(spark, data_dir, "api_requests"), until_idle=True)
    return job.read()


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the log stream and return requests per second over a one-minute sliding window."""
    job = RequestRates(spark, new_workspace_path(spark, "request-rates"))
    job.follow(stream_table(spark, data_dir, "api_log"), until_idle=True)
    return job.read()


def stream_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the log stream and return p95 latency over a five-minute sliding window."""
    job = Latencies(spark, new_workspace_path(spark, "latencies"))
    job.follow(stream_table(spark, data_dir, "api_log"), until_idle=True)
    return job.read()


def upsert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from the label stream and return the latest label for each request."""
    job = CurrentLabels(spark, new_workspace_path(spark, "labels"))
    job.follow(stream_table(spark, data_dir, "fraud_labels"), until_idle=True)
    return job.read()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log and label streams and return the labels that arrived within 72 hours of the prediction."""
    job = VerdictMatches(spark, new_workspace_path(spark, "matches"))
    job.follow(
        stream_table(spark, data_dir, "api_log"),
        stream_table(spark, data_dir, "fraud_labels"),
        until_idle=True,
    )
    return job.read()
