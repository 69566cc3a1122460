"""Streaming prediction service: scores requests, writes audit events, updates metrics and monitors drift."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.histograms import (
    PROBABILITY_BOUNDS,
    bucket_labels,
    cumulative_counts,
)
from swipewatch.functions.sql import array
from swipewatch.models.bundle import Bundle, BundleNotFound, load_bundle
from swipewatch.operators.drift import Baseline, RollingMonitor
from swipewatch.operators.grouping import aggregate
from swipewatch.operators.requests import (
    build_responses,
    to_audit_events,
    to_log_entries,
)
from swipewatch.schema import FEATURES
from swipewatch.session import cached, concurrently, repartition_if_small
from swipewatch.sources.stored import StoredTable
from swipewatch.streaming.drift import RollingDrift
from swipewatch.streaming.running import BATCH_INTERVAL, for_each_batch

_COUNTERS = {
    ("requests_total", "success"): "status = 'success'",
    ("requests_total", "validation_error"): "status = 'validation_error'",
    ("requests_total", "model_missing"): "status = 'model_missing'",
    ("predictions_total", "0"): "predicted_class = 0",
    ("predictions_total", "1"): "predicted_class = 1",
}
_DRIFT_GAUGES = {"drift_score": "mean_shift", "drift_flag": "double(drift_flag)"}
_GAUGES = (*_DRIFT_GAUGES, "model_loaded")


def _metric_sample_expr(metric: str, label_expr: str, value_expr: str) -> str:
    return f"struct('{metric}' AS metric, {label_expr} AS metric_label, double({value_expr}) AS metric_value)"


def _counts(responses_df: DataFrame, model_loaded: bool) -> DataFrame:
    """Compute every counter's increment from the responses, including zeros, plus the ``model_loaded`` gauge."""
    samples = (
        _metric_sample_expr(metric, f"'{label}'", f"count_if({condition})")
        for (metric, label), condition in _COUNTERS.items()
    )
    counters_expr = array(
        [*samples, _metric_sample_expr("model_loaded", "''", str(model_loaded))]
    )
    totals_df = responses_df.selectExpr(
        f"{counters_expr} AS counters",
        f"{cumulative_counts('fraud_probability', PROBABILITY_BOUNDS)} AS buckets",
    )
    bucket_expr = _metric_sample_expr("probability_bucket", "label", "total")
    return totals_df.selectExpr(
        f"inline(concat(counters, zip_with({bucket_labels(PROBABILITY_BOUNDS)}, buckets, (label, total) -> {bucket_expr})))"
    )


class MonitoredService:
    """Scores requests with ``bundle`` and stores a log, audit events, metrics and a ``RollingDrift`` under ``path``.

    The service also runs without a bundle: every request is counted as ``model_missing`` and is not scored later. Each
    startup appends an audit event to ``starts`` that identifies the model or explains why it is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bundle: Bundle | None,
        monitor: RollingMonitor,
        baseline_path: str | None = None,
        model_error: str = "No model was given.",
    ):
        if monitor.keys:
            raise ValueError("The service has one drift monitor for all requests.")
        self.bundle = bundle
        self.drift = RollingDrift(spark, f"{path}/drift", monitor, baseline_path)
        self.events = StoredTable(spark, f"{path}/events", "text")
        self.metrics = StoredTable(spark, f"{path}/metrics")
        self.starts = StoredTable(spark, f"{path}/starts", "text")
        self.log = StoredTable(spark, f"{path}/log")
        self._model_error = model_error
        self._checkpoint = f"{path}/checkpoint"

    @classmethod
    def from_storage(
        cls,
        spark: SparkSession,
        path: str,
        model_path: str,
        baseline_path: str,
        model_version: str | None = None,
    ) -> MonitoredService:
        """Create the service from the currently saved bundle, if any. Any saved baseline is reloaded for each batch."""
        monitor = RollingMonitor(Baseline({}))
        try:
            return cls(
                spark,
                path,
                load_bundle(spark, model_path, model_version),
                monitor,
                baseline_path,
            )
        except BundleNotFound as error:
            return cls(spark, path, None, monitor, baseline_path, str(error))

    @property
    def start_event(self) -> dict:
        """The audit event recorded at startup."""
        if self.bundle is None:
            return {"event": "model_missing", "error": self._model_error}
        return {"event": "model_loaded", **self.bundle.info()}

    def follow(
        self,
        requests_df: DataFrame,
        *,
        until_idle: bool = False,
        interval: str = BATCH_INTERVAL,
    ) -> None:
        """Serve a stream of requests."""
        event_json = json.dumps(
            {**self.start_event, "started_at": datetime.now(UTC).isoformat()},
            sort_keys=True,
        )
        self.starts.append(
            requests_df.sparkSession.range(0, 1, 1, 1).select(
                F.lit(event_json).alias("event_json")
            )
        )
        for_each_batch(requests_df, self.add, self._checkpoint, until_idle, interval)

    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently, parsing each payload at most once."""
        unmonitored_columns = set(FEATURES).difference(self.drift.monitor.columns)
        with cached(
            build_responses(
                repartition_if_small(requests_df), self.bundle, self._checkpoint
            ).drop(*unmonitored_columns)
        ) as responses_df:
            # Write the log first to populate the cache. Executors do not wait for a partition another is computing.
            self.log.append(to_log_entries(responses_df), batch_id)
            concurrently(
                requests_df.sparkSession,
                partial(
                    self.events.append,
                    to_audit_events(to_log_entries(responses_df)),
                    batch_id,
                ),
                partial(self._update_metrics, responses_df, batch_id),
            )

    def _update_metrics(self, responses_df: DataFrame, batch_id: int) -> None:
        # No request succeeds without a model, but Spark would have to scan the cache to find that out.
        successful_df = (
            responses_df.limit(0)
            if self.bundle is None
            else responses_df.filter("status = 'success'")
        )
        drift_df = self.drift.observe(successful_df, batch_id)
        gauges_expr = array(
            _metric_sample_expr(metric, "feature", value_expr)
            for metric, value_expr in _DRIFT_GAUGES.items()
        )
        gauges_df = self.drift.monitor.latest(drift_df).selectExpr(
            f"inline({gauges_expr})"
        )
        metrics_df = _counts(responses_df, self.bundle is not None).unionByName(
            gauges_df
        )
        if self.metrics.exists(batch_id):
            combined_df = metrics_df.selectExpr("*", "true AS is_new").union(
                self.metrics.read(batch_id).selectExpr("*", "false")
            )
            value_expr = f"if(metric IN {_GAUGES}, max_by(metric_value, is_new), sum(metric_value))"
            metrics_df = aggregate(
                combined_df, ["metric", "metric_label"], f"{value_expr} AS metric_value"
            )
        self.metrics.replace(metrics_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current value of every counter and gauge."""
        return self.metrics.read()
