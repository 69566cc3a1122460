"""Monitoring queries over the API log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.histograms import LATENCY_BOUNDS, PROBABILITY_BOUNDS
from swipewatch.jobs.reports import refresh_dashboard
from swipewatch.operators import labels, lineage, monitoring
from swipewatch.session import new_workspace_path
from swipewatch.sources.tables import read_table


def _read_api_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_log")


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table of five-minute aggregates."""
    return refresh_dashboard(
        _read_api_log(spark, data_dir), new_workspace_path(spark, "dashboard")
    )


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by endpoint and status."""
    return monitoring.count_requests(_read_api_log(spark, data_dir))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by error type."""
    return monitoring.count_errors(_read_api_log(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of fraud and legitimate predictions at each metrics scrape."""
    return monitoring.count_predicted_classes(_read_api_log(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of predicted probabilities."""
    return monitoring.compute_histogram(
        _read_api_log(spark, data_dir), "fraud_probability", PROBABILITY_BOUNDS
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative latency histogram for each replica."""
    return monitoring.compute_histogram(
        _read_api_log(spark, data_dir),
        "latency_seconds",
        LATENCY_BOUNDS,
        ["replica_name"],
    )


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by endpoint and status over a one-minute sliding window of the stored log."""
    return monitoring.compute_request_rate(_read_api_log(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per second by error type over a five-minute sliding window."""
    return monitoring.compute_error_rate(_read_api_log(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency over a five-minute sliding window from histogram buckets, as the dashboard does."""
    return monitoring.estimate_latency_percentile(_read_api_log(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per hour and model version."""
    return monitoring.estimate_hourly_latency_quantiles(_read_api_log(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected requests by day and reason to help identify faulty clients."""
    return monitoring.summarize_rejections(_read_api_log(spark, data_dir))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its model, training run and dataset."""
    return lineage.build_prediction_lineage(
        _read_api_log(spark, data_dir), read_table(spark, data_dir, "model_bundles")
    )


def model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model versions served by each replica, with start and end times."""
    return lineage.build_rollout_history(_read_api_log(spark, data_dir))


def model_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when each replica had no model loaded and count the requests rejected as a result."""
    return lineage.find_model_outages(_read_api_log(spark, data_dir))


def stale_model_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the traffic each replica served with a stale model."""
    return lineage.summarize_stale_traffic(
        _read_api_log(spark, data_dir), read_table(spark, data_dir, "model_bundles")
    )


def live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision and recall per served model version from the labels received so far."""
    return labels.compute_live_performance(
        _read_api_log(spark, data_dir), read_table(spark, data_dir, "fraud_labels")
    )


def ab_test_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether model versions served in the same hours differ in alert rate, precision or recall."""
    return labels.compare_versions(
        _read_api_log(spark, data_dir), read_table(spark, data_dir, "fraud_labels")
    )
