"""Queries for detecting drift between live traffic and the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.clock import HOUR, floor_timestamp, to_utc_date
from swipewatch.jobs.baselines import load_baseline, save_baseline
from swipewatch.operators import drift, monitoring
from swipewatch.operators.profiling import estimate_quantiles
from swipewatch.operators.requests import get_accepted_requests, validate_payloads
from swipewatch.plans.inputs import (
    read_captured_requests,
    read_clean_transactions,
    load_saved_baseline,
)
from swipewatch.schema import NAME_TO_COLUMN, MONITORED_NAMES
from swipewatch.session import materialize, new_workspace_path
from swipewatch.sources.tables import read_table

REPLICA_KEYS = ("replica_name",)
SHIFT_COLUMNS = ("window_size", "current_mean", "ref_mean", "mean_shift", "drift_flag")


def _read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_accepted_requests(read_captured_requests(spark, data_dir))


def _replay_requests(
    spark: SparkSession, data_dir: str, group_keys: tuple[str, ...] = ()
) -> tuple[drift.RollingMonitor, DataFrame]:
    """Return a rolling drift monitor and its window panes over all captured requests, parsing each request once."""
    monitor = drift.RollingMonitor(load_saved_baseline(spark, data_dir), group_keys)
    return monitor, monitor.panes(
        materialize(monitor.observations(_read_accepted_requests(spark, data_dir)))
    )


def reference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the drift baseline of the clean transactions and read it back."""
    path = new_workspace_path(spark, "baseline")
    save_baseline(read_clean_transactions(spark, data_dir), path)
    return load_baseline(spark, path)


def mean_shift_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored feature's mean shift from the baseline over all accepted requests."""
    return drift.mean_shift(
        _read_accepted_requests(spark, data_dir), load_saved_baseline(spark, data_dir)
    )


def rolling_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rolling drift calculation from a single monitor shared by all replicas."""
    monitor, panes_df = _replay_requests(spark, data_dir)
    return monitor.calculations(panes_df).select(
        "observation_no", "feature", "request_no", *SHIFT_COLUMNS
    )


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the shared monitor continuously flagged a feature for drift."""
    monitor, panes_df = _replay_requests(spark, data_dir)
    return monitor.episodes(monitor.calculations(panes_df))


def drift_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest drift score and flag per feature, monitoring each replica separately."""
    monitor, panes_df = _replay_requests(spark, data_dir, REPLICA_KEYS)
    return monitor.latest(monitor.calculations(panes_df)).selectExpr(
        "replica_name",
        "feature",
        "observation_no",
        "mean_shift AS drift_score",
        "int(drift_flag) AS drift_flag",
    )


def drift_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's current drift window size and latest drift results."""
    monitor = drift.RollingMonitor(load_saved_baseline(spark, data_dir), REPLICA_KEYS)
    return monitor.snapshot(validate_payloads(read_captured_requests(spark, data_dir)))


def amount_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly Kolmogorov-Smirnov distance between live and training amounts."""
    live_df = _read_accepted_requests(spark, data_dir).selectExpr(
        f"{floor_timestamp('received_at', HOUR)} AS hour_start", "amount"
    )
    return drift.compute_distribution_shift(
        live_df, read_clean_transactions(spark, data_dir), "amount", "hour_start"
    )


def fraud_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly alert rate with the fraud rate in the training data."""
    return monitoring.compute_fraud_rate_shift(
        read_table(spark, data_dir, "api_log"), read_clean_transactions(spark, data_dir)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of each monitored feature."""
    stack_args = ", ".join(
        f"'{name}', {NAME_TO_COLUMN[name]}" for name in MONITORED_NAMES
    )
    unpivoted_df = _read_accepted_requests(spark, data_dir).selectExpr(
        f"{to_utc_date('received_at')} AS request_date",
        f"stack({len(MONITORED_NAMES)}, {stack_args}) AS (feature, value)",
    )
    return estimate_quantiles(
        unpivoted_df, ["request_date", "feature"], "value", "n_rows"
    )
