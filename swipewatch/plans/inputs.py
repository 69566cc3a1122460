"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators.drift import Baseline
from swipewatch.operators.validation import filter_clean_rows
from swipewatch.session import repartition_if_small
from swipewatch.sources.tables import read_table


def read_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions that are valid for training."""
    return filter_clean_rows(read_table(spark, data_dir, "transactions"))


def read_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction messages, repartitioning small inputs so parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "txn_messages"))


def read_captured_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction requests, repartitioning small inputs so parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "api_requests"))


def load_saved_baseline(spark: SparkSession, data_dir: str) -> Baseline:
    """Load the baseline used to detect drift in live inputs."""
    return Baseline.of(read_table(spark, data_dir, "drift_baseline"))
