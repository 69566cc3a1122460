"""Save and load the drift baseline as JSON Lines with ``feature``, ``ref_mean`` and ``ref_std`` fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators.drift import compute_baseline_statistics
from swipewatch.sources.stored import StoredTable


def save_baseline(training_df: DataFrame, path: str) -> None:
    """Compute and save the baseline statistics of the training data, overwriting any existing baseline."""
    StoredTable(training_df.sparkSession, path, "json").replace(
        compute_baseline_statistics(training_df)
    )


def load_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Load the saved baseline. Raises ``FileNotFoundError`` if it does not exist."""
    return StoredTable(spark, path, "json").read()
