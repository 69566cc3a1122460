"""Experiment tracking and model registry, backed by three tables in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.models.bundle import Bundle, BundleNotFound, load_bundle
from swipewatch.operators.registry import (
    assign_versions,
    summarize_models,
    unpivot_runs,
    select_best_runs,
)
from swipewatch.settings import PromotionGates
from swipewatch.sources.stored import KeyedTable, StoredTable


class Registry:
    """Model registry. ``entries`` stores the metrics and parameters of all runs, ``versions`` has one row per
    registered run, and ``aliases`` tracks each model's latest and champion versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.entries = StoredTable(spark, f"{path}/entries")
        self.versions = StoredTable(spark, f"{path}/versions")
        self.aliases = KeyedTable(spark, f"{path}/aliases", ["model_name"])

    def log_runs(self, runs_df: DataFrame) -> None:
        """Log run metrics and parameters, skipping runs that are already logged."""
        self.entries.append(
            unpivot_runs(self.entries.unseen(runs_df, ["training_id", "model_type"]))
        )

    def register(
        self, runs_df: DataFrame, gates: PromotionGates = PromotionGates()
    ) -> DataFrame:
        """Register the best run of each new training job, update champion aliases, and return the new versions."""
        return self.record(self.next_versions(runs_df, gates))

    def next_versions(
        self, runs_df: DataFrame, gates: PromotionGates = PromotionGates()
    ) -> DataFrame:
        """Return the versions that registering ``runs_df`` would add, skipping already registered training jobs."""
        best_runs_df = self.versions.unseen(
            select_best_runs(runs_df, gates), ["training_id"]
        )
        return assign_versions(
            best_runs_df,
            summarize_models(self.versions.read()) if self.versions.exists() else None,
        )

    def record(self, versions_df: DataFrame) -> DataFrame:
        """Append the output of ``next_versions`` and upsert any changed aliases.

        Aliases are derived from all stored versions, so the next call recovers from a failure between the two writes.
        """
        appended_df = self.versions.append(versions_df)
        summary_df = summarize_models(self.versions.read())
        self.aliases.upsert(
            summary_df.subtract(self.aliases.read())
            if self.aliases.exists()
            else summary_df
        )
        return appended_df

    def load_champion(self, model_name: str, model_path: str) -> Bundle:
        """Load the champion bundle from ``model_path``. The champion is not necessarily the latest version."""
        if self.aliases.exists():
            alias = (
                self.aliases.read().filter(F.col("model_name") == model_name).first()
            )
            if alias and alias.champion_version is not None:
                return load_bundle(self._spark, model_path, str(alias.champion_version))
        raise BundleNotFound(f"{model_name} has no champion.")
