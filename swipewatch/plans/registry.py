"""Queries over the training run history and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs.tracking import Registry
from swipewatch.operators import registry, selection
from swipewatch.session import new_workspace_path
from swipewatch.sources.tables import read_table


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def promotion_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tracked candidate against the recall and precision promotion gates."""
    gate_checks_df = selection.with_gate_checks(_read_training_runs(spark, data_dir))
    return gate_checks_df.select(
        "training_id", "model_type", "recall_ok", "precision_ok", "eligible"
    )


def select_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate of each training job and the reason it was selected."""
    best_runs_df = registry.select_best_runs(
        _read_training_runs(spark, data_dir)
    ).withColumnRenamed("model_type", "selected_model")
    return best_runs_df.select(
        "training_id",
        "n_candidates",
        "selected_model",
        "validation_pr_auc",
        "eligible",
        "selection_reason",
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all runs to a new tracking table and return its entries."""
    tracker = Registry(spark, new_workspace_path(spark, "registry"))
    tracker.log_runs(_read_training_runs(spark, data_dir))
    return tracker.entries.read()


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version with the score required for promotion and the resulting champion version."""
    return registry.build_champion_history(
        registry.select_best_runs(_read_training_runs(spark, data_dir))
    ).select(
        "model_name",
        "model_version",
        "training_id",
        "validation_pr_auc",
        "eligible",
        "score_to_beat",
        "promoted",
        "champion_version",
        "message",
    )


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all training jobs in a new registry and return each model version with its run and PR-AUC."""
    versions_df = Registry(spark, new_workspace_path(spark, "registry")).register(
        _read_training_runs(spark, data_dir)
    )
    return versions_df.select(
        "model_name",
        "model_version",
        "model_type",
        "run_id",
        "trained_at",
        "validation_pr_auc",
    )


def register_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all training jobs in a new registry and return each model's latest and champion versions."""
    tracker = Registry(spark, new_workspace_path(spark, "registry"))
    tracker.register(_read_training_runs(spark, data_dir))
    return tracker.aliases.read()
