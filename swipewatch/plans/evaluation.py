"""Queries that compare candidate models by their scores on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.metrics import CONFUSION_COUNTS
from swipewatch.jobs.reports import write_trial_reports
from swipewatch.operators import ranking, selection, thresholds
from swipewatch.session import new_workspace_path
from swipewatch.sources.tables import read_table

_CANDIDATE_KEYS = ("trial_id", "model_type")
_SPLIT_KEYS = (*_CANDIDATE_KEYS, "split_name")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.filter_valid_scores(
        read_table(spark, data_dir, "candidate_scores")
    )


def _count_validation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.count_classes_by_level(
        _read_valid_scores(spark, data_dir).filter("split_name = 'validation'"),
        _CANDIDATE_KEYS,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per candidate and split at the default threshold."""
    return thresholds.compute_confusion_matrix(
        _read_valid_scores(spark, data_dir), _SPLIT_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's validation metrics at every threshold in the grid."""
    return thresholds.sweep_thresholds(
        _count_validation_levels(spark, data_dir), _CANDIDATE_KEYS
    )


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each candidate's best threshold on validation data, with and without the quality gates."""
    return thresholds.choose_threshold(
        _count_validation_levels(spark, data_dir), _CANDIDATE_KEYS
    ).drop(*CONFUSION_COUNTS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per candidate and split."""
    return ranking.compute_ranking_metrics(
        _read_valid_scores(spark, data_dir), _SPLIT_KEYS
    ).select(*_SPLIT_KEYS, "n_fraud", "n_legit", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision (step-wise PR-AUC) per candidate and split."""
    return ranking.compute_ranking_metrics(
        _read_valid_scores(spark, data_dir), _SPLIT_KEYS
    ).select(*_SPLIT_KEYS, "n_rows", "n_fraud", "pr_auc")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.005 and PR-AUC within 0.01 per candidate and split, without sorting the scores."""
    return ranking.estimate_ranking_metrics(
        _read_valid_scores(spark, data_dir), _SPLIT_KEYS
    ).drop("n_legit")


def evaluate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics per candidate and split at the threshold tuned on the candidate's validation data."""
    return selection.evaluate_candidates(
        _read_valid_scores(spark, data_dir), ["trial_id"]
    ).drop("n_rows")


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trial's report and return the selected model, its test metrics and the selection reason."""
    reports_df = write_trial_reports(
        read_table(spark, data_dir, "candidate_scores"),
        new_workspace_path(spark, "reports"),
    )
    return reports_df.drop("candidates")
