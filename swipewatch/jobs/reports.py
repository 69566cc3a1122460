"""Jobs that persist reports and dashboard tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.clock import floor_timestamp
from swipewatch.operators.monitoring import (
    FIVE_MINUTES,
    dashboard,
    compute_interval_measures,
)
from swipewatch.operators.selection import build_comparison_reports, evaluate_candidates
from swipewatch.operators.thresholds import filter_valid_scores
from swipewatch.session import materialize_as_table
from swipewatch.settings import PromotionGates, ThresholdGrid
from swipewatch.sources.stored import KeyedTable, StoredTable


def refresh_dashboard(
    log_df: DataFrame, path: str, new_rows: DataFrame | None = None
) -> DataFrame:
    """Refresh the dashboard at ``path`` from ``log_df``, upserting by interval, and return it.

    Only intervals with ``new_rows`` since the last refresh are recomputed; by default, all are. Running totals are
    derived from the stored measures (one row per interval), and only changed rows are written.
    """
    key = ["interval_start"]
    spark = log_df.sparkSession
    dashboard_table = KeyedTable(spark, path, key)
    measures_table = KeyedTable(spark, f"{path}/measures", key)
    if new_rows is not None and measures_table.exists():
        start_expr = (
            f"unix_seconds({floor_timestamp('logged_at', FIVE_MINUTES)}) AS start"
        )
        changed_intervals = materialize_as_table(
            new_rows.selectExpr(start_expr).distinct(), "intervals"
        )
        min_start, max_start = changed_intervals.selectExpr(
            "coalesce(min(start), 0)", "coalesce(max(start), 0)"
        ).first()
        # The range predicate lets the scan skip files outside the affected time range.
        bounds = (
            F.timestamp_seconds(F.lit(seconds))
            for seconds in (min_start, max_start + FIVE_MINUTES)
        )
        in_range_df = log_df.filter(F.col("logged_at").between(*bounds))
        log_df = in_range_df.selectExpr("*", start_expr).join(
            changed_intervals, "start", "left_semi"
        )
    measures_table.upsert(compute_interval_measures(log_df))
    dashboard_df = dashboard(measures_table.read())
    dashboard_table.upsert(
        dashboard_df.subtract(dashboard_table.read())
        if dashboard_table.exists()
        else dashboard_df
    )
    return dashboard_table.read()


def refresh_dashboard_from_files(
    spark: SparkSession, log_path: str, path: str
) -> DataFrame:
    """Incrementally refresh the dashboard from new or modified files in a Parquet or ``StoredTable`` log."""
    log_table = StoredTable(spark, log_path)
    processed_files = KeyedTable(spark, f"{path}/files", ["path"])
    log_df = (
        log_table.read() if log_table.exists() else spark.read.parquet(str(log_path))
    )
    if not (file_uris := log_df.inputFiles()):
        return refresh_dashboard(log_df, path)
    file_metadata = spark.read.load(list(map(unquote, file_uris)), "binaryFile").select(
        "path", "length", "modificationTime"
    )
    changed_files = materialize_as_table(
        processed_files.unseen(file_metadata, file_metadata.columns), "files"
    )
    changed_paths = changed_files.toArrow()["path"].to_pylist()
    dashboard_df = refresh_dashboard(
        log_df,
        path,
        spark.read.parquet(*changed_paths) if changed_paths else log_df.limit(0),
    )
    processed_files.upsert(changed_files)
    return dashboard_df


def write_trial_reports(
    scores: DataFrame,
    path: str,
    grid: ThresholdGrid = ThresholdGrid(),
    gates: PromotionGates = PromotionGates(),
) -> DataFrame:
    """Write one JSON line per trial with the selected model and all candidate results, and read the reports back.

    Undefined metrics default to 0 in the selected model's summary.
    """
    evaluation = evaluate_candidates(
        filter_valid_scores(scores), ["trial_id"], grid, gates
    )
    summary_metrics = ("validation_pr_auc", "test_precision", "test_recall", "test_f1")
    reports = build_comparison_reports(evaluation, ["trial_id"], gates).selectExpr(
        "trial_id",
        "selected_model",
        "selection_reason",
        "eligible",
        "threshold",
        *(f"coalesce({metric}, 0D) AS {metric}" for metric in summary_metrics),
        "candidates",
    )
    return StoredTable(scores.sparkSession, path, "json").replace(reports)
