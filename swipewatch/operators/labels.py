"""Ground-truth labels (verdicts) for logged requests. They arrive late and may duplicate or correct earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swipewatch.functions.clock import HOUR, add_seconds, seconds_between
from swipewatch.functions.metrics import outcome, confusion_counts
from swipewatch.operators.grouping import aggregate
from swipewatch.operators.joins import salted_join
from swipewatch.operators.monitoring import HAS_PREDICTION, LOG_DATE, LOG_HOUR
from swipewatch.operators.thresholds import with_rates
from swipewatch.schema import LABEL
from swipewatch.session import materialize
from swipewatch.settings import PromotionGates

HAS_VALID_LABEL = f"{LABEL} IN (0, 1)"

# Maximum delay after a prediction for a verdict to be included in online evaluation.
MAX_DELAY_SECONDS = 72 * HOUR
# Critical value for a two-sided z-test at the 5% significance level.
Z_CRITICAL_VALUE = 1.96


def current_labels(verdicts: DataFrame) -> DataFrame:
    """Return each request's latest verdict, by ``labelled_at`` then ``label_id``, and the sum of ``n_verdicts``.

    The output has the same columns as the input, so calling this again merges stored labels with new verdicts.
    """
    latest_expr = f"max(struct(labelled_at, label_id, {LABEL})) AS latest"
    return aggregate(
        verdicts, ["request_id"], latest_expr, "sum(n_verdicts) AS n_verdicts"
    ).select(
        "request_id",
        "latest.label_id",
        "latest.labelled_at",
        f"latest.{LABEL}",
        "n_verdicts",
    )


def match_verdicts(
    decisions: DataFrame, verdicts: DataFrame, max_delay: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Join verdicts to predictions by request, keeping those labelled within ``max_delay`` seconds after prediction.

    Both inputs must be deduplicated. The join is salted to handle skew from requests with many verdicts.
    """
    within_max_delay = (
        f"labelled_at BETWEEN logged_at AND {add_seconds('logged_at', max_delay)}"
    )
    return (
        salted_join(verdicts, decisions, "request_id", "label_id", "inner")
        .filter(within_max_delay)
        .selectExpr(
            "label_id",
            "request_id",
            "model_version",
            f"{outcome('predicted_class = 1', LABEL)} AS outcome",
            f"{seconds_between('logged_at', 'labelled_at')} AS delay_seconds",
        )
    )


def compute_live_performance(
    log_df: DataFrame, labels_df: DataFrame, gates: PromotionGates = PromotionGates()
) -> DataFrame:
    """Count predictions per model version and day, with confusion counts and rates for the labelled ones."""
    return with_rates(
        _count_outcomes_by_version(log_df, labels_df, LOG_DATE).drop("n_alerts"), gates
    )


def compare_versions(log_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Test each pair of versions that served in the same hours for differences in alert rate, precision and recall.

    Traffic varies over time, so this uses a Mantel-Haenszel test stratified by hour. ``z_score`` is positive when
    ``version_a`` has the higher rate, and null if no hour has both hits and misses.
    """
    metrics_expr = """stack(3, 'alert_rate', n_predictions, n_alerts, 'precision', tp + fp, tp, 'recall', tp + fn, tp)
        AS (metric, trials, hits)"""
    hourly_df = _count_outcomes_by_version(log_df, labels_df, LOG_HOUR).selectExpr(
        "hour_start", metrics_expr, "model_version"
    )
    hourly_df = materialize(hourly_df.filter("trials > 0"))
    left_df, right_df = (
        hourly_df.toDF(
            "hour_start", "metric", f"n_{side}", f"hits_{side}", f"version_{side}"
        )
        for side in "ab"
    )
    pairs_df = left_df.join(right_df, ["hour_start", "metric"]).filter(
        "version_a < version_b"
    )
    variance = "hits * (n - hits) * n_a * n_b / (n * n * (n - 1))"
    test_stats_df = aggregate(
        pairs_df.selectExpr(
            "*", "double(n_a + n_b) AS n", "double(hits_a + hits_b) AS hits"
        ),
        ["version_a", "version_b", "metric"],
        "count(*) AS n_hours",
        *(f"sum(n_{side}) AS n_{side}" for side in "ab"),
        *(f"sum(hits_{side}) / sum(n_{side}) AS rate_{side}" for side in "ab"),
        f"try_divide(sum(hits_a - n_a * hits / n), sqrt(sum({variance}))) AS z_score",
    )
    return test_stats_df.selectExpr(
        "*", f"(abs(z_score) >= {Z_CRITICAL_VALUE}D) IS TRUE AS significant"
    )


def _count_outcomes_by_version(
    log_df: DataFrame, labels_df: DataFrame, period_expr: str
) -> DataFrame:
    """Count predictions and alerts per model version and period, with confusion counts for labelled predictions."""
    # Both sides are deduplicated on the join key alone, so the join reuses their shuffles.
    predictions_df = (
        log_df.filter(f"{HAS_PREDICTION} AND model_version IS NOT NULL")
        .selectExpr("model_version", period_expr, "request_id", "predicted_class")
        .dropDuplicates(["request_id"])
    )
    latest_labels_df = current_labels(
        labels_df.filter(HAS_VALID_LABEL).selectExpr("*", "1L AS n_verdicts")
    )
    return aggregate(
        predictions_df.join(latest_labels_df, "request_id", "left"),
        predictions_df.columns[:2],
        "count(*) AS n_predictions",
        "count_if(predicted_class = 1) AS n_alerts",
        *confusion_counts("predicted_class = 1", LABEL),
    )
