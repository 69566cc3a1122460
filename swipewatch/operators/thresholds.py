"""Confusion matrices and alert threshold tuning.

The input has grouping columns, ``class_label`` (0 or 1) and ``score``. Instead of being compared with every threshold,
each row is bucketed by *level*: the number of thresholds at or below its score. Counting by level leaves at most
``grid.size + 1`` rows per group before the shuffle, and all metrics are derived from these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.metrics import (
    CONFUSION_COUNTS,
    RATES,
    meets_gates,
    confusion_counts,
)
from swipewatch.functions.sql import array, double
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.ordered import with_bucket
from swipewatch.schema import LABEL
from swipewatch.settings import DEFAULT_THRESHOLD, PromotionGates, ThresholdGrid

CLASS_COUNTS = (f"sum({LABEL}) AS frauds", f"sum(1 - {LABEL}) AS legits")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score between 0 and 1."""
    return scores.filter(f"{LABEL} IN (0, 1) AND score BETWEEN 0D AND 1D")


def with_rates(counts: DataFrame, gates: PromotionGates | None = None) -> DataFrame:
    """Add precision, recall and F1 to confusion counts, plus an ``eligible`` flag if ``gates`` is given."""
    metrics = with_sql_columns(counts, **RATES)
    return with_sql_columns(metrics, eligible=meets_gates(gates)) if gates else metrics


def compute_confusion_matrix(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    gates: PromotionGates | None = None,
) -> DataFrame:
    """Compute confusion counts and rates per group, treating scores at or above ``threshold`` as alerts."""
    return with_rates(
        aggregate(
            scores, keys, *confusion_counts(f"score >= {double(threshold)}", LABEL)
        ),
        gates,
    )


def count_classes_by_level(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Count ``frauds`` and ``legits`` per group and ``level``."""
    return aggregate(
        with_bucket(scores, "score", grid.points, "level"),
        [*keys, "level"],
        *CLASS_COUNTS,
    )


def _compute_plateau_metrics(
    level_counts: DataFrame,
    keys: Sequence[str],
    grid: ThresholdGrid,
    gates: PromotionGates,
) -> DataFrame:
    """Compute metrics for each grid interval, ``grid_index`` to ``last_index``, over which the counts are constant."""
    level_window = Window.partitionBy(*keys).orderBy("level")
    group_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = level_counts.select(
        *keys,
        "level",
        F.lag("level").over(level_window).isNull().alias("is_lowest"),
        F.lead("level", 1, grid.size).over(level_window).alias("next_level"),
        F.sum("frauds").over(level_window).alias("missed"),
        F.sum("legits").over(level_window).alias("cleared"),
        F.sum("frauds").over(group_window).alias("n_fraud"),
        F.sum("legits").over(group_window).alias("n_legit"),
    )
    # A row is an alert only at grid indexes below its level. Below the lowest level, every row is an alert.
    intervals_sql = """inline(array(
        struct(level AS grid_index, next_level - 1 AS last_index, cleared AS tn, missed AS fn),
        struct(0 AS grid_index, if(is_lowest, level, 0) - 1 AS last_index, 0L AS tn, 0L AS fn)))"""
    plateaus = totals.selectExpr(*keys, "n_fraud", "n_legit", intervals_sql).filter(
        "grid_index <= last_index"
    )
    return with_rates(
        with_sql_columns(plateaus, fp="n_legit - tn", tp="n_fraud - fn"), gates
    )


def _threshold_at(index: str, grid: ThresholdGrid) -> str:
    return f"{array(map(double, grid.points))}[{index}]"


def sweep_thresholds(
    level_counts: DataFrame,
    keys: Sequence[str],
    grid: ThresholdGrid = ThresholdGrid(),
    gates: PromotionGates = PromotionGates(),
) -> DataFrame:
    """Compute confusion counts, rates and eligibility at every grid threshold from ``count_classes_by_level`` output."""
    grid_metrics = with_sql_columns(
        _compute_plateau_metrics(level_counts, keys, grid, gates),
        grid_index="explode(sequence(grid_index, last_index))",
    )
    threshold_sql = f"{_threshold_at('grid_index', grid)} AS threshold"
    return grid_metrics.selectExpr(
        *keys, "grid_index", threshold_sql, *CONFUSION_COUNTS, *RATES, "eligible"
    )


def choose_threshold(
    level_counts: DataFrame,
    keys: Sequence[str],
    grid: ThresholdGrid = ThresholdGrid(),
    gates: PromotionGates = PromotionGates(),
) -> DataFrame:
    """Select each group's best threshold by eligibility, then F1, recall and precision, preferring the lowest on ties.

    ``ungated_threshold`` is the threshold that would be selected without the gates.
    """
    sort_fields = "f1, recall, precision, -grid_index AS earliness, grid_index"
    best_thresholds = aggregate(
        _compute_plateau_metrics(level_counts, keys, grid, gates),
        keys,
        f"max(struct(eligible, {sort_fields}, {', '.join(CONFUSION_COUNTS)})) AS best",
        f"max(struct({sort_fields})) AS ungated",
    )
    return best_thresholds.filter("best IS NOT NULL").selectExpr(
        *keys,
        "best.grid_index",
        f"{_threshold_at('best.grid_index', grid)} AS threshold",
        *(f"best.{column}" for column in (*CONFUSION_COUNTS, *RATES, "eligible")),
        f"{_threshold_at('ungated.grid_index', grid)} AS ungated_threshold",
    )


def level_confusion_sql(alert_condition: str) -> list[str]:
    """Return SQL aggregates for the confusion counts over ``count_classes_by_level`` output, given an alert condition."""
    return [
        f"sum(if({alert_condition}, 0, legits)) AS tn",
        f"sum(if({alert_condition}, legits, 0)) AS fp",
        f"sum(if({alert_condition}, 0, frauds)) AS fn",
        f"sum(if({alert_condition}, frauds, 0)) AS tp",
    ]


def compute_confusion_at_threshold(
    level_counts: DataFrame,
    keys: Sequence[str],
    thresholds: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Compute confusion counts and rates per group, looking up each threshold in ``thresholds`` by ``join_keys``."""
    joined = level_counts.join(
        thresholds.select(*join_keys, "grid_index", "threshold"), list(join_keys)
    )
    return with_rates(
        aggregate(
            joined, [*keys, "threshold"], *level_confusion_sql("level > grid_index")
        )
    )
