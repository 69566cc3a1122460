"""Candidate model evaluation and selection. Selection uses validation data only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.metrics import CONFUSION_COUNTS, RATES, meets_gates
from swipewatch.functions.sql import double, text
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.ranking import compute_ranking_metrics
from swipewatch.operators.thresholds import (
    choose_threshold,
    compute_confusion_at_threshold,
    count_classes_by_level,
)
from swipewatch.session import materialize
from swipewatch.settings import PromotionGates, ThresholdGrid

# Selection reasons, depending on whether the selected candidate passed the promotion gates.
REASON_GATES_PASSED = (
    "highest validation PR-AUC among candidates passing promotion gates"
)
REASON_GATES_FAILED = (
    "highest validation PR-AUC; no candidate passed all promotion gates"
)

HELD_OUT_SPLITS = ("validation", "test")
RESULT_COLUMNS = ("n_rows", *CONFUSION_COUNTS, *RATES, "roc_auc", "pr_auc")

# Summation order causes floating-point differences of about this size, which must not affect selection.
_PR_AUC_TOLERANCE = 1e-12


def with_gate_checks(
    candidates: DataFrame, gates: PromotionGates = PromotionGates()
) -> DataFrame:
    """Add ``recall_ok``, ``precision_ok`` and ``eligible``, which is true when both checks pass."""
    return with_sql_columns(
        candidates,
        recall_ok=f"validation_recall >= {double(gates.min_recall)}",
        precision_ok=f"validation_precision >= {double(gates.min_precision)}",
        eligible=meets_gates(gates, "validation_recall", "validation_precision"),
    )


def select_best_candidates(
    candidates: DataFrame,
    keys: Sequence[str],
    gates: PromotionGates = PromotionGates(),
    pr_auc_noise: float = 0.0,
    agg_exprs: Sequence[str] = ("count(*) AS n_candidates",),
) -> DataFrame:
    """Return the best candidate per group, with ``eligible``, ``selection_reason`` and the group-level ``agg_exprs``.

    Candidates are ranked by gate eligibility, then validation PR-AUC, F1 and recall, with ascending ``model_type`` as
    the final tiebreaker. A PR-AUC within ``pr_auc_noise`` of the best is treated as a tie.
    """
    non_key_columns = ", ".join(
        column for column in candidates.columns if column not in keys
    )
    ranked = with_sql_columns(
        with_gate_checks(candidates, gates), _merit="coalesce(validation_pr_auc, 0D)"
    )
    if pr_auc_noise:
        best_pr_auc = F.max("_merit").over(Window.partitionBy(*keys, "eligible"))
        ranked = ranked.withColumn(
            "_merit", (best_pr_auc - F.col("_merit") <= pr_auc_noise).cast("double")
        )
    sort_key = (
        "struct(NOT eligible, -_merit, -validation_f1, -validation_recall, model_type)"
    )
    best_candidates = aggregate(
        ranked,
        keys,
        *agg_exprs,
        f"min_by(struct({non_key_columns}, eligible), {sort_key}) AS winner",
    )
    reason_sql = f"if(winner.eligible, {text(REASON_GATES_PASSED)}, {text(REASON_GATES_FAILED)}) AS selection_reason"
    return best_candidates.selectExpr("*", "winner.*", reason_sql).drop("winner")


def evaluate_candidates(
    scores: DataFrame,
    keys: Sequence[str],
    grid: ThresholdGrid = ThresholdGrid(),
    gates: PromotionGates = PromotionGates(),
) -> DataFrame:
    """Tune each candidate's threshold on its validation split, then evaluate every split at that threshold.

    ``keys`` identify a comparison group. Returns one row per group, ``model_type`` and ``split_name``. Candidates
    without validation rows are excluded.
    """
    candidate_keys = [*keys, "model_type"]
    split_keys = [*candidate_keys, "split_name"]
    level_counts = materialize(count_classes_by_level(scores, split_keys, grid))
    thresholds = choose_threshold(
        level_counts.filter("split_name = 'validation'"), candidate_keys, grid, gates
    )
    results = compute_confusion_at_threshold(
        level_counts, split_keys, thresholds, candidate_keys
    ).join(compute_ranking_metrics(scores, split_keys), split_keys)
    return results.select(*split_keys, "threshold", *RESULT_COLUMNS)


def pivot_candidate_metrics(evaluation: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot ``evaluate_candidates`` output to one row per candidate, with columns like ``validation_f1`` and ``test_tp``."""
    pivot_exprs = (
        f"max(if(split_name = '{split}', {column}, NULL)) AS {split}_{column}"
        for split in HELD_OUT_SPLITS
        for column in RESULT_COLUMNS
    )
    return aggregate(evaluation, [*keys, "model_type", "threshold"], *pivot_exprs)


def build_comparison_reports(
    evaluation: DataFrame, keys: Sequence[str], gates: PromotionGates = PromotionGates()
) -> DataFrame:
    """Return each group's selected model, selection reason and metrics, with every model's metrics in ``candidates``."""
    candidates = pivot_candidate_metrics(evaluation.repartition(*keys), keys)
    split_structs = (
        f"struct({', '.join(f'{split}_{column} AS {column}' for column in RESULT_COLUMNS)}) AS {split}"
        for split in HELD_OUT_SPLITS
    )
    all_candidates_sql = f"sort_array(collect_list(struct(model_type, threshold, {', '.join(split_structs)}))) AS candidates"
    best_candidates = select_best_candidates(
        candidates, keys, gates, _PR_AUC_TOLERANCE, [all_candidates_sql]
    )
    return best_candidates.withColumnRenamed("model_type", "selected_model")
