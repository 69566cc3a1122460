"""Threshold-independent ranking metrics: ROC-AUC and PR-AUC.

ROC-AUC is the fraction of (fraud, legitimate) pairs in which the fraud scores higher, with ties counted as half. PR-AUC
is step-wise average precision: the mean, over fraud rows, of the precision with that row's score as the threshold.
MLlib's ``areaUnderPR`` interpolates, so its results differ, and its evaluators handle only one group at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.sql import double
from swipewatch.operators.grouping import aggregate
from swipewatch.operators.ordered import (
    assign_blocks_by_quantile,
    with_preceding_aggregates,
)
from swipewatch.operators.thresholds import CLASS_COUNTS
from swipewatch.schema import LABEL
from swipewatch.session import materialize

# Bins have equal width in log-odds, so they are narrowest near 0 and 1, where scores cluster. There are at most 5,121.
_BINS_PER_LOG_ODDS, _MAX_LOG_ODDS = 64, 40
_MAX_BROADCAST_BYTES = 32 << 20

_PAIRS = "(double(sum(frauds)) * sum(legits))"
# Mann-Whitney U statistic: the sum of the frauds' descending mid-ranks, minus the contribution of fraud-fraud pairs.
_MISORDERED_PAIRS = "(sum(frauds * (frauds_above + legits_above + (frauds + legits) / 2)) - pow(sum(frauds), 2) / 2)"
_COUNT_AND_ROC_MEASURES = (
    "sum(frauds + legits) AS n_rows",
    "sum(frauds) AS n_fraud",
    "sum(legits) AS n_legit",
    f"try_divide({_PAIRS} - {_MISORDERED_PAIRS}, {_PAIRS}) AS roc_auc",
)


def _precision_sql(fraud_count: str, legit_count: str) -> str:
    """Return SQL for the precision over all rows above a score or bin, plus the given counts from within it."""
    return f"try_divide(frauds_above + {fraud_count}, frauds_above + legits_above + {fraud_count} + {legit_count})"


def compute_ranking_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_fraud``, ``n_legit`` and exact ``roc_auc`` and ``pr_auc`` (null if undefined) per group.

    Tied scores are aggregated before the shuffle, and each group is range-partitioned by score across tasks.
    ``scores`` is scanned three times; two of those scans read only the score column.
    """
    score_counts = aggregate(scores, [*keys, "score"], *CLASS_COUNTS)
    ranked = with_preceding_aggregates(
        assign_blocks_by_quantile(score_counts, "score", like=scores),
        keys,
        ["score"],
        sums={"frauds_above": "frauds", "legits_above": "legits"},
        descending=True,
    )
    average_precision = f"try_divide(sum(frauds * {_precision_sql('frauds', 'legits')}), sum(frauds)) AS pr_auc"
    return aggregate(ranked, keys, *_COUNT_AND_ROC_MEASURES, average_precision)


def estimate_ranking_metrics(
    scores: DataFrame,
    keys: Sequence[str],
    max_roc_error: float = 0.005,
    max_pr_error: float = 0.01,
) -> DataFrame:
    """Approximate ``compute_ranking_metrics`` within absolute error bounds, in one pass that shuffles only histograms.

    The error is bounded by the best- and worst-case ordering within each bin. Groups whose bound exceeds the tolerance,
    because they are very small or their scores cluster in a few bins, fall back to the exact computation.
    """
    log_odds = (
        f"coalesce(ln(try_divide(score, 1 - score)), (2 * score - 1) * {_MAX_LOG_ODDS})"
    )
    bin_no = f"floor(greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, {log_odds})) * {_BINS_PER_LOG_ODDS}) AS bin_no"
    higher_bins_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("bin_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bins = aggregate(
        scores, [*keys, bin_no], *CLASS_COUNTS, "min(score) < max(score) AS mixed"
    ).withColumns(
        {
            f"{column}_above": F.coalesce(
                F.sum(column).over(higher_bins_window), F.lit(0)
            )
            for column in ("frauds", "legits")
        }
    )
    exact_precision = _precision_sql("frauds", "legits")
    max_precision = f"if(mixed, {_precision_sql('frauds', '0')}, {exact_precision})"
    min_precision = f"if(mixed, {_precision_sql('1', 'legits')}, {exact_precision})"
    estimates = materialize(
        aggregate(
            bins,
            keys,
            *_COUNT_AND_ROC_MEASURES,
            f"try_divide(sum(frauds * ({max_precision} + {min_precision}) / 2), sum(frauds)) AS pr_auc",
            f"""sum(if(mixed, frauds / 2 * legits, 0D)) > {double(max_roc_error)} * {_PAIRS}
                OR coalesce(sum(frauds * ({max_precision} - {min_precision}) / 2), 0D) > {double(max_pr_error)} * sum(frauds) AS doubtful""",
        )
    )
    within_tolerance = estimates.filter("NOT doubtful").drop("doubtful")
    fallback_keys = estimates.filter("doubtful").select(*keys)
    (key_bytes,) = fallback_keys.selectExpr(
        f"sum(octet_length(to_json(struct({', '.join(['0', *keys])}))))"
    ).first()
    if key_bytes is None:
        return within_tolerance
    # Broadcast the fallback keys when they are small enough, to avoid shuffling all scores for the semi join.
    key_lookup = (
        F.broadcast(fallback_keys)
        if key_bytes <= _MAX_BROADCAST_BYTES
        else fallback_keys
    )
    fallback_scores = (
        scores.join(key_lookup, list(keys), "left_semi") if keys else scores
    )
    return within_tolerance.unionByName(
        compute_ranking_metrics(
            materialize(fallback_scores.select(*keys, LABEL, "score")), keys
        )
    )
