"""Backtesting of saved models on current data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.metrics import CONFUSION_COUNTS, RATES, confusion_counts
from swipewatch.functions.sql import array, double
from swipewatch.models.bundle import Bundle
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.ranking import compute_ranking_metrics
from swipewatch.operators.thresholds import (
    choose_threshold,
    count_classes_by_level,
    level_confusion_sql,
    with_rates,
)
from swipewatch.schema import LABEL
from swipewatch.session import materialize, materialize_as_table
from swipewatch.settings import PromotionGates, ThresholdGrid

_METRICS = (*CONFUSION_COUNTS, *RATES)
# Number of models scored in one scan of the transactions; more would make the query plan too large.
_MODELS_PER_SCAN = 16


def backtest(
    clean_df: DataFrame,
    bundles: Iterable[Bundle],
    gates: PromotionGates = PromotionGates(),
) -> DataFrame:
    """Return each model version's confusion counts and rates at its threshold, PR-AUC, and promotion eligibility."""
    empty_df = clean_df.limit(0).selectExpr(
        LABEL, "'' AS model_version", "0D AS score", "false AS alert"
    )
    scored_batches = (
        _score_bundles(clean_df, batch) for batch in batched(bundles, _MODELS_PER_SCAN)
    )
    scored = reduce(DataFrame.unionByName, scored_batches, empty_df)
    counts = with_rates(
        aggregate(scored, ["model_version"], *confusion_counts("alert", LABEL)), gates
    )
    results = counts.join(
        compute_ranking_metrics(scored, ["model_version"]), "model_version"
    )
    return results.select("model_version", *_METRICS, "pr_auc", "eligible")


def _score_bundles(clean_df: DataFrame, bundles: Iterable[Bundle]) -> DataFrame:
    bundles_by_column = {
        f"score_{index}": bundle for index, bundle in enumerate(bundles)
    }
    for name, bundle in bundles_by_column.items():
        clean_df = bundle.model.with_probability(clean_df, name)
    predictions = (
        F.struct(
            F.lit(bundle.model_version).alias("model_version"),
            F.col(name).alias("score"),
            (F.col(name) >= bundle.threshold).alias("alert"),
        )
        for name, bundle in bundles_by_column.items()
    )
    scored = materialize_as_table(clean_df.select(LABEL, *bundles_by_column), "scores")
    for bundle in bundles_by_column.values():
        bundle.release()
    return scored.select(LABEL, F.inline(F.array(*predictions)))


def retune_threshold(
    clean_df: DataFrame,
    bundle: Bundle,
    grid: ThresholdGrid = ThresholdGrid(),
    gates: PromotionGates = PromotionGates(),
) -> DataFrame:
    """Return two rows of metrics: one at the ``current`` threshold and one at a threshold ``tuned`` on this data."""
    threshold = double(bundle.threshold)
    scored = with_sql_columns(
        bundle.model.with_probability(clean_df, "score"), alert=f"score >= {threshold}"
    )
    # A zero-count row ensures that both output rows exist even if there are no transactions.
    zero_row = clean_df.sparkSession.sql("SELECT false, 0, 0L, 0L")
    levels = materialize(
        count_classes_by_level(scored, ["alert"], grid).union(zero_row)
    )
    current = levels.selectExpr(
        "'current' AS choice",
        f"{threshold} AS threshold",
        *level_confusion_sql("alert"),
    )
    by_level = aggregate(
        levels,
        ["'tuned' AS choice", "level"],
        "sum(frauds) AS frauds",
        "sum(legits) AS legits",
    )
    tuned = choose_threshold(by_level, ["choice"], grid, gates).select(
        "choice", "threshold", *_METRICS, "eligible"
    )
    return with_rates(current, gates).unionByName(tuned)


def compare_shadow_model(
    transactions: DataFrame, challenger: Bundle, incumbent: Bundle
) -> DataFrame:
    """Score the same rows with both models. Return a row for each of the four prediction pairs, even with no matches."""
    scored = incumbent.model.with_probability(
        challenger.model.with_probability(transactions, "new"), "old"
    )
    predictions = scored.selectExpr(
        f"2 * int(new >= {double(challenger.threshold)}) + int(old >= {double(incumbent.threshold)}) AS pair",
        "amount",
        "abs(new - old) AS gap",
    )
    pairs = array(
        f"""struct({pair // 2} AS challenger_class, {pair % 2} AS incumbent_class,
                   count_if(pair = {pair}) AS n_requests,
                   coalesce(sum(amount) FILTER (WHERE pair = {pair}), 0D) AS total_amount,
                   avg(gap) FILTER (WHERE pair = {pair}) AS mean_gap)"""
        for pair in range(4)
    )
    return predictions.selectExpr(f"{pairs} AS pairs").selectExpr("inline(pairs)")
