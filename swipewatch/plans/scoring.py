"""Batch scoring, backtesting and explanation queries for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.models.catalog import Catalog
from swipewatch.operators import backtests, explanations
from swipewatch.operators.requests import get_accepted_requests
from swipewatch.operators.validation import filter_scorable_rows
from swipewatch.plans.inputs import read_captured_requests, read_clean_transactions
from swipewatch.schema import TXN_ID
from swipewatch.session import repartition_if_small
from swipewatch.sources.tables import read_table

_PREDICTION_COLUMNS = (TXN_ID, "fraud_probability", "predicted_class", "model_version")


def _read_scorable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_scorable_rows(read_table(spark, data_dir, "transactions"))


def batch_score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all scorable transactions with the latest linear model."""
    return (
        Catalog.read(spark, data_dir)
        .newest_linear()
        .score(_read_scorable_transactions(spark, data_dir))
        .select(*_PREDICTION_COLUMNS)
    )


def batch_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all scorable transactions with the latest forest model."""
    return (
        Catalog.read(spark, data_dir)
        .newest_forest()
        .score(repartition_if_small(_read_scorable_transactions(spark, data_dir)))
        .select(*_PREDICTION_COLUMNS)
    )


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest (challenger) and linear (incumbent) predictions on the captured requests."""
    catalog = Catalog.read(spark, data_dir)
    accepted_df = get_accepted_requests(read_captured_requests(spark, data_dir))
    comparison_df = backtests.compare_shadow_model(
        accepted_df, catalog.newest_forest(), catalog.newest_linear()
    )
    return comparison_df.withColumnsRenamed(
        {"challenger_class": "forest_class", "incumbent_class": "linear_class"}
    )


def bundle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every saved model on the current labelled data and recheck the promotion gates."""
    return backtests.backtest(
        repartition_if_small(read_clean_transactions(spark, data_dir)),
        Catalog.read(spark, data_dir),
    )


def retune_served_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served linear model on fresh labelled data at its current and retuned thresholds."""
    served_bundle = Catalog.read(spark, data_dir).newest_linear()
    return backtests.retune_threshold(
        read_clean_transactions(spark, data_dir), served_bundle
    )


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each linear model alert."""
    return explanations.explain_linear_alerts(
        _read_scorable_transactions(spark, data_dir),
        Catalog.read(spark, data_dir).newest_linear(),
    )


def forest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature's Shapley value for each forest model alert, largest first."""
    bundle = Catalog.read(spark, data_dir).newest_forest()
    return explanations.explain_forest_alerts(
        repartition_if_small(_read_scorable_transactions(spark, data_dir)), bundle
    )
