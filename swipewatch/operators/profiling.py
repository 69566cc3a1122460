"""Single-pass profiling statistics for transaction tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.sql import INFINITY, array, double, finite_or_null
from swipewatch.operators.validation import IS_CLEAN
from swipewatch.schema import NAME_TO_COLUMN, FEATURE_NAMES, LABEL

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Aggregating all features at once is too wide for Spark codegen. With column pruning, each batch reads only its columns.
_FEATURES_PER_AGGREGATE = 6


def profile_dataset(transactions: DataFrame) -> DataFrame:
    """Return one row with the total, per-class and clean row counts, and the fraud rate among labelled rows."""
    return transactions.selectExpr(
        "count(*) AS n_rows",
        f"count_if({LABEL} = 1) AS fraud_rows",
        f"count_if({LABEL} = 0) AS legit_rows",
        f"count_if({IS_CLEAN}) AS clean_rows",
    ).selectExpr(
        "n_rows",
        "fraud_rows",
        "legit_rows",
        "n_rows - fraud_rows - legit_rows AS unlabelled_rows",
        "clean_rows",
        "try_divide(fraud_rows, fraud_rows + legit_rows) AS fraud_rate",
    )


def profile_features(transactions: DataFrame) -> DataFrame:
    """Return each feature's missing and infinite counts, and the min, max, mean and sample stddev of its finite values."""
    batches = batched(FEATURE_NAMES, _FEATURES_PER_AGGREGATE)
    return reduce(
        DataFrame.union,
        (_profile_feature_batch(transactions, names) for names in batches),
    )


def _profile_feature_batch(transactions: DataFrame, names: Sequence[str]) -> DataFrame:
    columns = [NAME_TO_COLUMN[name] for name in names]
    feature_values = transactions.selectExpr(
        *(f"{finite_or_null(column)} AS {column}" for column in columns),
        *(f"abs({column}) = {INFINITY} AS {column}_infinite" for column in columns),
    )
    summaries_sql = array(
        f"""struct('{name}' AS feature,
                   count(*) - count({column}) - count_if({column}_infinite) AS n_missing,
                   count_if({column}_infinite) AS n_infinite, count({column}) AS n_finite,
                   min({column}) AS min_value, max({column}) AS max_value,
                   avg({column}) AS mean_value, stddev_samp({column}) AS std_value)"""
        for name, column in zip(names, columns)
    )
    return feature_values.selectExpr(f"{summaries_sql} AS summaries").selectExpr(
        "inline(summaries)"
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, count_alias: str
) -> DataFrame:
    """Return each group's exact row count and approximate ``p50``, ``p95`` and ``p99``, using mergeable sketches."""
    percentiles_sql = array(map(double, _QUANTILES.values()))
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias(count_alias),
            F.expr(
                f"percentile_approx({value_column}, {percentiles_sql}, {_QUANTILE_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            *keys,
            count_alias,
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )
