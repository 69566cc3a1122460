"""Synthetic training data for runs that must not use real transactions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.sql import double
from swipewatch.operators.sampling import rank_bounds, shuffle_key
from swipewatch.schema import FEATURES, LABEL
from swipewatch.settings import DEFAULT_SEED

# Fraud rows have a shifted mean in these features. Amounts follow a log-normal distribution.
_SHIFTED_FEATURES = ("v1", "v2", "v3")
_FRAUD_SHIFT = 4
_LOG_AMOUNT_MEAN, _LOG_AMOUNT_DEVIATION = 3, 1


def _standard_normal_sql(bits: str) -> str:
    """Return SQL for a standard normal sample, applying the Box-Muller transform to the two halves of 64 random bits."""
    radius = f"(shiftrightunsigned({bits}, 32) + 0.5D)"
    angle = f"({bits} & {2**32 - 1}L)"
    return f"sqrt(-2 * ln({radius} * {double(2.0**-32)})) * cos({angle} * {double(math.tau * 2.0**-32)})"


def generate_transactions(
    spark: SparkSession, n_rows: int, n_fraud: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_rows`` labelled transactions with exactly ``n_fraud`` frauds. Output is independent of partitioning."""
    if not 0 <= n_fraud <= n_rows:
        raise ValueError(f"Cannot place {n_fraud} frauds among {n_rows} rows.")
    row_numbers = spark.range(n_rows).toDF("row_no")
    sort_key = shuffle_key("row_no", seed)
    (fraud_cutoff,) = rank_bounds(
        row_numbers.selectExpr("0 AS stratum", f"{sort_key} AS key"), [(0, n_fraud)]
    ).values()
    # Each random value depends only on the seed, the row number and the draw index.
    bits = f"transform(sequence(0, {len(FEATURES) - 2}), draw -> xxhash64({seed}L, row_no, draw))"
    samples = row_numbers.selectExpr(
        "row_no",
        f"int({sort_key} < {fraud_cutoff}) AS {LABEL}",
        f"transform({bits}, bits -> {_standard_normal_sql('bits')}) AS draws",
    )
    component_exprs = [
        f"draws[{index}] + {_FRAUD_SHIFT if column in _SHIFTED_FEATURES else 0} * {LABEL} AS {column}"
        for index, column in enumerate(FEATURES[1:-1], start=1)
    ]
    amount_sql = (
        f"exp({_LOG_AMOUNT_MEAN} + {_LOG_AMOUNT_DEVIATION} * draws[0]) AS amount"
    )
    return samples.selectExpr(
        "row_no", "double(row_no) AS time_s", *component_exprs, amount_sql, LABEL
    )
