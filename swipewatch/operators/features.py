"""Transaction preprocessing for classifiers: scaling, feature vector assembly and class weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from swipewatch.functions.sql import array, double, finite_or_null
from swipewatch.schema import FEATURES, LABEL

# Time and Amount are standardized and come first in the feature vector. The other features are already scaled.
SCALED_COLUMNS = ("time_s", "amount")
VECTOR_ORDER = (
    *SCALED_COLUMNS,
    *(column for column in FEATURES if column not in SCALED_COLUMNS),
)


@dataclass(frozen=True)
class Scaler:
    """The center and scale of each standardized column."""

    centers: Mapping[str, float | None]
    scales: Mapping[str, float]

    def scaled(self, column: str) -> str:
        """Return a SQL expression that standardizes ``column``, or the column itself if it needs no scaling."""
        center = self.centers.get(column, 0)
        scale = self.scales.get(column, 1)
        return (
            column
            if (center, scale) == (0, 1)
            else f"({column} - {double(center)}) / {double(scale)}"
        )


@dataclass(frozen=True)
class TrainingSummary:
    """Training set statistics used for preprocessing."""

    scaler: Scaler
    legit_rows: int
    fraud_rows: int

    @property
    def rows(self) -> int:
        """The number of training rows."""
        return self.legit_rows + self.fraud_rows

    @property
    def class_weight(self) -> str:
        """SQL expression for balanced class weights, giving each class half of the total weight."""
        legit, fraud = (
            double(self.rows / (2 * size) if size else None)
            for size in (self.legit_rows, self.fraud_rows)
        )
        return f"if({LABEL} = 1, {fraud}, {legit})"


def summarize(training_df: DataFrame) -> TrainingSummary:
    """Count rows per class and fit the scaler in one pass. Each scale is the population stddev, or 1 if that is 0."""
    summary = training_df.selectExpr(
        f"count_if({LABEL} = 0) AS legit_rows",
        f"count_if({LABEL} = 1) AS fraud_rows",
        f"{array(f'avg({column})' for column in SCALED_COLUMNS)} AS means",
        f"{array(f'stddev_pop({column})' for column in SCALED_COLUMNS)} AS deviations",
    ).first()
    scales = [stddev or 1.0 for stddev in summary.deviations]
    scaler = Scaler(
        dict(zip(SCALED_COLUMNS, summary.means)), dict(zip(SCALED_COLUMNS, scales))
    )
    return TrainingSummary(scaler, summary.legit_rows, summary.fraud_rows)


def with_scaled(transactions_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``scaled_time`` and ``scaled_amount``, null where the value is not finite."""
    return transactions_df.selectExpr(
        "*",
        f"{finite_or_null(scaler.scaled('time_s'))} AS scaled_time",
        f"{finite_or_null(scaler.scaled('amount'))} AS scaled_amount",
    )


def with_feature_vector(transactions_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``feature_vector``: scaled Time, scaled Amount, then V1 to V28."""
    return transactions_df.selectExpr(
        "*", f"{array(map(scaler.scaled, VECTOR_ORDER))} AS feature_vector"
    )


def with_class_weight(training_df: DataFrame) -> DataFrame:
    """Add ``class_weight`` to compensate for class imbalance."""
    return training_df.selectExpr(
        "*", f"{summarize(training_df).class_weight} AS class_weight"
    )
