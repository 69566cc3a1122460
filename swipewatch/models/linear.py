"""A fitted logistic regression as a plain column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from swipewatch.functions.sql import double
from swipewatch.operators.features import Scaler
from swipewatch.schema import FEATURES

# Terms are scaled by this factor before summing, so that huge inputs do not overflow to opposite infinities, whose sum
# would be NaN. Using a power of two avoids any loss of precision.
_OVERFLOW_GUARD_SCALE = 2.0**-128


@dataclass(frozen=True)
class LinearModel:
    """Log-odds are ``intercept + sum(weight * (feature - center) / scale)``. The lists are in feature order."""

    intercept: float
    centers: Sequence[float]
    scales: Sequence[float]
    weights: Sequence[float]

    def __post_init__(self) -> None:
        if {len(self.centers), len(self.scales), len(self.weights)} != {len(FEATURES)}:
            raise ValueError(
                "A linear model needs a center, a scale and a weight for every feature."
            )

    @classmethod
    def from_scaler(
        cls, scaler: Scaler, weights: Mapping[str, float], intercept: float
    ) -> LinearModel:
        """Build a model that applies ``weights``, keyed by column, to the output of ``scaler``."""
        return cls(
            intercept,
            centers=[scaler.centers.get(column, 0.0) for column in FEATURES],
            scales=[scaler.scales.get(column, 1.0) for column in FEATURES],
            weights=[weights[column] for column in FEATURES],
        )

    @property
    def scaler(self) -> Scaler:
        """The model's feature scaler."""
        return Scaler(
            dict(zip(FEATURES, self.centers)), dict(zip(FEATURES, self.scales))
        )

    @property
    def probability(self) -> str:
        """The SQL expression for the fraud probability."""
        terms = []
        for column, center, scale, weight in zip(
            FEATURES, self.centers, self.scales, self.weights
        ):
            value = (
                column
                if (center, scale) == (0, 1)
                else f"({column} - {double(center)}) / {double(scale)}"
            )
            terms.append(f"{double(weight * _OVERFLOW_GUARD_SCALE)} * {value}")
        log_odds = f"{double(self.intercept)} + ({' + '.join(terms)}) * {double(1 / _OVERFLOW_GUARD_SCALE)}"
        return f"1D / (1D + exp(-({log_odds})))"

    def with_probability(
        self, transactions: DataFrame, name: str = "fraud_probability"
    ) -> DataFrame:
        """Add the fraud probability to a batch or streaming DataFrame. Features must be finite."""
        return transactions.selectExpr("*", f"{self.probability} AS {name}")
