"""Configuration settings and their defaults."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from typing import Any

DEFAULT_SEED = 42
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class PromotionGates:
    """Minimum validation metrics (inclusive) required to promote a model."""

    min_recall: float = 0.8
    min_precision: float = 0.2


@dataclass(frozen=True)
class ThresholdGrid:
    """Search grid of evenly spaced alert thresholds for tuning."""

    lowest: float = 0.05
    highest: float = 0.95
    size: int = 181

    def __post_init__(self) -> None:
        if self.size < 1 or (self.size > 1 and self.lowest >= self.highest):
            raise ValueError(
                "A threshold grid needs at least one point, and its points must rise."
            )

    @property
    def points(self) -> list[float]:
        """The grid thresholds, left unrounded because a score equal to a threshold triggers an alert."""
        if self.size == 1:
            return [self.lowest]
        step = (self.highest - self.lowest) / (self.size - 1)
        return [index * step + self.lowest for index in range(self.size - 1)] + [
            self.highest
        ]


@dataclass(frozen=True)
class DriftWindow:
    """Sliding drift window over the last ``size`` observations, evaluated every ``interval`` observations."""

    size: int = 500
    interval: int = 100

    def __post_init__(self) -> None:
        if self.size < 1 or self.interval < 1:
            raise ValueError("A drift window's size and interval must be positive.")

    @property
    def pane(self) -> int:
        """The pane size: the largest block size, in observations, that aligns with every window boundary."""
        return math.gcd(self.size, self.interval)


@dataclass(frozen=True)
class SplitFractions:
    """The fraction held out for testing, and the fraction of the remainder held out for validation."""

    test: float = 0.2
    validation: float = 0.2


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    ``inverse_penalty`` is the inverse L2 regularization strength: the weight of the summed loss relative to half the
    sum of squared coefficients.
    """

    inverse_penalty: float = 1.0
    max_iterations: int = 1000
    balanced: bool = True


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``bins`` is the number of quantile bins per feature; the bin edges are the candidate splits.

    Training uses at most ``max_rows`` rows, sampled per class with a seeded hash and partitioned by row values into
    ``partitions`` partitions. Trees are trained in ``lots`` concurrent batches, which is cheaper than adding
    partitions. All three affect the fitted model, so none is derived from the cluster or the file layout.
    """

    trees: int = 200
    depth: int = 12
    bins: int = 32
    balanced: bool = True
    max_rows: int = 200_000
    partitions: int = 1
    lots: int = 8


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters.

    The defaults use a few shallow trees because each level of each tree requires a pass over the data.
    See ``ForestSettings`` for ``max_rows`` and ``partitions``.
    """

    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.3
    balanced: bool = True
    max_rows: int = 1_000_000
    partitions: int = 8


@dataclass(frozen=True)
class TrainingSettings:
    """All settings that determine the result of a training run."""

    model_name: str = "card-risk"
    candidates: tuple[str, ...] = ("logistic_regression", "random_forest")
    seed: int = DEFAULT_SEED
    shares: SplitFractions = SplitFractions()
    grid: ThresholdGrid = ThresholdGrid()
    gates: PromotionGates = PromotionGates()
    logistic_regression: LogisticSettings = LogisticSettings()
    random_forest: ForestSettings = ForestSettings()
    boosted_trees: BoostingSettings = BoostingSettings()

    def updated(self, overrides: Mapping[str, Any]) -> TrainingSettings:
        """Return a copy with nested overrides such as ``{"random_forest": {"trees": 50}}`` applied.

        Unknown keys raise an error.
        """
        updated_fields = {}
        for name, value in overrides.items():
            current = getattr(self, name, None)
            if is_dataclass(current):
                updated_fields[name] = replace(current, **value)
            else:
                updated_fields[name] = (
                    tuple(value) if isinstance(value, list) else value
                )
        return replace(self, **updated_fields)
