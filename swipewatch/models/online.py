"""Online logistic regression, trained one batch at a time without revisiting earlier batches.

Earlier batches are summarized by a Laplace approximation: the coefficients and the Hessian of the loss at that point.
Each new batch is fitted with this as its prior, so the state has a fixed size and the model stays close to one fitted
on all rows at once. Spark aggregates the loss, gradient and Hessian over the batch; only those sums, about a thousand
values, are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.models.linear import LinearModel
from swipewatch.operators.features import Scaler, TrainingSummary, summarize
from swipewatch.schema import FEATURES, LABEL

_NUM_COEFFICIENTS = len(FEATURES) + 1
# An L2 penalty on the weights, and a weak one on the intercept to keep it finite while only one class has been seen.
_PRIOR_PRECISION = np.diag([1.0] * len(FEATURES) + [1e-2])
# The fit has converged when a step's predicted log-likelihood gain per unit of batch weight falls below this value.
_CONVERGENCE_TOLERANCE = 1e-10
# Line search step sizes, as fractions of a full Newton step. All are evaluated in one pass.
_LINE_SEARCH_STEPS = 0.5 ** np.arange(1, 60)


class NotConverged(ArithmeticError):
    """Raised when a batch cannot be fitted. The model is not updated."""


@dataclass(frozen=True)
class OnlineModel:
    """The scaler is fitted on the first batch; class counts are cumulative. The last coefficient is the intercept."""

    seen: TrainingSummary
    coefficients: list[float]
    precision: list[list[float]]

    @property
    def linear(self) -> LinearModel:
        """The equivalent ``LinearModel``, used for scoring."""
        *weights, intercept = self.coefficients
        return LinearModel.from_scaler(
            self.seen.scaler, dict(zip(FEATURES, weights)), intercept
        )

    def to_json(self) -> str:
        """Serialize the full model state to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, document: str) -> OnlineModel:
        """Deserialize a model from the output of ``to_json``."""
        state = json.loads(document)
        summary = state.pop("seen")
        return cls(TrainingSummary(Scaler(**summary.pop("scaler")), **summary), **state)


@np.errstate(over="ignore", invalid="ignore")
def learn(
    earlier: OnlineModel | None,
    clean: DataFrame,
    retention: float = 1.0,
    max_steps: int = 100,
) -> OnlineModel | None:
    """Return the model updated with the batch ``clean``, which is scanned several times.

    Classes are balanced by their cumulative counts. A ``retention`` below 1 discounts all earlier batches by that
    factor, so the model adapts to concept drift. Raises ``NotConverged`` if extreme values overflow the sums,
    or if Newton's method needs more than ``max_steps``.
    """
    summary = batch = summarize(clean)
    if not batch.rows:
        return earlier
    prior_mean, prior_precision = np.zeros(_NUM_COEFFICIENTS), _PRIOR_PRECISION
    if earlier:
        prev = earlier.seen
        summary = TrainingSummary(
            prev.scaler,
            prev.legit_rows + summary.legit_rows,
            prev.fraud_rows + summary.fraud_rows,
        )
        prior_mean = np.array(earlier.coefficients)
        prior_precision = (
            retention * np.array(earlier.precision) + (1 - retention) * _PRIOR_PRECISION
        )
    design_df = clean.selectExpr(
        *(f"{summary.scaler.scaled(column)} AS {column}" for column in FEATURES),
        "1D AS constant",
        f"double({LABEL}) AS label",
        f"{summary.class_weight} AS weight",
    )
    if not np.isfinite(
        [*summary.scaler.centers.values(), *summary.scaler.scales.values()]
    ).all():
        raise NotConverged("The features are too large to be standardized.")
    class_counts = (
        (batch.legit_rows, summary.legit_rows),
        (batch.fraud_rows, summary.fraud_rows),
    )
    tolerance = _CONVERGENCE_TOLERANCE * sum(
        count * summary.rows / (2 * total) for count, total in class_counts if count
    )

    def penalty(coefficients: np.ndarray) -> float:
        return (
            (coefficients - prior_mean)
            @ prior_precision
            @ (coefficients - prior_mean)
            / 2
        )

    estimate, (loss, gradient, hessian) = prior_mean, _compute_loss_and_derivatives(
        design_df, prior_mean
    )
    for _ in range(max_steps):
        precision = prior_precision + hessian
        objective_gradient = gradient + prior_precision @ (estimate - prior_mean)
        if not (np.isfinite(loss) and np.isfinite(precision).all()):
            raise NotConverged(
                "The loss or its curvature overflows; some features are too large."
            )
        # Precondition to a unit diagonal so the system stays solvable when feature magnitudes differ widely.
        scale = np.sqrt(precision.diagonal())
        step = (
            -np.linalg.lstsq(
                precision / scale / scale[:, None], objective_gradient / scale
            )[0]
            / scale
        )
        if -objective_gradient @ step / 2 < tolerance:
            return OnlineModel(summary, estimate.tolist(), precision.tolist())
        objective = loss + penalty(estimate)
        terms = _compute_loss_and_derivatives(design_df, estimate + step)
        if not terms[0] + penalty(estimate + step) < objective:
            trials = estimate + np.outer(_LINE_SEARCH_STEPS, step)
            losses = np.nan_to_num(
                _compute_losses(design_df, trials)
                + [penalty(trial) for trial in trials],
                nan=np.inf,
            )
            if not losses.min() < objective:
                raise NotConverged("No step along Newton's direction lowers the loss.")
            step = step * _LINE_SEARCH_STEPS[losses.argmin()]
            terms = _compute_loss_and_derivatives(design_df, estimate + step)
        estimate, (loss, gradient, hessian) = estimate + step, terms
    raise NotConverged(f"The fit has not converged after {max_steps} steps.")


def _compute_loss_and_derivatives(
    design_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted logistic loss over all rows, with its gradient and Hessian."""

    def compute_terms(signed_inputs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        log_odds = coefficients @ signed_inputs
        loss = np.logaddexp(0, log_odds)
        error = weight * np.exp(log_odds - loss)
        hessian = signed_inputs * (error * np.exp(-loss)) @ signed_inputs.T
        return np.concatenate([[weight @ loss], signed_inputs @ error, hessian.ravel()])

    sums = _aggregate_terms(design_df, compute_terms)
    return (
        sums[0],
        sums[1 : 1 + _NUM_COEFFICIENTS],
        sums[1 + _NUM_COEFFICIENTS :].reshape(_NUM_COEFFICIENTS, _NUM_COEFFICIENTS),
    )


def _compute_losses(design_df: DataFrame, trials: np.ndarray) -> np.ndarray:
    """Return the weighted logistic loss over all rows for each coefficient vector in ``trials``."""
    return _aggregate_terms(
        design_df,
        lambda signed_inputs, weight: np.logaddexp(0, trials @ signed_inputs) @ weight,
    )


def _aggregate_terms(
    design_df: DataFrame, compute_terms: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``compute_terms(inputs, weights)`` over Arrow batches. Inputs are signed to give wrong-class log-odds."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.stack([column.to_numpy() for column in batch.columns])
            with np.errstate(over="ignore", invalid="ignore"):
                sums = compute_terms(matrix[:-2] * (1 - 2 * matrix[-2]), matrix[-1])
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    totals = (
        design_df.mapInArrow(compute_partial_sums, "place bigint, part double")
        .groupBy("place")
        .agg(F.sum("part"))
    )
    return np.array([total for _, total in sorted(totals.collect())])
