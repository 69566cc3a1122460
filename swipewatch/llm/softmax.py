"""Softmax using a fast exponential approximation that interpolates linearly between powers of two.

Scaling ``x`` by the mantissa range, adding the bit pattern of 1.0 and reinterpreting the integer as a float
approximates ``2 ** x`` (Schraudolph, 1999). This is accurate to within 6.2% and several times faster. Normalization and
gradients use the same approximation and its derivative, so both are exact for a model defined with it.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from swipewatch.llm.arrays import lengths_to_offsets

SLOPE_SCALE = 1 / math.log(2)


def logit_scale(like: np.ndarray) -> float:
    """Return the logit scale that ``exponentiate`` expects. Pre-scaling the weights saves a pass over the logits."""
    return 2.0 ** np.finfo(like.dtype).nmant * SLOPE_SCALE


def exponentiate(logits: np.ndarray) -> None:
    """Exponentiate contiguous ``logits``, pre-scaled by ``logit_scale``, in place. Results must be normal floats."""
    bits = _as_int_view(logits)
    np.copyto(bits, logits.reshape(-1), "unsafe")
    bits += _as_int_view(np.ones(1, logits.dtype))[0]


def logarithm(values: np.ndarray) -> np.ndarray:
    """Invert the approximate exponential for positive ``values``, returning unscaled logits."""
    mantissas, exponents = np.frexp(values)
    return (exponents + 2 * mantissas - 2) / SLOPE_SCALE


def differentiate(exponentials: np.ndarray) -> None:
    """Round contiguous exponentials down to powers of two in place. Multiply by ``SLOPE_SCALE`` to get derivatives."""
    bits = _as_int_view(exponentials)
    bits &= _as_int_view(np.full(1, np.inf, exponentials.dtype))[0]


class GroupedSoftmax:
    """A softmax in which each group of examples is normalized over its own range of output classes.

    Group ``i`` uses the rows of ``hidden`` from ``example_starts[i]`` and of ``weights`` from ``output_starts[i]``, up
    to the next offset. ``labels`` index rows of ``weights``, and ``probabilities`` holds each label's probability.
    """

    def __init__(
        self,
        weights: np.ndarray,
        output_starts: np.ndarray,
        hidden: np.ndarray,
        example_starts: np.ndarray,
        labels: np.ndarray,
    ):
        self._outputs, self._hidden = weights, hidden
        counts = np.diff(example_starts)
        score_starts = lengths_to_offsets(np.diff(output_starts) * counts)
        # Store all groups' score matrices (one column per example) in one buffer so most steps can be vectorized.
        self._cells = np.empty(score_starts[-1], hidden.dtype)
        bounds = zip(
            *(
                pairwise(starts.tolist())
                for starts in (output_starts, example_starts, score_starts)
            )
        )
        self._groups = [
            (
                slice(*class_bounds),
                slice(start, stop),
                self._cells[slice(*score_bounds)].reshape(-1, stop - start),
            )
            for class_bounds, (start, stop), score_bounds in bounds
            if start < stop
        ]
        scaled_weights = weights * logit_scale(weights)
        for classes, examples, scores in self._groups:
            np.dot(scaled_weights[classes], hidden[examples].T, out=scores)
        exponentiate(self._cells)
        self._totals = np.concatenate(
            [np.add.reduce(scores) for _, _, scores in self._groups]
        )
        base_offsets = (
            score_starts[:-1] - output_starts[:-1] * counts - example_starts[:-1]
        )
        self._labelled = (
            base_offsets.repeat(counts)
            + labels * counts.repeat(counts)
            + np.arange(len(labels))
        )
        self.probabilities = self._cells.take(self._labelled) / self._totals.astype(
            np.float64
        )

    def backpropagate(self, grad_weights: np.ndarray) -> np.ndarray:
        """Return the summed log loss gradient for ``hidden`` and write the weight gradient to ``grad_weights``.

        This overwrites the score matrices, so it can be called only once.
        """
        label_scores = self._cells.take(self._labelled)
        differentiate(self._cells)
        label_slopes = self._cells.take(self._labelled)
        norm_factors = SLOPE_SCALE / self._totals
        for _, examples, grad_logits in self._groups:
            grad_logits *= norm_factors[examples]
        self._cells[self._labelled] = label_slopes * (
            norm_factors - SLOPE_SCALE / label_scores
        )
        grad_hidden = np.empty_like(self._hidden)
        for classes, examples, grad_logits in self._groups:
            np.dot(grad_logits, self._hidden[examples], out=grad_weights[classes])
            np.dot(grad_logits.T, self._outputs[classes], out=grad_hidden[examples])
        return grad_hidden


def _as_int_view(floats: np.ndarray) -> np.ndarray:
    return floats.reshape(-1, copy=False).view(f"i{floats.itemsize}")
