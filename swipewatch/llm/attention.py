"""A single-layer causal self-attention language model in NumPy, with forward and backward passes.

The output is a class-based hierarchical softmax. Tokens are indexed by descending frequency and grouped into classes,
and P(token) = P(class) * P(token | class). For vocabulary size V, a prediction costs about O(sqrt(V)) instead of O(V).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from swipewatch.llm.arrays import (
    mark_group_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from swipewatch.llm.softmax import (
    SLOPE_SCALE,
    GroupedSoftmax,
    differentiate,
    exponentiate,
    logarithm,
    logit_scale,
)

# Logits are bounded by a small multiple of this value so that their exponentials fit in float32.
_MAX_LOGIT = 30


@dataclass(frozen=True)
class AttentionConfig:
    """Embedding size (``width``), tokens per window (``context``) and tokens shared by adjacent windows (``overlap``)."""

    width: int = 16
    context: int = 32
    overlap: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context or self.width < 2:
            raise ValueError(
                "The overlap must be less than the context, and the width at least 2."
            )


class ContextWindows:
    """Sliding context windows over concatenated texts, each terminated by an end-of-sequence (EOS) token.

    A window uses its overlap only as context and predicts the tokens after it, so each token is predicted exactly
    once. Each text is left-padded with EOS tokens.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, config: AttentionConfig
    ):
        self._lead = config.overlap + 1
        self._stride = config.context - config.overlap
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // self._stride))
        self.text = offsets_to_segment_ids(window_offsets)
        starts = (
            offsets[self.text]
            + (np.arange(len(self.text)) - window_offsets[self.text]) * self._stride
        )
        self._firsts, self._remaining = (
            starts + self.text * self._lead,
            offsets[self.text + 1] - starts,
        )
        # The token before a text is always EOS. For the first text, index -1 wraps around to the final EOS.
        pad_indices = np.append(
            offsets[:-1].repeat(self._lead), np.full(self._stride, len(tokens))
        )
        self._spans = sliding_window_view(
            np.insert(tokens, pad_indices, tokens[pad_indices - 1]), config.context + 1
        )

    def __len__(self) -> int:
        return len(self.text)

    def batch(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs (one row per window), the non-padding positions after the overlaps, and their targets."""
        spans = self._spans[self._firsts[indices]]
        positions = np.flatnonzero(
            np.arange(self._stride) < self._remaining[indices, None]
        )
        return (
            spans[:, :-1].astype(np.intp),
            positions,
            spans[:, self._lead :].astype(np.intp).take(positions),
        )


class _Parameters(NamedTuple):
    """Views into the flat weight vector. ``distances`` is the learned relative position bias for attention."""

    tokens: np.ndarray
    distances: np.ndarray
    projections: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class AttentionNetwork:
    """Model architecture for a vocabulary with the given descending token ``counts``. Weights are one flat vector."""

    def __init__(self, counts: np.ndarray, config: AttentionConfig):
        self.shape, self._counts = config, counts
        # Giving each class an equal sum of square-root frequencies minimizes the expected cost of the two softmaxes.
        sqrt_freqs = np.sqrt(counts / counts.sum())
        self._class_starts = np.append(
            np.flatnonzero(
                mark_group_starts(np.floor(np.cumsum(sqrt_freqs) - sqrt_freqs))
            ),
            len(counts),
        )
        self._class_of = offsets_to_segment_ids(self._class_starts).astype(np.uint16)
        width = config.width
        num_classes = len(self._class_starts) - 1
        positions = np.arange(config.context)
        self._shapes = [
            (len(counts), width),
            positions.shape,
            (3, width, width),
            (num_classes, width),
            (len(counts), width),
        ]
        self._bounds = lengths_to_offsets(list(map(math.prod, self._shapes))).tolist()
        relative_positions = positions[config.overlap :, None] - positions
        self._distances = np.abs(relative_positions)
        self._causal = (relative_positions >= 0).astype(np.float32)

    def _parts(self, weights: np.ndarray) -> _Parameters:
        slices = map(slice, self._bounds, self._bounds[1:])
        return _Parameters(
            *(
                weights[param_slice].reshape(shape)
                for param_slice, shape in zip(slices, self._shapes)
            )
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize random embeddings and projections, a distance-decaying attention bias, and unigram output biases."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.05, self._bounds[-1])
            .astype(np.float32)
        )
        params = self._parts(weights)
        params.distances[:], params.classes[:], params.members[:] = (
            -np.log1p(np.arange(self.shape.context)),
            0,
            0,
        )
        class_counts = np.add.reduceat(self._counts, self._class_starts[:-1])
        params.classes[:, 0] = logarithm(class_counts / class_counts.sum())
        params.members[:, 0] = logarithm(self._counts / class_counts[self._class_of])
        return weights

    def confine(self, weights: np.ndarray) -> None:
        """Clip the output weights in place to prevent logit overflow, which saves two passes in the softmax."""
        params = self._parts(weights)
        limit = 2 * _MAX_LOGIT / self.shape.width
        for output_weights in (params.classes, params.members):
            biases = output_weights[:, 0].clip(-_MAX_LOGIT, limit)
            output_weights.clip(-limit, limit, out=output_weights)[:, 0] = biases

    def log_probabilities(
        self,
        weights: np.ndarray,
        windows: ContextWindows,
        indices: np.ndarray | slice,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of the target tokens in each selected window.

        If given, ``gradient`` must be zeros shaped like ``weights``. It is filled in place with the gradient of the
        total negative log-likelihood.
        """
        inputs, positions, targets = windows.batch(indices)
        classes = self._class_of.take(targets)
        class_order = np.argsort(classes, kind="stable")
        positions = positions.take(class_order)
        targets = targets.take(class_order)
        classes = classes.take(class_order)
        params = self._parts(weights)

        layer = _Attention(params, inputs, self._distances, self._causal)
        hidden = layer.outputs.take(positions, axis=0)
        hidden.clip(-1, 1, out=hidden)
        # Fix the first hidden unit at 1 so that the first weight of each class and token acts as its bias.
        hidden[:, 0] = 1
        bounds = np.searchsorted(
            classes, np.arange(len(self._class_starts), dtype=classes.dtype)
        )
        class_softmax = GroupedSoftmax(
            params.classes,
            np.array([0, len(params.classes)]),
            hidden,
            bounds[[0, -1]],
            classes,
        )
        token_softmax = GroupedSoftmax(
            params.members, self._class_starts, hidden, bounds, targets
        )

        if gradient is not None:
            grads = self._parts(gradient)
            grad_hidden = class_softmax.backpropagate(grads.classes)
            grad_hidden += token_softmax.backpropagate(grads.members)
            grad_hidden *= np.abs(hidden) < 1
            grad_outputs = np.zeros_like(layer.outputs)
            _as_row_view(grad_outputs).put(positions, _as_row_view(grad_hidden))
            layer.backpropagate(grad_outputs, grads)
        log_probs = np.zeros(len(layer.outputs))
        log_probs[positions] = np.log(
            class_softmax.probabilities * token_softmax.probabilities
        )
        return _row_sums(log_probs.reshape(len(inputs), -1))


class _Attention:
    """Causal self-attention over a batch of windows. ``outputs`` has one row per position after the overlap: the
    attention output plus the token's embedding (a residual connection).

    Queries and values are position-independent, so they are computed once per distinct token. The key projection
    is fused into the query projection, so the embeddings can be used directly as keys.
    """

    def __init__(
        self,
        params: _Parameters,
        inputs: np.ndarray,
        distances: np.ndarray,
        causal_mask: np.ndarray,
    ):
        self._parts, self._distances = params, distances
        self._asking = np.s_[:, -len(causal_mask) :]
        width = params.tokens.shape[1]
        is_present = np.zeros(len(params.tokens), bool)
        is_present[inputs] = True
        self._distinct = np.flatnonzero(is_present)
        self._entries = (np.cumsum(is_present) - 1).take(inputs)
        self._embedded = params.tokens.take(self._distinct, axis=0)
        query_proj, key_proj, value_proj = params.projections
        # Scale down the queries so that attention does not saturate on one token before the values are trained.
        self._matching = query_proj @ key_proj.T / width
        self._unit = logit_scale(params.tokens)
        queries = self._embedded @ (self._matching * self._unit)
        values = self._embedded @ value_proj
        # The first output unit is unused. Filling it with ones makes the value matmul also compute the softmax denominator.
        values[:, 0] = 1
        self._queries = queries.take(self._entries[self._asking], axis=0)
        self._keys, self._values = self._embedded.take(
            self._entries, axis=0
        ), values.take(self._entries, axis=0)

        weights = self._queries @ self._keys.mT
        weights += (params.distances * self._unit)[distances]
        exponentiate(
            weights.clip(-_MAX_LOGIT * self._unit, _MAX_LOGIT * self._unit, out=weights)
        )
        weights *= causal_mask
        self._weights, self._attended = weights, weights @ self._values
        self._shares = (1 / self._attended[..., :1]).repeat(width, axis=-1)
        self._attended *= self._shares
        self.outputs = (self._attended + self._keys[self._asking]).reshape(-1, width)

    def backpropagate(self, grad_outputs: np.ndarray, grads: _Parameters) -> None:
        """Fill the layer's ``grads`` from ``grad_outputs``, whose first unit must be 0. Can only be called once."""
        grad_outputs = grad_outputs.reshape(self._attended.shape)
        grad_sums = grad_outputs * self._shares
        grad_values = self._weights.mT @ grad_sums
        grad_sums[..., 0] = -_row_sums(grad_sums * self._attended)
        grad_sums *= SLOPE_SCALE
        grad_logits = grad_sums @ self._values.mT
        differentiate(self._weights)
        grad_logits *= self._weights
        grads.distances[:] = np.bincount(
            self._distances.ravel(), grad_logits.sum(axis=0).ravel()
        )
        grad_keys = grad_logits.mT @ self._queries
        grad_keys *= 1 / self._unit
        grad_keys[self._asking] += grad_outputs

        shape, (query_proj, key_proj, value_proj) = (
            self._embedded.shape,
            self._parts.projections,
        )
        scatter_queries = _make_scatter_add(self._entries[self._asking], shape)
        scatter_context = _make_scatter_add(self._entries, shape)
        grad_queries = scatter_queries(grad_logits @ self._keys)
        grad_keys = scatter_context(grad_keys)
        grad_values = scatter_context(grad_values)
        grad_qk_proj = self._embedded.T @ grad_queries / shape[1]
        grads.projections[:] = (
            grad_qk_proj @ key_proj,
            grad_qk_proj.T @ query_proj,
            self._embedded.T @ grad_values,
        )
        grads.tokens[self._distinct] = (
            grad_keys + grad_queries @ self._matching.T + grad_values @ value_proj.T
        )


def _make_scatter_add(
    row_indices: np.ndarray, shape: tuple[int, int]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that scatter-adds vectors at ``row_indices`` into a zero matrix of the given ``shape``."""
    # Scatter cost is per element regardless of dtype, so pack two floats into one complex number if the width is even.
    use_complex = shape[1] % 2 == 0
    flat_indices = (
        np.arange(math.prod(shape) // (1 + use_complex))
        .reshape(shape[0], -1)
        .take(row_indices, axis=0)
        .ravel()
    )

    def scatter_add(vectors: np.ndarray) -> np.ndarray:
        result = np.zeros(shape, vectors.dtype)
        view_dtype = f"c{2 * vectors.itemsize}" if use_complex else vectors.dtype
        np.add.at(
            result.ravel().view(view_dtype),
            flat_indices,
            vectors.ravel().view(view_dtype),
        )
        return result

    return scatter_add


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single element, which NumPy copies faster than a row of numbers."""
    return matrix.view(f"V{matrix.strides[0]}").ravel()


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis by multiplying by a vector of ones, which is much faster than ``sum`` on a short axis."""
    *batch_shape, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        batch_shape
    )
