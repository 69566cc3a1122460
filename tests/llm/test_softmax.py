import numpy as np
import pytest

from swipewatch.llm.softmax import (
    SLOPE_SCALE,
    GroupedSoftmax,
    differentiate,
    exponentiate,
    logarithm,
    logit_scale,
)


def compute_scaled_exponentials(logits):
    scaled = logits * logit_scale(logits)
    exponentiate(scaled)
    return scaled


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_exponential_interpolates_linearly_between_powers_of_two(kind):
    logits = np.linspace(-86, 60, 5001).astype(kind)
    exponents = np.arange(-126, 127)
    actual = compute_scaled_exponentials(logits)
    np.testing.assert_allclose(
        actual, np.interp(logits, exponents / SLOPE_SCALE, 2.0**exponents), rtol=2e-5
    )
    np.testing.assert_allclose(actual, np.exp(logits), rtol=0.062)
    np.testing.assert_allclose(logarithm(actual), logits, atol=2e-5)


def test_derivative_matches_finite_differences():
    logits = np.random.default_rng(0).uniform(-5, 5, 100)
    slopes = compute_scaled_exponentials(logits)
    differentiate(slopes)
    deltas = compute_scaled_exponentials(logits + 1e-7) - compute_scaled_exponentials(
        logits
    )
    np.testing.assert_allclose(slopes * SLOPE_SCALE, deltas / 1e-7, rtol=1e-5)


def test_probabilities_are_normalized_within_each_group():
    rng = np.random.default_rng(0)
    group_offsets = np.array([0, 3, 5, 9])
    output_weights = rng.normal(size=(9, 4)).astype(np.float32)
    contexts = rng.normal(size=(2, 4)).astype(np.float32)
    # The middle group has no examples. The others each use one context vector, with one example per output class.
    hidden = contexts.repeat([3, 4], axis=0)
    labels = np.array([0, 1, 2, 5, 6, 7, 8])
    actual = GroupedSoftmax(
        output_weights, group_offsets, hidden, np.array([0, 3, 3, 7]), labels
    ).probabilities
    first_exp = compute_scaled_exponentials(output_weights[:3] @ contexts[0])
    last_exp = compute_scaled_exponentials(output_weights[5:] @ contexts[1])
    np.testing.assert_allclose(
        actual, [*first_exp / first_exp.sum(), *last_exp / last_exp.sum()], rtol=1e-5
    )
