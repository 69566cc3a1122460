"""Cumulative histograms, stored as count arrays so they can be summed across partitions, panes and batches."""

from __future__ import annotations

from collections.abc import Sequence

from swipewatch.functions.sql import array, double, let, text

# Inclusive upper bounds of the service's histogram buckets. A final +Inf bucket is implicit.
PROBABILITY_BOUNDS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


def bucket_labels(bounds: Sequence[float]) -> str:
    """Return the bucket labels as an array."""
    return array(map(text, [*map(repr, bounds), "+Inf"]))


def cumulative_counts(value: str, bounds: Sequence[float]) -> str:
    """Aggregate non-null values into counts at or below each bound, followed by the total count."""
    return array(
        [
            *(f"count_if({value} <= {double(bound)})" for bound in bounds),
            f"count({value})",
        ]
    )


def sum_histograms(counts: str, bounds: Sequence[float]) -> str:
    """Aggregate histograms by summing each bucket."""
    return array(f"sum({counts}[{index}])" for index in range(len(bounds) + 1))


def histogram_quantile(counts: str, bounds: Sequence[float], quantile: float) -> str:
    """Estimate a quantile as dashboards do, by linear interpolation within its bucket, capped at the last bound.

    The first bucket starts at 0. Returns null for an empty histogram.
    """
    total = f"{counts}[{len(bounds)}]"
    rank = f"{double(quantile)} * {total}"
    edges = array(map(double, (0, *bounds, bounds[-1])))
    lower = f"{edges}[bucket]"
    upper = f"{edges}[bucket + 1]"
    count_below = f"coalesce(get({counts}, bucket - 1), 0)"
    return let(
        bucket=f"size(filter({counts}, reached -> reached < {rank}))",
        result=f"{lower} + try_divide(({upper} - {lower}) * ({rank} - {count_below}), {counts}[bucket] - {count_below})",
    )
