"""Executor-side decision tree traversal and Shapley value computation for one batch of rows.

Input matrices have shape ``(n_features, n_rows)``. The module needs only NumPy and is shipped to executors with tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Up to this many nodes, evaluating every split on whole columns is faster than following each row's decision path.
_SMALL_TREE_MAX_NODES = 256
# Leaf and row chunk sizes for computing Shapley values, chosen so that the arrays fit in the CPU cache.
_LEAVES_AT_ONCE, _ROWS_AT_ONCE = 64, 128


class Tree(NamedTuple):
    """Nodes in breadth-first order. The right child follows the left one, and a leaf is its own left child."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    share: np.ndarray
    depth: int

    def forks(self) -> list[tuple[int, int, float, int]]:
        """Return ``(node, feature, split, left child)`` for every internal node, parents first."""
        nodes = np.flatnonzero(self.left != np.arange(len(self.left)))
        return list(
            zip(
                nodes.tolist(),
                *(
                    field[nodes].tolist()
                    for field in (self.feature, self.split, self.left)
                ),
            )
        )


def to_feature_matrix(columns: Sequence) -> np.ndarray:
    """Stack Arrow arrays, one per feature, into a matrix."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def _find_leaves_by_column(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Find each row's leaf by propagating leaf indices bottom-up. Intermediate uint8 values may safely wrap around."""
    leaf_indices = list(np.arange(len(tree.left), dtype=np.uint8)[:, None])
    for node, feature, split, left in reversed(tree.forks()):
        goes_right = (matrix[feature] > split).view(np.uint8)
        leaf_indices[node] = leaf_indices[left] + goes_right * (
            leaf_indices[left + 1] - leaf_indices[left]
        )
    return leaf_indices[0]


def _find_leaves_by_level(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """Find each row's leaf one level at a time. Indices are always in range; "wrap" mode skips the bounds check."""
    offsets = np.arange(0, rows.size, rows.shape[1])
    nodes = np.zeros(len(rows), np.intp)
    for _ in range(tree.depth):
        values = rows.take(offsets + tree.feature.take(nodes, mode="wrap"), mode="wrap")
        nodes = tree.left.take(nodes, mode="wrap") + (
            values > tree.split.take(nodes, mode="wrap")
        )
    return nodes


def predict_leaves(
    trees: Sequence[Tree], matrix: np.ndarray
) -> Iterator[tuple[Tree, np.ndarray]]:
    """Yield each tree with the leaf index of every row."""
    rows = np.ascontiguousarray(matrix.T)
    for tree in trees:
        is_small = 1 < len(tree.left) <= _SMALL_TREE_MAX_NODES
        yield tree, (
            _find_leaves_by_column(tree, matrix)
            if is_small
            else _find_leaves_by_level(tree, rows)
        )


def sum_leaf_probabilities(trees: Sequence[Tree], matrix: np.ndarray) -> np.ndarray:
    """Sum each row's leaf fraud probabilities across all trees."""
    return sum(
        tree.share.take(leaves) for tree, leaves in predict_leaves(trees, matrix)
    )


def count_leaf_visits(trees: Sequence[Tree], matrix: np.ndarray) -> np.ndarray:
    """Count the rows that end at each node, concatenating the counts in tree order."""
    counts = [
        np.bincount(leaves, minlength=len(tree.left))
        for tree, leaves in predict_leaves(trees, matrix)
    ]
    return np.concatenate(counts)


class LeafPaths(NamedTuple):
    """Leaves whose paths split on the same number of features. For each leaf and feature, a row follows the path if
    ``lower < value <= upper``, or with probability ``chance`` if the value is unknown.
    """

    share: np.ndarray
    feature: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    chance: np.ndarray


def _leaf_conditions(
    tree: Tree, visits: np.ndarray
) -> Iterator[tuple[float, list[tuple]]]:
    # Add an epsilon to every leaf count to avoid division by zero on unvisited branches.
    cover = visits + 1e-12
    internal_nodes = tree.forks()
    for node, _, _, left in reversed(internal_nodes):
        cover[node] = cover[left] + cover[left + 1]
    paths = {0: {}}
    for node, feature, split, left in internal_nodes:
        parent_path = paths.pop(node)
        _, lower, upper, probability = parent_path.get(
            feature, (feature, -np.inf, np.inf, 1.0)
        )
        for child, bounds in (
            (left, (lower, min(upper, split))),
            (left + 1, (max(lower, split), upper)),
        ):
            paths[child] = {
                **parent_path,
                feature: (feature, *bounds, probability * cover[child] / cover[node]),
            }
    return (
        (tree.share[leaf], list(conditions.values()))
        for leaf, conditions in paths.items()
        if conditions
    )


def build_leaf_paths(trees: Sequence[Tree], visits: np.ndarray) -> list[LeafPaths]:
    """Build all root-to-leaf paths, with branch probabilities estimated from the output of ``count_leaf_visits``."""
    leaves_by_length = defaultdict(list)
    for tree, tree_visits in zip(
        trees, np.split(visits, np.cumsum([len(tree.left) for tree in trees]))
    ):
        for leaf_value, conditions in _leaf_conditions(tree, tree_visits):
            leaves_by_length[len(conditions)].append((leaf_value, conditions))
    paths = []
    for leaves in leaves_by_length.values():
        for start in range(0, len(leaves), _LEAVES_AT_ONCE):
            leaf_values, conditions = zip(*leaves[start : start + _LEAVES_AT_ONCE])
            feature, lower, upper, probability = np.moveaxis(np.array(conditions), 2, 0)
            paths.append(
                LeafPaths(
                    np.array(leaf_values),
                    feature.astype(np.intp),
                    lower,
                    upper,
                    probability,
                )
            )
    return paths


def compute_shapley_values(
    paths: Sequence[LeafPaths], matrix: np.ndarray
) -> np.ndarray:
    """Return exact Shapley values for the summed tree outputs, in the same shape as ``matrix``.

    If each feature is known with probability t, the probability of reaching a leaf is a product of one linear factor
    per feature. A feature's Shapley value is its partial derivative, integrated over t from 0 to 1 (Owen, "Multilinear
    Extensions of Games", 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    shapley_values = np.zeros(matrix.shape)
    for leaf_values, feature, lower, upper, probability in paths:
        points, weights = np.polynomial.legendre.leggauss((feature.shape[1] + 1) // 2)
        p_known = (points + 1) / 2
        weights = leaf_values[:, None, None] * weights / 2
        factor_off = probability[:, :, None] * (1 - p_known)
        factor_on = factor_off + p_known
        log_all_off = np.log(factor_off).sum(1)[:, :, None]
        log_ratio = np.log(factor_on / factor_off).swapaxes(1, 2)
        contrib_on = weights * (1 - probability[:, :, None]) / factor_on
        contrib_off = -weights / (1 - p_known)
        feature_one_hot = (np.arange(len(matrix))[:, None] == feature.ravel()).astype(
            float
        )
        for start in range(0, matrix.shape[1], _ROWS_AT_ONCE):
            rows = slice(start, start + _ROWS_AT_ONCE)
            feature_values = matrix[:, rows][feature]
            on_path = (feature_values > lower[:, :, None]) & (
                feature_values <= upper[:, :, None]
            )
            p_reach = np.exp(log_all_off + log_ratio @ on_path.astype(float))
            contributions = np.where(
                on_path, contrib_on @ p_reach, contrib_off @ p_reach
            )
            shapley_values[:, rows] += feature_one_hot @ contributions.reshape(
                feature.size, -1
            )
    return shapley_values
