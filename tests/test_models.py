"""Tests for scoring, explainability and persistence of linear and random forest models."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from swipewatch.models.bundle import (
    BundleNotFound,
    load_bundle,
    local_version,
    save_bundle,
)
from swipewatch.models.catalog import Catalog, publish_bundle
from swipewatch.models.forest import Forest
from swipewatch.operators import backtests, explanations
from swipewatch.plans import scoring
from swipewatch.schema import NAME_TO_COLUMN, FEATURE_NAMES
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_linear_bundle,
    collect_rows,
    make_transaction,
)

USED_FEATURES = ("Time", "V1", "V2", "Amount")


def generate_random_tree(rng, depth, leaf_probability):
    """Generate a tree of nested ``(feature, split, left, right)`` tuples with fraud probabilities as leaves.

    Features can repeat along a path, and split values can equal the test rows' feature values.
    """
    if depth == 0 or rng.random() < leaf_probability:
        return float(rng.random())
    children = [
        generate_random_tree(rng, depth - 1, leaf_probability) for _ in range(2)
    ]
    return str(rng.choice(USED_FEATURES)), float(rng.integers(0, 6)), *children


def flatten_tree(tree, tree_no, node_no=5):
    node_key = ("1", tree_no, node_no)
    if isinstance(tree, float):
        # A node is a leaf if its feature, split or either child is null.
        split_fields = [
            None if i == node_no % 4 else value
            for i, value in enumerate(["V9", 0.0, 5, 5])
        ]
        return [(*node_key, *split_fields, tree)]
    feature, split, left, right = tree
    descendants = flatten_tree(left, tree_no, 2 * node_no + 1) + flatten_tree(
        right, tree_no, 2 * node_no
    )
    return [
        *descendants,
        (*node_key, feature, split, 2 * node_no + 1, 2 * node_no, 0.5),
    ]


def compute_conditional_expectation(tree, row, known_features, background):
    """Return the tree's expected output conditioned on the ``known_features`` of ``row``."""
    if isinstance(tree, float):
        return tree
    feature, split, *children = tree
    branch_samples = [
        [
            sample
            for sample in background
            if (sample[NAME_TO_COLUMN[feature]] > split) == branch
        ]
        for branch in (False, True)
    ]
    if feature in known_features:
        branch = row[NAME_TO_COLUMN[feature]] > split
        return compute_conditional_expectation(
            children[branch], row, known_features, branch_samples[branch]
        )
    weights = [
        len(samples) if background else count_leaves(child)
        for samples, child in zip(branch_samples, children)
    ]
    return np.average(
        [
            compute_conditional_expectation(child, row, known_features, samples)
            for samples, child in zip(branch_samples, children)
        ],
        weights=weights,
    )


def count_leaves(tree):
    return (
        1 if isinstance(tree, float) else count_leaves(tree[2]) + count_leaves(tree[3])
    )


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    return [
        make_transaction(
            n,
            **{
                NAME_TO_COLUMN[name]: float(rng.integers(0, 7))
                for name in USED_FEATURES
            },
        )
        for n in range(40)
    ]


@pytest.fixture(scope="module")
def trees():
    rng = np.random.default_rng(6)
    tree_params = [(0, 0), (8, 0), (7, 0), (5, 0.1), (5, 0.1)]
    return [
        generate_random_tree(rng, depth, leaf_probability)
        for depth, leaf_probability in tree_params
    ]


def make_forest_bundle(spark, trees, threshold=0.5, **options):
    nodes_df = make_df(
        spark,
        "forest_nodes",
        [row for n, tree in enumerate(trees) for row in flatten_tree(tree, 10 * n)],
    )
    return replace(
        make_linear_bundle(threshold=threshold),
        model=Forest(nodes_df, **options),
        model_type="random_forest",
    )


def test_probability_equal_to_threshold_triggers_alert(spark):
    scored_row = (
        make_linear_bundle(threshold=0.5)
        .score(make_df(spark, "transactions", [make_transaction(1)]))
        .first()
    )
    assert (scored_row.fraud_probability, scored_row.predicted_class) == (0.5, 1)


def test_probability_saturates_for_extreme_inputs(spark):
    extreme_rows = [
        make_transaction(1, v1=1e308, v2=-1.7e308),
        make_transaction(2, v1=1.7e308, v2=-1e308),
        make_transaction(3, v1=-1e5),
    ]
    scored_df = make_linear_bundle(v1=50.0, v2=50.0).score(
        make_df(spark, "transactions", extreme_rows)
    )
    assert sorted(collect_rows(scored_df.select("txn_id", "fraud_probability"))) == [
        (1, 0.0),
        (2, 1.0),
        (3, 0.0),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_nodes": 520}], ids=["at once", "in lots"]
)
def test_forest_score_is_mean_of_tree_predictions(spark, rows, trees, options):
    scored_df = make_forest_bundle(spark, trees, **options).score(
        make_df(spark, "transactions", rows)
    )
    expected = [
        (
            row["txn_id"],
            np.mean(
                [
                    compute_conditional_expectation(tree, row, USED_FEATURES, [])
                    for tree in trees
                ]
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        scored_df.select("txn_id", "fraud_probability"), expected, tolerance=1e-14
    )


def test_forest_rejects_cyclic_nodes(spark):
    with pytest.raises(ValueError, match="do not form a tree"):
        Forest(
            make_df(spark, "forest_nodes", [("1", 0, 0, "V1", 0.0, 0, 0, 0.5)])
        ).tree_count


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_nodes": 520}], ids=["at once", "in lots"]
)
def test_forest_contributions_match_brute_force_shapley_values(
    spark, rows, trees, options
):
    bundle = make_forest_bundle(spark, trees, threshold=0.0, **options)
    explanations_df = explanations.explain_forest_alerts(
        make_df(spark, "transactions", rows), bundle
    ).filter("txn_id < 4")
    subsets = [
        frozenset(subset)
        for size in range(len(USED_FEATURES) + 1)
        for subset in combinations(USED_FEATURES, size)
    ]
    expected = []
    for row in rows[:4]:
        coalition_values = {
            coalition: np.mean(
                [
                    compute_conditional_expectation(tree, row, coalition, rows)
                    for tree in trees
                ]
            )
            for coalition in subsets
        }
        for name in FEATURE_NAMES:
            weighted_contributions = (
                (coalition_values[coalition] - coalition_values[coalition - {name}])
                / math.comb(len(USED_FEATURES) - 1, len(coalition) - 1)
                / len(USED_FEATURES)
                for coalition in subsets
                if name in coalition
            )
            expected.append(
                (
                    row["txn_id"],
                    name,
                    pytest.approx(sum(weighted_contributions), abs=1e-9),
                )
            )
    assert sorted(
        collect_rows(explanations_df.select("txn_id", "feature", "contribution"))
    ) == sorted(expected)


def test_saved_forest_explanations_cover_every_alert_and_sum_to_prediction(
    spark, data_dir
):
    predictions_pdf = (
        scoring.batch_score_forest(spark, data_dir)
        .toPandas()
        .set_index("txn_id")
        .sort_index()
    )
    explanations_by_txn = (
        scoring.forest_explanations(spark, data_dir)
        .toPandas()
        .sort_values("rank_no")
        .groupby("txn_id")
    )
    alerts_pdf = predictions_pdf[predictions_pdf.predicted_class == 1]
    assert explanations_by_txn.size().to_dict() == dict.fromkeys(
        alerts_pdf.index, len(FEATURE_NAMES)
    )
    assert explanations_by_txn.contribution.is_monotonic_decreasing.all()
    np.testing.assert_allclose(
        explanations_by_txn.base_value.first(), predictions_pdf.fraud_probability.mean()
    )
    np.testing.assert_allclose(
        explanations_by_txn.base_value.first() + explanations_by_txn.contribution.sum(),
        alerts_pdf.fraud_probability,
    )


def test_linear_explanations_break_ties_by_feature_order(spark):
    transactions_df = make_df(
        spark,
        "transactions",
        [make_transaction(1, time_s=4.0, v9=4.0), make_transaction(2, v9=-4.0)],
    )
    explanations_df = explanations.explain_linear_alerts(
        transactions_df, make_linear_bundle(time_s=-0.5, v1=-1.0, v9=1.0)
    )
    assert_same_rows(
        explanations_df, [(1, 1, "V9", 4.0), (1, 2, "V1", 0.0), (1, 3, "V2", 0.0)]
    )


def test_load_bundle_returns_requested_or_latest_version(spark, tmp_path, rows, trees):
    with pytest.raises(BundleNotFound):
        load_bundle(spark, tmp_path)
    linear = make_linear_bundle(local_version(START), v1=0.1 + 0.2)
    forest = make_forest_bundle(spark, trees)
    save_bundle(spark, linear, tmp_path)
    save_bundle(spark, forest, tmp_path)
    assert load_bundle(spark, tmp_path, "local-2026-03-08T00:00:00+00:00") == linear
    latest = load_bundle(spark, tmp_path)
    transactions_df = make_df(spark, "transactions", rows)
    assert latest.info() == forest.info()
    assert_same_rows(
        latest.score(transactions_df), forest.score(transactions_df), tolerance=0
    )
    with pytest.raises(BundleNotFound):
        load_bundle(spark, tmp_path, "unknown")


def test_published_bundles_round_trip_without_duplicates(spark, tmp_path, rows, trees):
    linear = make_linear_bundle("2", v1=0.5)
    forest = make_forest_bundle(spark, trees)
    for bundle in (linear, forest, forest):
        publish_bundle(spark, bundle, tmp_path)
    loaded_linear, loaded_forest = Catalog.read(spark, tmp_path)
    transactions_df = make_df(spark, "transactions", rows)
    assert loaded_linear == linear and loaded_forest.info() == forest.info()
    assert_same_rows(
        loaded_forest.score(transactions_df), forest.score(transactions_df), tolerance=0
    )


def test_catalog_skips_incomplete_bundles(spark):
    linear_params = {
        "intercept": 0.0,
        "centers": [0.0] * 30,
        "scales": [1.0] * 30,
        "weights": [0.0] * 30,
    }
    common_fields = {
        "model_name": "m",
        "threshold": 0.5,
        "feature_columns": FEATURE_NAMES,
        "trained_at": START,
        **linear_params,
    }
    bundles = [{**common_fields, "model_version": version} for version in ("10", "9")]
    bundles.append(
        {
            **common_fields,
            "model_version": "11",
            "trained_at": timestamp_at(days=1),
            "scales": None,
        }
    )
    catalog = Catalog(
        make_df(spark, "model_bundles", bundles), make_df(spark, "forest_nodes", [])
    )
    latest = catalog.newest_linear()
    assert (latest.model_version, latest.model_type, latest.trained_at) == (
        "9",
        "logistic_regression",
        START,
    )
    with pytest.raises(BundleNotFound):
        catalog.newest_forest()
    result_df = backtests.backtest(
        make_df(spark, "transactions", [make_transaction(1)]), catalog
    )
    assert_same_rows(
        result_df.select("model_version", "fp", "pr_auc"),
        [("10", 1, None), ("9", 1, None)],
    )


def test_shadow_comparison_includes_zero_count_prediction_pairs(spark):
    comparison_df = backtests.compare_shadow_model(
        make_df(spark, "transactions", [make_transaction(1)]),
        make_linear_bundle(threshold=0.4),
        make_linear_bundle(threshold=0.6),
    )
    assert_same_rows(
        comparison_df,
        [
            (0, 0, 0, 0.0, None),
            (0, 1, 0, 0.0, None),
            (1, 0, 1, 10.0, 0.0),
            (1, 1, 0, 0.0, None),
        ],
    )
