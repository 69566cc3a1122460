"""Tests for threshold tuning, ranking metrics and model selection."""

import math

import numpy as np
import pytest

from swipewatch.jobs.reports import write_trial_reports
from swipewatch.operators import ranking, selection, thresholds
from swipewatch.plans import evaluation
from swipewatch.settings import PromotionGates, ThresholdGrid
from tests.support import (
    assert_same_rows,
    average_precision,
    make_df,
    roc_auc,
    collect_rows,
)

SCORE_SCHEMA = "model string, class_label int, score double"
NO_GATES = PromotionGates(0, 0)


def scored(spark, **models):
    rows = [
        (model, int(label), float(score))
        for model, data in models.items()
        for label, score in zip(*data)
    ]
    return make_df(spark, SCORE_SCHEMA, rows)


@pytest.fixture(scope="module")
def models():
    rng = np.random.default_rng(4)
    labels = rng.random(3000) < 0.1
    continuous_scores = 1 / (1 + np.exp(2 - 2 * labels - rng.normal(size=3000)))
    return {
        "smooth": (labels, continuous_scores),
        "tied": (labels, np.round(continuous_scores * 200) / 200),
        "crowded": (labels, 0.5 + continuous_scores * 1e-6),
        "on_the_grid": (labels[:181], ThresholdGrid().points),
        "extreme": ([0, 1, 0, 1, 0], [-0.0, 0.0, 1.0, 1.0, 5e-324]),
        "textbook": ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]),
        "constant": ([0, 0, 0, 1], [0.5] * 4),
        "no_fraud": ([0, 0], [0.2, 0.99]),
        "all_fraud": ([1, 1], [0.96, 0.99]),
    }


def test_threshold_grid_is_not_rounded():
    assert ThresholdGrid().points == np.linspace(0.05, 0.95, 181).tolist()
    assert ThresholdGrid().points[24] == 0.16999999999999998


@pytest.mark.parametrize(
    "grid", [ThresholdGrid(), ThresholdGrid(0.0, 1.0, 3), ThresholdGrid(0.5, 0.5, 1)]
)
def test_threshold_sweep_matches_brute_force(spark, models, grid):
    level_counts_df = thresholds.count_classes_by_level(
        scored(spark, **models), ["model"], grid
    )
    expected = []
    for model, (labels, scores) in models.items():
        for index, threshold in enumerate(grid.points):
            confusion_counts = np.bincount(
                2 * np.array(labels) + (np.array(scores) >= threshold), minlength=4
            )
            expected.append((model, index, threshold, *confusion_counts.tolist()))
    assert_same_rows(
        thresholds.sweep_thresholds(level_counts_df, ["model"], grid).drop(
            "precision", "recall", "f1", "eligible"
        ),
        expected,
    )


def test_chooses_lowest_threshold_on_tie(spark):
    grid = ThresholdGrid(0.1, 0.9, 9)
    level_counts_df = thresholds.count_classes_by_level(
        scored(spark, only=([0, 0, 1, 1], [0.1, 0.2, 0.7, 0.9])), [], grid
    )
    chosen = thresholds.choose_threshold(level_counts_df, [], grid, NO_GATES).first()
    assert (chosen.threshold, chosen.f1) == (0.30000000000000004, 1.0)


def test_promotion_gates_are_inclusive_and_take_precedence_over_f1(spark):
    grid = ThresholdGrid(0.25, 0.75, 2)
    scores_df = scored(
        spark, only=([1] * 5 + [0] * 16, [0.9, 0.9, 0.9, 0.5, 0.1] + [0.5] * 16)
    )
    chosen_df = thresholds.choose_threshold(
        thresholds.count_classes_by_level(scores_df, [], grid), [], grid
    )
    assert collect_rows(
        chosen_df.select(
            "threshold", "recall", "precision", "eligible", "ungated_threshold"
        )
    ) == [(0.25, 0.8, 0.2, True, 0.75)]


def test_confusion_matrix_excludes_invalid_rows_and_has_zero_rates_without_alerts(
    spark,
):
    rows = [
        ("a", 0, 0.1),
        ("a", None, 0.9),
        ("a", 2, 0.9),
        ("a", 1, None),
        ("a", 1, math.nan),
        ("a", 1, 1.5),
    ]
    matrix_df = thresholds.compute_confusion_matrix(
        thresholds.filter_valid_scores(make_df(spark, SCORE_SCHEMA, rows)), ["model"]
    )
    assert collect_rows(matrix_df) == [("a", 1, 0, 0, 0, 0.0, 0.0, 0.0)]


def test_auc_is_exact_with_ties_and_null_when_undefined(spark, models, many_blocks):
    result_df = ranking.compute_ranking_metrics(
        scored(spark, **models), ["model"]
    ).select("model", "roc_auc", "pr_auc")
    expected = {
        model: (roc_auc(*data), average_precision(*data))
        for model, data in models.items()
    }
    assert expected["textbook"] == pytest.approx((0.75, 5 / 6)) and expected[
        "constant"
    ] == (0.5, 0.25)
    assert_same_rows(
        result_df, [(model, *aucs) for model, aucs in expected.items()], tolerance=1e-12
    )


def test_approx_auc_is_within_tolerance_even_for_clustered_scores(spark, models):
    estimates = ranking.estimate_ranking_metrics(
        scored(spark, **models), ["model"]
    ).collect()
    assert sorted(row.model for row in estimates) == sorted(models)
    for row in estimates:
        assert row.roc_auc == pytest.approx(roc_auc(*models[row.model]), abs=0.005)
        assert row.pr_auc == pytest.approx(
            average_precision(*models[row.model]), abs=0.01
        )


def test_approx_auc_works_without_grouping_keys(spark, models):
    (estimate,) = ranking.estimate_ranking_metrics(
        scored(spark, only=models["crowded"]), []
    ).collect()
    assert estimate.roc_auc == pytest.approx(roc_auc(*models["crowded"]), abs=0.005)


def test_approx_auc_is_within_tolerance_on_shared_dataset(spark, data_dir):
    estimates, roc_rows, pr_rows = (
        sorted(query(spark, data_dir).collect())
        for query in (
            evaluation.approx_ranking_metrics,
            evaluation.roc_auc,
            evaluation.average_precision,
        )
    )
    for estimate, roc_row, pr_row in zip(estimates, roc_rows, pr_rows, strict=True):
        assert estimate[:5] == pr_row[:5]
        assert estimate.roc_auc == pytest.approx(roc_row.roc_auc, abs=0.005)
        assert estimate.pr_auc == pytest.approx(pr_row.pr_auc, abs=0.01)


@pytest.mark.parametrize(("noise", "close_call"), [(0.0, "a"), (1e-12, "b")])
def test_model_selection_applies_criteria_in_priority_order(spark, noise, close_call):
    schema = """case string, model_type string, validation_pr_auc double, validation_f1 double,
        validation_recall double, validation_precision double"""
    candidates = {
        "gates first": [(0.9, 0.7, 0.7, 0.8), (0.8, 0.6, 0.9, 0.3)],
        "none eligible": [(0.5, 0.9, 0.1, 0.9), (0.6, 0.1, 0.1, 0.1)],
        "recall last": [(0.8, 0.6, 0.8, 0.9), (0.8, 0.6, 0.9, 0.3)],
        "full tie": [(0.8, 0.6, 0.9, 0.3), (0.8, 0.6, 0.9, 0.9)],
        "close call": [(0.8 + 1e-15, 0.5, 0.9, 0.3), (0.8, 0.6, 0.9, 0.3)],
    }
    rows = [
        (case, name, *metrics)
        for case, pair in candidates.items()
        for name, metrics in zip("ab", pair)
    ]
    selected_df = selection.select_best_candidates(
        make_df(spark, schema, rows), ["case"], pr_auc_noise=noise
    )
    gates_passed = selection.REASON_GATES_PASSED
    gates_failed = selection.REASON_GATES_FAILED
    assert {
        row.case: (row.model_type, row.selection_reason)
        for row in selected_df.collect()
    } == {
        "gates first": ("b", gates_passed),
        "none eligible": ("b", gates_failed),
        "recall last": ("b", gates_passed),
        "full tie": ("a", gates_passed),
        "close call": (close_call, gates_passed),
    }


def test_trial_report_includes_all_candidates_and_selection_ignores_test_split(
    spark, tmp_path
):
    rows = [
        *((1, "good", "validation", y, y, y * 0.9) for y in (0, 1)),
        *((1, "good", "test", 2 + y, y, 0.9 - y * 0.9) for y in (0, 1)),
        *((1, "bad", "validation", y, y, 0.9 - y * 0.9) for y in (0, 1)),
        *((1, "bad", "test", 2 + y, y, y * 0.9) for y in (0, 1)),
        (2, "untested", "validation", 0, 0, 0.5),
        (3, "untuned", "test", 0, 1, 0.5),
    ]
    first_report, second_report = sorted(
        write_trial_reports(
            make_df(spark, "candidate_scores", rows), tmp_path
        ).collect()
    )
    assert (
        first_report.selected_model,
        first_report.validation_pr_auc,
        first_report.test_f1,
    ) == ("good", 1.0, 0.0)
    assert {
        candidate.model_type: candidate.test.roc_auc
        for candidate in first_report.candidates
    } == {"bad": 1, "good": 0}
    assert (
        second_report.eligible,
        second_report.validation_pr_auc,
        second_report.test_recall,
    ) == (False, 0.0, 0.0)
