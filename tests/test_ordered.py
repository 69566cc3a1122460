"""Tests that block-wise window operations match a sequential per-group loop and split skewed groups."""

import random
from itertools import groupby

import pytest

from swipewatch.operators import ordered
from tests.support import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_blocks")

SCHEMA = "key string, moment bigint, id bigint, value int"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: most share one key, about half share one ``moment``, and IDs are sparse."""
    rng = random.Random(2)
    ids = rng.sample(range(-1000, 1000), 600) + [2**62, -(2**62)]
    keys = rng.choices(["hot", "warm", "rare"], [30, 5, 1], k=len(ids))
    moments = [rng.choice([5, rng.randrange(10)]) for _ in ids]
    return [
        (key, moment, row_id, int(rng.random() < 0.1))
        for key, moment, row_id in zip(keys, moments, ids)
    ]


def sort_and_group_rows(rows, sort_key, descending=False):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=sort_key, reverse=descending), lambda row: row[0]
        )
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_computes_sum_and_max_over_preceding_rows(spark, rows, descending):
    rows = [*rows, (None, 0, 1, 1), (None, 0, 900, 1)]
    blocks_df = ordered.assign_blocks_by_quantile(make_df(spark, SCHEMA, rows), "id")
    result_df = ordered.with_preceding_aggregates(
        blocks_df,
        ["key"],
        ["id"],
        sums={"total": "value"},
        maxima={"latest": "moment"},
        descending=descending,
    )
    expected = [
        (
            *row,
            sum(preceding[3] for preceding in group[:i]),
            max((preceding[1] for preceding in group[:i]), default=None),
        )
        for group in sort_and_group_rows(
            rows, lambda row: (row[0] or "", row[2]), descending
        )
        for i, row in enumerate(group)
    ]
    assert_same_rows(result_df.drop(ordered.BLOCK_COLUMN), expected)


def test_row_numbers_continue_from_offset(spark, rows):
    blocks_df = ordered.assign_blocks_by_range(
        make_df(spark, SCHEMA, rows), ["key"], ["moment", "id"]
    )
    offsets_df = make_df(
        spark, "key string, number bigint", [("hot", 1000), ("absent", 5)]
    )
    result_df = ordered.with_row_number(
        blocks_df, ["key"], ["moment", "id"], "number", offsets_df
    )
    expected = [
        (*row, n + 1000 * (row[0] == "hot"))
        for group in sort_and_group_rows(rows, None)
        for n, row in enumerate(group, 1)
    ]
    assert_same_rows(result_df.drop(ordered.BLOCK_COLUMN), expected)


def test_detects_changes_across_block_boundaries(spark, rows):
    blocks_df = ordered.assign_blocks_by_range(
        make_df(spark, SCHEMA, rows), ["key"], ["moment", "id"]
    )
    result_df = ordered.with_change_flag(
        blocks_df, ["key"], ["moment", "id"], "value", "changed"
    )
    expected = [
        (*row, i == 0 or row[3] != group[i - 1][3])
        for group in sort_and_group_rows(rows, None)
        for i, row in enumerate(group)
    ]
    assert_same_rows(result_df.drop(ordered.BLOCK_COLUMN), expected)


@pytest.mark.parametrize(
    "value",
    [lambda row: row[3], lambda row: row[2] % 3, lambda row: 0],
    ids=["long runs", "short runs", "one run"],
)
def test_merges_consecutive_runs_across_block_boundaries(spark, rows, value):
    rows = [(*row[:3], value(row)) for row in rows]
    result_df = ordered.collapse_consecutive_runs(
        make_df(spark, SCHEMA, rows), ["key"], ["moment", "id"], "value"
    )
    expected = [
        (run[0][0], run_no, run[0][3], len(run), run[0][2], run[-1][2])
        for group in sort_and_group_rows(rows, None)
        for run_no, run in enumerate(
            (list(run) for _, run in groupby(group, lambda row: row[3])), start=1
        )
    ]
    assert_same_rows(
        result_df.selectExpr(
            "key", "run_no", "value", "n_rows", "first.id AS a", "last.id AS b"
        ),
        expected,
    )


def test_block_assignment_splits_skewed_group(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    for blocks_df in (
        ordered.assign_blocks_by_quantile(df, "id"),
        ordered.assign_blocks_by_range(df, ["key"], ["moment", "id"]),
    ):
        assert (
            max(
                size
                for _, size in collect_rows(
                    blocks_df.groupBy(ordered.BLOCK_COLUMN).count()
                )
            )
            < len(rows) / 5
        )


def test_empty_input_returns_empty_output(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert ordered.with_row_number(
        ordered.assign_blocks_by_quantile(empty_df, "id"), [], ["id"], "number"
    ).isEmpty()
    assert ordered.collapse_consecutive_runs(
        empty_df, ["key"], ["id"], "value"
    ).isEmpty()
