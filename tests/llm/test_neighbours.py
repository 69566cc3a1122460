import math

import numpy as np
import pytest

from swipewatch.llm import queries
from swipewatch.llm.neighbours import (
    CellLayout,
    IndexSettings,
    MultiIndex,
    find_nearest_neighbours,
)
from tests.llm import corpora
from tests.support import assert_same_rows, make_df, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
SMALL_INDEX_SETTINGS = IndexSettings(
    sample_rows=500, trial_queries=100, shard_rows=200, block_queries=30
)


def reference_neighbours(rows, k):
    """Yield the exact ``k`` nearest neighbours, by cosine similarity, of each row whose id is divisible by 50."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query in np.flatnonzero(ids % 50 == 0):
        similarities = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [row for row in np.lexsort((ids, -similarities)) if row != query][:k]
        yield from (
            (int(ids[query]), rank, int(ids[row]), float(similarities[row]))
            for rank, row in enumerate(nearest, 1)
        )


def compute_recall(result_df, rows):
    similarities = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in reference_neighbours(rows, len(rows))
    }
    actual_rows = collect_rows(result_df)
    assert all(
        score == pytest.approx(similarities[query_id, neighbour_id], abs=1e-14)
        for query_id, _, neighbour_id, score in actual_rows
    )
    expected_pairs = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in reference_neighbours(rows, 5)
    }
    assert len(actual_rows) == len(expected_pairs)
    return len(
        expected_pairs
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual_rows}
    ) / len(expected_pairs)


def test_walk_orders_non_empty_cells_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = list(rng.normal(size=(2, 7, 3)))
    query = rng.normal(size=6)
    cell_sizes = rng.integers(0, 3, 49)
    distances = [
        np.sum((np.append(first, second) - query) ** 2)
        for first in codebooks[0]
        for second in codebooks[1]
    ]
    visited_cells = CellLayout(codebooks, np.append(0, cell_sizes.cumsum())).walk(query)
    assert list(visited_cells) == [
        cell for cell in np.argsort(distances) if cell_sizes[cell]
    ]


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 15))[rng.integers(0, 60, 4000)] + rng.normal(
        0, 0.3, (4000, 15)
    )
    rows = list(enumerate(matrix.tolist()))
    df = make_df(spark, VECTOR_SCHEMA, rows)
    index = MultiIndex(df, SMALL_INDEX_SETTINGS)
    depth = index.depth_for_recall(5, 0.98)
    assert depth < index.cell_count / 5
    assert (
        compute_recall(index.search(df.filter("vec_id % 50 = 0"), 5, depth), rows)
        >= 0.9
    )
    assert_same_rows(
        index.search(df.filter("vec_id % 50 = 0"), 5, None),
        list(reference_neighbours(rows, 5)),
    )


def test_duplicate_vectors_across_shards_break_ties_by_id(spark):
    matrix = np.random.default_rng(2).normal(size=(1500, 8))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    df = make_df(spark, VECTOR_SCHEMA, rows)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 150 = 0"), 5, settings=SMALL_INDEX_SETTINGS
    )
    assert_same_rows(
        result_df, [row for row in reference_neighbours(rows, 5) if row[0] % 150 == 0]
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    df = corpora.with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    result_df = find_nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 5)
    assert_same_rows(
        result_df, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 2, -1.0), (0, 3, 2, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = make_df(spark, VECTOR_SCHEMA, rows)
    assert find_nearest_neighbours(df, df, 5).collect() == []


def test_query_reaches_target_recall(spark, data_dir):
    rows = corpora.read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert compute_recall(queries.nearest_embeddings(spark, data_dir), rows) >= 0.9
