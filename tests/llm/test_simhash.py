import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from swipewatch.llm import queries
from swipewatch.llm.components import EDGE_SCHEMA, connected_components
from swipewatch.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    grid_masks,
    group_near_duplicates,
)
from tests.llm import corpora
from tests.support import assert_same_rows, make_df, collect_rows


def reference_fingerprint(text):
    words = corpora.split_words(corpora.lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        (None, "only here"),
        (50, "ONLY  Three words"),
        (51, "only three\nwords"),
    ]
    result_df = group_near_duplicates(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, signed(fp), component_id)
        for doc_id, fp, component_id in reference_clusters(rows)
    ]
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    corpora.assert_conflicting_columns_preserved(result_df)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    first, second, third = (corpora.generate_text(seed, 300) for seed in range(3))
    rows = [(5, first), (3, first + " more"), (None, first), (7, second), (7, second)]
    rows += [(None, third), (8, None), (9, "")]
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, rows)
    ).selectExpr("*", "1 AS fingerprint")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(3, 1), (7, 1), (None, 1), (8, 1)],
    )


@pytest.mark.parametrize(("distance", "block_size"), [(4, 512), (4, 8), (1, 8)])
def test_grid_join_components_match_all_pairs_comparison(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < 700:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(map(signed, fingerprints))
    edges_df = link_similar_fingerprints(
        make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        distance,
        block_size,
    )
    assert find_connected_components(
        fingerprints, collect_rows(edges_df)
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("points", [10, 10**8, 10**10])
def test_any_four_axes_are_excluded_by_at_least_one_grid_mask(points):
    masks = np.array(grid_masks(points, 4)).view(np.uint64)
    for axes in combinations(range(32), 4):
        assert not (masks & np.uint64(sum(3 << 2 * axis for axis in axes))).all()


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(0).sample(range(1000), 150)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:140]),
        *combinations(nodes[140:], 2),
    ]
    edges_df = make_df(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    expected = [
        (node, min(members))
        for node, members in find_connected_components(nodes, edges).items()
        if node != min(members)
    ]
    assert_same_rows(connected_components(edges_df, links_per_task=60), expected)


def test_handles_empty_input(spark):
    empty_df = corpora.make_documents_df(spark, [])
    assert (
        group_near_duplicates(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    clusters = reference_clusters(
        corpora.read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in clusters
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
