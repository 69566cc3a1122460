import math
from collections import Counter

import pytest

from swipewatch.llm import queries
from swipewatch.llm.mixing import (
    mix,
    compute_sampling_rates,
    weights_by_name,
    round_robin_weights,
    with_copy_counts,
)
from tests.llm import corpora
from tests.support import assert_same_rows, collect_rows

SOURCE_DOCUMENT_SCHEMA = f"{corpora.DOCUMENT_SCHEMA}, source string"


def test_excess_from_capped_sources_is_redistributed_until_none_exceeds_max_rate(spark):
    # In code point order the weights are 3, 1, 2, 3, 1. Z and the empty source are capped first, and b only afterwards.
    sizes = {"Z": 10, "a": 500, "b": 190, "é": 0, None: 300}
    df = corpora.make_documents_df(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCE_DOCUMENT_SCHEMA,
    )
    rates_df = compute_sampling_rates(
        df, round_robin_weights([3, 1, 2]), total_share=1.5, max_rate=2
    )
    assert_same_rows(
        rates_df.select("source", "source_size", "weight", "target", "rate"),
        [
            ("Z", 10, 3.0, 20.0, 2.0),
            ("a", 500, 1.0, 550.0, 550 / 500),
            ("b", 190, 2.0, 380.0, 2.0),
            ("é", 0, 3.0, 0.0, 0.0),
            (None, 300, 1.0, 550.0, 550 / 300),
        ],
    )


def test_unreachable_total_caps_every_source(spark):
    df = corpora.make_documents_df(
        spark, [(1, "w w", "a"), (2, "w", "b")], SOURCE_DOCUMENT_SCHEMA
    )
    rates_df = compute_sampling_rates(
        df, round_robin_weights([1]), total_share=9, max_rate=2
    )
    assert_same_rows(rates_df.select("source", "target"), [("a", 4.0), ("b", 2.0)])


def test_upsampling_and_downsampling_are_independent_of_partitioning(spark):
    df = corpora.make_documents_df(
        spark,
        [(doc_id, "same text", "abc"[doc_id % 3]) for doc_id in range(9000)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    rates_df = compute_sampling_rates(
        df, weights_by_name({"a": 9, "b": 1, "absent": 5}), total_share=1
    )
    mixed_rows = collect_rows(mix(df, rates_df))
    copy_counts = Counter(mixed_rows)
    assert {(source, count) for (_, _, source), count in copy_counts.items()} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }
    assert Counter(source for _, _, source in mixed_rows) == pytest.approx(
        {"a": 8100, "b": 900}, abs=90
    )
    assert (
        Counter(collect_rows(mix(df.repartition(7), rates_df)))
        == copy_counts
        != Counter(collect_rows(mix(df, rates_df, seed=1)))
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, [None, "", "a"][(doc_id or 0) % 3])
        for doc_id, text in corpora.make_edge_case_rows()
    ]
    df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    ).selectExpr("*", "7 rate", "7 copies")
    rates_df = compute_sampling_rates(
        df, weights_by_name({None: 1}, default=1), total_share=2, max_rate=2
    )
    mixed_df = mix(df, rates_df)
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source", "rate", "copies"),
        [(*row, 7, 7) for row in rows] * 2,
    )
    corpora.assert_conflicting_columns_preserved(mixed_df)
    corpora.assert_conflicting_columns_preserved(with_copy_counts(df, rates_df))


def test_empty_input(spark):
    empty_df = corpora.make_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert mix(empty_df, queries.default_sampling_rates(empty_df)).collect() == []


def test_query_meets_source_targets_within_tolerance(spark, data_dir):
    texts = dict(corpora.read_table_rows(data_dir, "documents", "doc_id", "text"))
    rows = queries.source_mix(spark, data_dir).collect()
    assert len(rows) == len(texts) and all(
        row.size == len(corpora.split_words(texts[row.doc_id])) for row in rows
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        fractional_rate = target / sum(row.size for row in source_rows) % 1
        stddev = math.sqrt(
            fractional_rate
            * (1 - fractional_rate)
            * sum(row.size**2 for row in source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 3.5 * stddev
        assert all(row.taken <= 2 * row.size for row in source_rows)
