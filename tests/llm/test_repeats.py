import hashlib
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swipewatch.llm import queries
from swipewatch.llm.arrays import lengths_to_offsets
from swipewatch.llm.passages import BYTES, find_anchor_runs, route_passages
from swipewatch.llm.repeats import remove_repeated_substrings
from swipewatch.llm.run_length_index import RunLengthIndex
from tests.llm import corpora
from tests.support import assert_same_rows


def reference_deduplicate(rows, length):
    """Remove repeated substrings by brute force, counting every substring of ``length`` bytes.

    Yield each document's ID, original bytes, removed spans and retained bytes.
    """
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\x01" * length
        spans = tuple(run.span() for run in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, text, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(result_df, rows, length):
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in reference_deduplicate(rows, length)
    )


def packed(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(string) for string in strings]
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab\0", min_size=1, max_size=14).map(str.encode),
        st.integers(1, 3),
        min_size=1,
    )
)
def test_matching_statistics_return_longest_repeat_at_each_position(text_counts):
    substring_counts = Counter()
    for text, weight in text_counts.items():
        substring_counts.update(
            [text[start:end] for end in range(len(text) + 1) for start in range(end)]
            * weight
        )
    expected = [
        sum(
            substring_counts[text[start:end]] > 1
            for end in range(start + 1, len(text) + 1)
        )
        for text in text_counts
        for start in range(len(text))
    ]
    assert (
        RunLengthIndex(*packed(text_counts), np.array([*text_counts.values()]))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_run_count_is_unchanged_by_duplicates_and_bounded_for_near_duplicates():
    text = corpora.generate_text(1, 200).encode()
    baseline_run_count = RunLengthIndex(*packed([text]), np.array([1])).run_count
    variants = [text[:pos] + b"#" + text[pos:] for pos in range(0, 1000, 50)]
    assert (
        RunLengthIndex(*packed([text]), np.array([10**9])).run_count
        == baseline_run_count
    )
    assert (
        RunLengthIndex(*packed(variants), np.ones(20, int)).run_count
        < 1.5 * baseline_run_count
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), max_size=5), st.integers(1, 8)
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size
):
    anchor_by_window, visited = {}, []
    for row, start, window_count, anchor, _ in zip(
        *find_anchor_runs(*packed(texts), 8, ngram_size)
    ):
        for pos in range(start, start + window_count):
            visited.append((row, pos))
            assert (
                anchor_by_window.setdefault(texts[row][pos : pos + 8], anchor) == anchor
            )
    assert visited == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 7)
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        (20, "b" * 200),
        (21, "c" * 201),
        (22, "d" * 150),
        (23, "d" * 150),
    ]
    result_df = remove_repeated_substrings(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    )
    assert_matches_reference(result_df, rows, 200)
    corpora.assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize("length", [1, 18])
def test_finds_all_matches_with_skewed_anchors(spark, length):
    rows = [(i, corpora.generate_text(i, 40, vocabulary=5)) for i in range(60)] + [
        (60, "z")
    ]
    assert_matches_reference(
        remove_repeated_substrings(
            corpora.make_documents_df(spark, rows), length, max_occurrences=2
        ),
        rows,
        length,
    )


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    shared_passage = corpora.generate_text("shared", 60)
    rows = [
        (
            n,
            f"{corpora.generate_text(n, 40)} {shared_passage} {corpora.generate_text(f'after {n}', 40)}",
        )
        for n in range(500)
    ]
    routes = route_passages(
        corpora.make_documents_df(spark, rows),
        BYTES,
        200,
        F.col("copies") > 1,
        max_occurrences=16,
    )
    assert routes.passages.groupBy("shard").count().agg(F.max("count")).first()[0] < 150
    all_windows_df = routes.passages.selectExpr("key", "0 AS start", "windows")
    marked_df = routes.with_marks(
        corpora.make_documents_df(spark, rows), all_windows_df, "marks"
    )
    assert all(
        prev.start + prev.windows < curr.start
        for row in marked_df.collect()
        for prev, curr in pairwise(row.marks)
    )


def test_handles_empty_input(spark):
    assert (
        remove_repeated_substrings(corpora.make_documents_df(spark, [])).collect() == []
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = corpora.read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in reference_deduplicate(rows, 200)
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)
