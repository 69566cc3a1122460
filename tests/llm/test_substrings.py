import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import queries
from swipewatch.llm.substrings import remove_seen_passages
from swipewatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpora
from tests.support import assert_same_rows

parametrize_join_strategy = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 28, 0], ids=["broadcast", "routed"]
)


def build_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def find_first_occurrences(passages, length):
    min_doc_ids = {}
    for doc_id, words in passages:
        for ngram in build_ngrams(words, length) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    return min_doc_ids


def reference_deduplicate(rows, length):
    """Remove n-grams that also occur in a document with a lower ID.

    Yield each document's ID, removed word count and retained words.
    """
    tokenized_docs = [(doc_id, corpora.split_words(text)) for doc_id, text in rows]
    min_doc_ids = find_first_occurrences(tokenized_docs, length)
    for doc_id, words in tokenized_docs:
        ngrams = build_ngrams(words, length) if doc_id is not None else ()
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        yield doc_id, len(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def assert_matches_reference(result_df, rows, length):
    actual = result_df.collect()
    removed_counts = [
        sum(end - start for start, end in row.removed_spans) for row in actual
    ]
    kept_words = [tuple(corpora.split_words(row.kept_text)) for row in actual]
    assert Counter(
        zip((row.doc_id for row in actual), removed_counts, kept_words)
    ) == Counter(reference_deduplicate(rows, length))
    assert all(row.kept_text == row.text for row in actual if not row.removed_spans)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-3, 3), st.text("abc", max_size=20))),
    st.text("abcd"),
    st.integers(1, 5),
)
def test_automaton_finds_min_doc_id_for_each_ngram(passages, query_text, length):
    min_doc_ids = find_first_occurrences(passages, length)
    runs = SuffixAutomaton(passages).matches(query_text, length)
    actual = {
        start + offset: doc_id
        for start, count, doc_id in runs
        for offset in range(count)
    }
    ngrams = build_ngrams(query_text, length)
    assert actual == {
        start: min_doc_ids[ngram]
        for start, ngram in enumerate(ngrams)
        if ngram in min_doc_ids
    }


@parametrize_join_strategy
def test_handles_edge_cases_and_conflicting_columns(spark, broadcast_bytes):
    rows = [
        *corpora.make_edge_case_rows(),
        (30, "la di " * 25),
        (31, "di la " * 24 + "di"),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    result_df = remove_seen_passages(docs_df, broadcast_bytes=broadcast_bytes)
    assert_matches_reference(result_df, rows, 50)
    corpora.assert_conflicting_columns_preserved(result_df)


@parametrize_join_strategy
def test_finds_all_matches_with_skewed_anchors(spark, broadcast_bytes):
    rows = [(i * 7 % 50, corpora.generate_text(i, 50, vocabulary=2)) for i in range(60)]
    result_df = remove_seen_passages(
        corpora.make_documents_df(spark, rows), 12, broadcast_bytes, max_occurrences=2
    )
    assert_matches_reference(result_df, rows, 12)


def test_preserves_whitespace_of_retained_words(spark):
    docs_df = corpora.make_documents_df(spark, [(1, "b c d"), (2, "a\nb  c d e\n\nf")])
    assert (
        remove_seen_passages(docs_df, 3).filter("doc_id = 2").first().kept_text
        == "a\ne\n\nf"
    )


def test_handles_empty_input(spark):
    assert remove_seen_passages(corpora.make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            removed_count + len(kept_words),
            removed_count,
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, removed_count, kept_words in reference_deduplicate(
            corpora.read_table_rows(data_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(queries.seen_passages(spark, data_dir), expected)
