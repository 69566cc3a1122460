import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import queries
from swipewatch.llm.tokenizing import (
    decode,
    default_tokenizer_path,
    encode,
    load_tokenizer,
)
from swipewatch.llm.word_bpe import BpeMerges
from tests.llm import corpora
from tests.support import assert_same_rows, make_df

FRAGMENTS = [
    "'",
    "'s",
    "'LL",
    "re",
    "e",
    "\u0301",
    "ΑΣ",
    "İ",
    "ß",
    "<|endoftext|>",
    "<|",
    "</w>",
    "12",
    "½",
]
FRAGMENTS += ["!", "aaa", "<|STARTOFTEXT|>"]
FRAGMENTS += [
    " ",
    "\n",
    "\u00a0",
    "\x85",
    "\x1c",
    "\u200b",
    "\u1100",
    "\u1161",
    "\u0338",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(default_tokenizer_path())


def round_trip(tokenizer, texts):
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return list(zip(ids, tokenizer.decode_batch(ids, skip_special_tokens=False)))


def assert_matches_reference(reference_tokenizer, texts):
    tokenizer = load_tokenizer(default_tokenizer_path())
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    decoded = tokenizer.decode(ids)
    for text, *actual, expected in zip(
        texts,
        ids.to_pylist(),
        decoded.to_pylist(),
        round_trip(reference_tokenizer, texts),
    ):
        assert tuple(actual) == expected, ascii(text[:200])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_matches_reference_tokenizer_on_edge_cases(library, texts):
    assert_matches_reference(library, texts)


def test_matches_reference_tokenizer_across_unicode_scripts(library):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference(
        library,
        [
            "a".join(characters[start : start + 9])
            for start in range(0, len(characters), 9)
        ],
    )


def test_matches_reference_tokenizer_across_word_lengths(library):
    rng = random.Random(0)
    alphabets = ("a", "ha", "!.", "etaoin")
    words = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(1, 130)
    ]
    assert_matches_reference(
        library, [*words, "".join(rng.choices("abcdefé", k=50_000))]
    )


def test_invalid_merge_proposal_is_detected_and_corrected():
    a, b, c, bc, ab = range(5)
    merges = BpeMerges([(b, c, bc), (a, b, ab)], 5)
    symbols = np.array([a, b, c])
    assert merges.propose(symbols, np.array([0]), np.array([3])).tolist() == [ab, -1, c]
    assert merges.compatible(np.array([ab, a]), np.array([c, bc])).tolist() == [
        False,
        True,
    ]
    assert merges.encode(symbols, np.array([0, 3])).tolist() == [a, bc, -1]


def test_token_proposal_is_independent_of_adjacent_vocabulary_entries():
    a, b, c, ab, cc, bc = range(6)
    merges = BpeMerges([(b, c, bc), (a, b, ab), (c, c, cc)], 6)
    assert merges.propose(np.array([a, b]), np.array([0]), np.array([2])).tolist() == [
        ab,
        -1,
    ]


def test_handles_edge_cases_and_conflicting_columns(spark, library):
    doc_ids, texts = zip(*corpora.make_edge_case_rows())
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, corpora.make_edge_case_rows())
    )
    result_df = decode(
        encode(docs_df, default_tokenizer_path()), default_tokenizer_path()
    )
    expected = [
        (doc_id, *ids_and_text)
        for doc_id, ids_and_text in zip(doc_ids, round_trip(library, texts))
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
    corpora.assert_conflicting_columns_preserved(result_df)


def test_handles_invalid_utf8_and_invalid_token_ids(spark, library):
    invalid_utf8_df = encode(
        spark.sql("SELECT string(X'61FF') AS text"), default_tokenizer_path()
    )
    assert (
        invalid_utf8_df.select("token_ids").first()[0]
        == round_trip(library, ["a\ufffd"])[0][0]
    )
    invalid_ids_df = make_df(
        spark, "token_ids array<int>", [([0, None, -1, 10**6, 1],), (None,)]
    )
    assert_same_rows(
        decode(invalid_ids_df, default_tokenizer_path()).select("decoded"),
        [('! "',), ("",)],
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        load_tokenizer(
            str(Path(default_tokenizer_path()).with_name("byte_bpe_50k.json"))
        )


def test_handles_empty_input(spark):
    assert (
        encode(
            corpora.make_documents_df(spark, []),
            default_tokenizer_path(),
            with_decoded=True,
        ).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, data_dir, library):
    doc_ids, texts = zip(
        *corpora.read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, (ids, decoded) in zip(doc_ids, round_trip(library, texts))
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
