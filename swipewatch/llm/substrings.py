"""Substring deduplication: remove long word sequences that already occur in an earlier document."""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    map_groups,
    map_text_column,
    unique_column_name,
    expand_struct,
)
from swipewatch.llm.passages import (
    MAX_OCCURRENCES,
    WORDS,
    AnchorRuns,
    find_anchor_runs,
    merge_covered_spans,
    gram_lengths,
    route_passages,
    batch_shards,
)
from swipewatch.llm.suffix_automaton import SuffixAutomaton

# An automaton has fewer than two states and three transitions per word. This is their size in a Python worker.
_AUTOMATON_BYTES_PER_WORD = 700
_BROADCAST_SHARD_BYTES = 64 << 20
_BATCH_BYTES = 1 << 20

_RESULT_SCHEMA = "removed_spans array<struct<start: long, end: long>>, kept_text binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_seen_passages(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_bytes: int = 256 << 20,
    max_occurrences: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Candidate duplicate passages are sharded, with one suffix automaton per shard (see ``passages``, which also covers
    ``max_occurrences``). If the automata's worst-case memory use fits in ``broadcast_bytes``, they are broadcast and
    documents are matched without a shuffle. Otherwise, each automaton stays in its shard's task and the candidate
    passages are shuffled to it. Both strategies produce the same result.

    Adds ``removed_spans``, the maximal removed spans as word offsets ``start`` and exclusive ``end``, and
    ``kept_text``, the remaining words with their trailing whitespace. Windows are matched against the original input.
    Rows with the same id, identical or not, are not deduplicated against each other. Rows with a null id are neither
    modified nor used as references. Null texts stay null, texts are never truncated, and empty input returns an empty
    result.
    """
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    routes = route_passages(
        valid_df,
        WORDS,
        min_words,
        F.col("first_id") < F.col("last_id"),
        max_occurrences,
    )
    size_expr = (
        f"sum((windows + {min_words}L) * {_AUTOMATON_BYTES_PER_WORD} + length(text))"
    )
    automata_bytes = routes.passages.selectExpr(size_expr).first()[0] or 0
    text = F.col("text").cast("binary")
    doc_id = F.col("doc_id").cast("long")
    if automata_bytes <= broadcast_bytes:
        shards = _broadcast_automata(
            routes.passages,
            min_words,
            math.ceil(automata_bytes / _BROADCAST_SHARD_BYTES),
        )
        result_df = expand_struct(
            documents,
            map_text_column(
                documents,
                partial(_match_and_remove, shards, min_words),
                _RESULT_SCHEMA,
                text,
                doc_id,
            ),
        )
    else:
        marks_schema = "key binary, start int, windows int, first_id long"
        marks_df = map_groups(
            routes.passages, "shard", partial(_find_seen_runs, min_words), marks_schema
        )
        marks_col = unique_column_name(documents, "marks")
        marked_df = routes.with_marks(documents, marks_df, marks_col)
        result = map_text_column(
            marked_df,
            partial(_remove_marked, min_words),
            _RESULT_SCHEMA,
            text,
            doc_id,
            marks_col,
        )
        result_df = expand_struct(marked_df, result).drop(marks_col)
    return result_df.withColumn("kept_text", F.col("kept_text").cast("string"))


class _PickledValue:
    """A wrapper that unpickles to the value in ``content``, so automata are deserialized only where they are used."""

    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def _find_anchors(texts: pa.Array, min_words: int) -> AnchorRuns:
    return find_anchor_runs(
        *WORDS.symbols(texts), min_words, gram_lengths(min_words)[0]
    )


def _broadcast_automata(
    passages: DataFrame, min_words: int, num_shards: int
) -> Broadcast:
    """Build one automaton per shard on the executors and broadcast each with its anchors for prefiltering documents."""

    def build_automata(shards: pa.RecordBatch) -> Iterator[dict]:
        for shard in batch_shards(shards, 1):
            words = map(bytes.split, shard["text"].to_pylist())
            automaton = SuffixAutomaton(zip(shard["first_id"].to_pylist(), words))
            yield {
                "pickled": [
                    pickle.dumps(
                        (
                            automaton,
                            np.unique(_find_anchors(shard["text"], min_words).anchor),
                        )
                    )
                ]
            }

    df = passages.select(
        F.pmod(F.xxhash64("shard"), F.lit(max(num_shards, 1))).alias("shard"),
        "text",
        "first_id",
    )
    automaton_rows = map_groups(df, "shard", build_automata, "pickled binary").collect()
    return passages.sparkSession.sparkContext.broadcast(
        [_PickledValue(row.pickled) for row in automaton_rows]
    )


def _match_and_remove(
    shards: Broadcast, min_words: int, texts: pa.Array, ids: pa.Array
) -> pa.Array:
    runs = _find_anchors(texts, min_words)
    matches = [[] for _ in range(len(texts))]
    for automaton, anchors in shards.value:
        for row in np.unique(runs.row[np.isin(runs.anchor, anchors)]).tolist():
            matches[row] += automaton.matches(texts[row].as_py().split(), min_words)
    return _remove_spans(min_words, texts, ids, matches)


def _find_seen_runs(min_words: int, shards: pa.RecordBatch) -> Iterator[dict]:
    for batch in batch_shards(shards, _BATCH_BYTES):
        marks = []
        for _, rows in groupby(batch.to_pylist(), itemgetter("shard")):
            passages = [
                (row["first_id"], row["last_id"], row["key"], row["text"].split())
                for row in rows
            ]
            min_id, max_id = min(map(itemgetter(0), passages)), max(
                map(itemgetter(1), passages)
            )
            # The last document is never a reference, and the first cannot duplicate an earlier one.
            automaton = SuffixAutomaton(
                (first_id, words)
                for first_id, _, _, words in passages
                if first_id < max_id
            )
            for _, last_id, key, words in passages:
                if last_id > min_id:
                    marks += [
                        (key, *run)
                        for run in automaton.matches(words, min_words)
                        if run[2] < last_id
                    ]
        if marks:
            yield dict(zip(("key", "start", "windows", "first_id"), zip(*marks)))


def _remove_marked(
    min_words: int, texts: pa.Array, ids: pa.Array, marks: pa.Array
) -> pa.Array:
    return _remove_spans(
        min_words,
        texts,
        ids,
        [map(dict.values, runs or ()) for runs in marks.to_pylist()],
    )


def _remove_spans(
    min_words: int, texts: pa.Array, ids: pa.Array, matches: list
) -> pa.Array:
    removed_spans, kept_texts = [], []
    for text, doc_id, runs in zip(texts.to_pylist(), ids.to_pylist(), matches):
        duplicates = (
            (start, windows)
            for start, windows, first_id in runs
            if doc_id is not None and first_id < doc_id
        )
        removed_spans.append(spans := merge_covered_spans(duplicates, min_words))
        kept_texts.append(_without(text, spans) if spans else text)
    columns = [pa.array(removed_spans, _SPANS_TYPE), pa.array(kept_texts, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_text"])


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    words = _WORD_AND_SPACE.findall(text)
    bounds = [0, *(bound for span in spans for bound in span), len(words)]
    return b"".join(
        b"".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
