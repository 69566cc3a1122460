"""Suffix-array deduplication: remove every long byte substring that occurs more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import mark_group_starts, offsets_to_segment_ids
from swipewatch.llm.batches import (
    map_groups,
    map_text_column,
    unique_column_name,
    expand_struct,
)
from swipewatch.llm.passages import (
    BYTES,
    MAX_OCCURRENCES,
    merge_covered_spans,
    route_passages,
    batch_shards,
)
from swipewatch.llm.run_length_index import RunLengthIndex
from swipewatch.llm.text import utf8

_INDEX_BATCH_BYTES = 1 << 19
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 200, max_occurrences: int = MAX_OCCURRENCES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Candidate passages are partitioned into shards (see ``passages``, which also covers ``max_occurrences``). A run-length
    index is built per batch of shards, and positions whose matching statistic is at least ``min_bytes`` are marked.

    Adds ``removed_spans``, the maximal removed spans as ``start`` and exclusive ``end``, and ``kept_bytes``, which is
    binary because a span may end mid-character. All occurrences are removed, including the first. They may overlap or
    be in the same document, but never cross documents. Null text is treated as empty, ids are ignored and may be null,
    and duplicate rows count as repeats. Texts of any length are searched in full. Empty input gives no rows.
    """
    routed = route_passages(
        documents, BYTES, min_bytes, F.col("copies") > 1, max_occurrences
    )
    passages = routed.passages.select("shard", "key", "text", "copies")
    marks = map_groups(
        passages,
        "shard",
        partial(_find_repeated_runs, min_bytes),
        "key binary, start int, windows int",
    )
    marks_col = unique_column_name(documents, "marks")
    marked = routed.with_marks(documents, marks, marks_col)
    schema = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    result_struct = map_text_column(
        marked,
        partial(_remove_spans, min_bytes),
        schema,
        F.col("text").cast("binary"),
        marks_col,
    )
    return expand_struct(marked, result_struct).drop(marks_col)


def _find_repeated_runs(min_bytes: int, shards: pa.RecordBatch) -> Iterator[dict]:
    for passages in batch_shards(shards, _INDEX_BATCH_BYTES):
        data, offsets = utf8(passages["text"])
        is_repeated = (
            RunLengthIndex(
                data, offsets, passages["copies"].to_numpy()
            ).matching_statistics()
            >= min_bytes
        )
        passage_ids = offsets_to_segment_ids(offsets)
        starts = np.flatnonzero(mark_group_starts(is_repeated, passage_ids))
        starts, window_counts = (
            column[is_repeated[starts]]
            for column in (starts, np.diff(starts, append=len(data)))
        )
        rows = passage_ids[starts]
        yield {
            "key": passages["key"].take(rows),
            "start": starts - offsets[rows],
            "windows": window_counts,
        }


def _remove_spans(min_bytes: int, texts: pa.Array, marks: pa.Array) -> pa.Array:
    removed_spans, kept_bytes = [], []
    for text, runs in zip(texts.fill_null(b"").to_pylist(), marks.to_pylist()):
        removed_spans.append(
            spans := merge_covered_spans(
                ((run["start"], run["windows"]) for run in runs or ()), min_bytes
            )
        )
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        kept_bytes.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    columns = [pa.array(removed_spans, _SPANS_TYPE), pa.array(kept_bytes, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])
