"""Co-locate identical windows of a corpus in small shards, so that each shard can be indexed independently.

A *window* is a fixed number of consecutive bytes or words. Its *anchor* (minimizer) is the minimum hash of its n-grams,
which depends only on its content and rarely changes between adjacent windows. Windows with a unique anchor cannot be
duplicates, so their text is not extracted. The rest are extracted as *passages*, or runs of windows, and routed to the
shard of one occurrence of their anchor. Duplicate passages are collapsed into one row with a count.

A frequent anchor would produce a skewed shard. Its distinct passages are rerouted using longer, more selective n-grams,
and finally using the whole window. As a result, every shard is small, every candidate duplicate window belongs to
exactly one passage, and identical windows share a shard. N-gram hashes are used only for routing: the shard's index
determines whether two windows match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.sql import let
from swipewatch.llm.arrays import (
    to_list_array,
    mark_group_starts,
    latest,
    lots,
    lengths_to_offsets,
    range_hashes,
)
from swipewatch.llm.batches import map_batches, unique_column_name
from swipewatch.llm.text import WordBatch, document_key, batch_texts, utf8
from swipewatch.operators.grouping import aggregate
from swipewatch.session import materialize_as_table

MAX_OCCURRENCES = 64

# The number of consecutive windows of a text that share a shard, and the approximate maximum per passage.
_BLOCK_SIZE = 1024
_CHUNK_SIZE = 1 << 15
_BATCH_BYTES = 1 << 20

_OCCURRENCE_COLUMNS = ("copies", "first_id", "last_id")
_OCCURRENCE_SCHEMA = "copies long, first_id long, last_id long"
_OCCURRENCE_AGGREGATES = (
    "sum(copies) AS copies",
    "min(first_id) AS first_id",
    "max(last_id) AS last_id",
)


class TextUnit(NamedTuple):
    """A window's token type, with functions to encode a batch as integer symbols and to split and join one text."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(texts)
    return words.hashes(), words.offsets


BYTES = TextUnit(utf8, bytes, bytes)
WORDS = TextUnit(_hash_words, bytes.split, b" ".join)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``picks`` counts the anchor's selected positions in each run."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    picks: np.ndarray


class RoutedPassages(NamedTuple):
    """The distinct ``passages`` with their ``shard``, and their source positions at each routing level.

    Each passage has a ``key``, its ``text``, and counts of its ``windows`` and ``copies``. ``first_id`` and ``last_id``
    are the minimum and maximum ids of the documents it was extracted from.
    """

    passages: DataFrame
    origins: list[DataFrame]

    def with_marks(
        self, documents: DataFrame, marks: DataFrame, output_col: str
    ) -> DataFrame:
        """Map ``marks`` back to their source documents as an array column, which is null for unmarked documents.

        A mark has a passage ``key``, the ``start`` of a run of ``windows`` in it, and optional labels. Adjacent runs
        with the same labels are merged at each level, so each source text gets one short array.
        """
        labels = marks.drop("key", "start", "windows").columns
        mark_struct = f"struct({', '.join(['start', 'windows', *labels])})"
        passage_marks = materialize_as_table(
            aggregate(marks, ["key"], f"collect_list({mark_struct}) AS marks"), "marks"
        )
        shifted_fields = ", ".join(
            [
                "each.start + place AS start",
                *(f"each.{field}" for field in ("windows", *labels)),
            ]
        )
        shifted_marks = F.expr(
            f"flatten(transform(places, place -> transform(marks, each -> struct({shifted_fields}))))"
        )
        propagated_marks = passage_marks.limit(0)
        for origins in reversed(self.origins):
            joined = origins.join(
                passage_marks.unionByName(propagated_marks), "key"
            ).withColumn("marks", shifted_marks)
            parent_marks = aggregate(
                joined, ["parent"], "flatten(collect_set(marks)) AS marks"
            )
            propagated_marks = parent_marks.selectExpr(
                "parent AS key", f"{_merge_adjacent_runs('marks', labels)} AS marks"
            )
        join_key = unique_column_name(documents, "document_key")
        return (
            documents.withColumn(join_key, document_key())
            .join(propagated_marks.toDF(join_key, output_col), join_key, "left")
            .drop(join_key)
        )


def _merge_adjacent_runs(marks: str, labels: Sequence[str]) -> str:
    """Build SQL that merges adjacent runs with the same labels in an array of disjoint marks."""

    def merges_with_next(index: str) -> str:
        left = f"get(sorted, {index})"
        right = f"get(sorted, {index} + 1)"
        same_labels = "".join(
            f" AND {left}.{label} = {right}.{label}" for label in labels
        )
        return f"({left}.start + {left}.windows = {right}.start{same_labels}) IS TRUE"

    fields = [
        "head.start",
        "tail.start + tail.windows - head.start AS windows",
        *(f"head.{label}" for label in labels),
    ]
    return let(
        sorted=f"sort_array({marks})",
        heads=f"filter(sorted, (mark, number) -> NOT {merges_with_next('number - 1')})",
        tails=f"filter(sorted, (mark, number) -> NOT {merges_with_next('number')})",
        result=f"zip_with(heads, tails, (head, tail) -> struct({', '.join(fields)}))",
    )


def gram_lengths(window: int) -> list[int]:
    """Return the n-gram length for each routing level."""
    shortest = max(window // 6, 1)
    return sorted({shortest, max(window - shortest, 1), window})


def route_passages(
    documents: DataFrame,
    unit: TextUnit,
    window: int,
    may_repeat: Column,
    max_occurrences: int,
) -> RoutedPassages:
    """Route the windows whose anchor satisfies ``may_repeat``, a predicate on ``copies``, ``first_id`` and ``last_id``.

    Anchors exceeding ``max_occurrences`` are rerouted at the next level; this bounds shard size without changing results.
    """
    if window < 1:
        raise ValueError("A window needs a length of at least 1.")
    texts = documents.select(
        document_key().alias("key"),
        F.col("text").cast("binary").alias("text"),
        F.lit(1).cast("long").alias("copies"),
        *(F.col("doc_id").cast("long").alias(name) for name in ("first_id", "last_id")),
    )
    routed_dfs, origins = [], []
    for gram in gram_lengths(window):
        run_schema = (
            f"key binary, start int, windows int, anchor long, {_OCCURRENCE_SCHEMA}"
        )
        runs = materialize_as_table(
            map_batches(
                texts, partial(_emit_anchor_runs, unit, window, gram), run_schema
            ),
            "runs",
        )
        default_shard_sql = (
            f"min(shiftleft(xxhash64(key), 21) | start div {_BLOCK_SIZE}) AS home"
        )
        is_skewed_sql = f"count(*) > {max_occurrences} AS crowded"
        anchors = aggregate(
            runs, ["anchor"], default_shard_sql, is_skewed_sql, *_OCCURRENCE_AGGREGATES
        ).filter(may_repeat)
        anchors = materialize_as_table(
            anchors.selectExpr(
                "anchor", "crowded", "if(crowded, anchor, home) AS shard"
            ),
            "anchors",
        )
        collect_runs_sql = (
            "sort_array(collect_set(struct(start, windows, shard, crowded))) AS runs"
        )
        candidates = texts.join(
            aggregate(runs.join(anchors, "anchor"), ["key"], collect_runs_sql), "key"
        )
        extracted_schema = f"""parent binary, places array<int>, key binary, text binary, windows int, shard long,
            crowded boolean, {_OCCURRENCE_SCHEMA}"""
        extracted = materialize_as_table(
            map_batches(
                candidates,
                partial(_extract_passages, unit, window, gram),
                extracted_schema,
            ),
            "cuts",
        )
        passages = materialize_as_table(
            aggregate(
                extracted,
                ["key", "text", "windows", "shard", "crowded"],
                *_OCCURRENCE_AGGREGATES,
            ),
            "passages",
        )
        origins.append(extracted.select("parent", "places", "key"))
        needs_rerouting = F.col("crowded") & F.lit(gram < window)
        routed_dfs.append(passages.filter(~needs_rerouting).drop("crowded"))
        texts = passages.filter(needs_rerouting).select(*texts.columns)
        if texts.isEmpty():
            break
    return RoutedPassages(reduce(DataFrame.unionByName, routed_dfs), origins)


def batch_shards(
    passages: pa.RecordBatch, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch of complete shards at shard boundaries into batches with about ``target_bytes`` of text."""
    shard_starts = np.flatnonzero(mark_group_starts(passages["shard"].to_numpy()))
    bounds = [*shard_starts.tolist(), len(passages)]
    sizes = np.add.reduceat(
        pc.binary_length(passages["text"]).to_numpy(), shard_starts, dtype=np.int64
    )
    return (
        passages[bounds[shard_slice.start] : bounds[shard_slice.stop]]
        for shard_slice in lots(sizes, target_bytes)
    )


def merge_covered_spans(
    marks: Iterable[tuple[int, int]], window: int
) -> list[tuple[int, int]]:
    """Merge runs of windows, given as ``(start, window_count)``, into the maximal ``(start, end)`` spans they cover."""
    spans: list[tuple[int, int]] = []
    for start, window_count in sorted(marks):
        end = start + window_count + window - 1
        if spans and start <= spans[-1][1]:
            start, previous_end = spans.pop()
            end = max(end, previous_end)
        spans.append((start, end))
    return spans


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Group the windows of each sequence into runs that share an anchor."""
    if len(symbols) < window:
        return AnchorRuns(*np.zeros((len(AnchorRuns._fields), 0), np.int64))
    change_points, anchors = _find_anchor_changes(symbols, window, gram)
    starts = np.sort(np.concatenate([change_points, offsets[offsets < len(symbols)]]))
    rows = np.searchsorted(offsets, starts, "right") - 1
    # Exclude windows that cross a sequence boundary.
    window_counts = (
        np.minimum(np.append(starts[1:], len(symbols)), offsets[rows + 1] - window + 1)
        - starts
    )
    starts, rows, window_counts = (
        column[window_counts > 0] for column in (starts, rows, window_counts)
    )
    run_anchors, starts = (
        anchors[np.searchsorted(change_points, starts, "right") - 1].view(np.int64),
        starts - offsets[rows],
    )
    # Merge consecutive runs with the same anchor, which are common in periodic text.
    group_starts = np.flatnonzero(
        mark_group_starts(rows, run_anchors, starts // _BLOCK_SIZE)
    )
    anchor_counts = np.diff(group_starts, append=len(rows))
    return AnchorRuns(
        rows[group_starts],
        starts[group_starts],
        np.add.reduceat(window_counts, group_starts),
        run_anchors[group_starts],
        anchor_counts,
    )


def _find_anchor_changes(
    symbols: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor position differs from the previous window's, and their anchor hashes."""
    change_points = []
    anchors = []
    position_mask = np.uint64(0xFFFFFFFF)
    for chunk_start in range(0, len(symbols) - window + 1, _CHUNK_SIZE):
        overlap = min(chunk_start, 1)
        chunk = symbols[chunk_start - overlap : chunk_start + _CHUNK_SIZE + window - 1]
        hashes = range_hashes(chunk, slice(len(chunk) - gram + 1), slice(gram, None))
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, window - gram + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        chunk_changes = np.flatnonzero(mark_group_starts(minima))[overlap:]
        change_points.append(chunk_changes + chunk_start - overlap)
        anchors.append(hashes[minima[chunk_changes] & position_mask])
    return np.concatenate(change_points), np.concatenate(anchors)


def _emit_anchor_runs(
    unit: TextUnit, window: int, gram: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    for batch_slice in batch_texts(batch["text"], _BATCH_BYTES):
        texts = batch[batch_slice]
        runs = find_anchor_runs(*unit.symbols(texts["text"]), window, gram)
        parent_columns = {
            name: texts[name].take(runs.row) for name in ("key", *_OCCURRENCE_COLUMNS)
        }
        yield {
            **parent_columns,
            **runs._asdict(),
            "copies": parent_columns["copies"].to_numpy() * runs.picks,
        }


def _extract_passages(
    unit: TextUnit, window: int, gram: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Extract each text's candidate runs as passages, merging adjacent runs routed to the same shard.

    Duplicate passages within a text, which are common in periodic text, collapse into one row with all their positions.
    """
    for batch_slice in batch_texts(batch["text"], _BATCH_BYTES):
        texts = batch[batch_slice]
        rows = np.repeat(np.arange(len(texts)), texts["runs"].value_lengths())
        starts, window_counts, shard_ids, is_skewed = map(
            np.asarray, texts["runs"].flatten().flatten()
        )
        is_group_start = mark_group_starts(rows, shard_ids)
        is_group_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
        first_runs = np.flatnonzero(
            is_group_start
            | mark_group_starts(
                (starts - starts[latest(is_group_start)]) // _BLOCK_SIZE
            )
        )
        rows, starts, window_counts = (
            rows[first_runs],
            starts[first_runs],
            np.add.reduceat(window_counts, first_runs),
        )
        tokens = [unit.split(text) for text in texts["text"].to_pylist()]
        bounds = zip(
            rows.tolist(),
            starts.tolist(),
            (starts + window_counts + window - 1).tolist(),
        )
        indices_by_passage: dict[tuple[int, bytes], list[int]] = {}
        for index, (row, start, end) in enumerate(bounds):
            indices_by_passage.setdefault(
                (row, unit.join(tokens[row][start:end])), []
            ).append(index)
        passages, first_indices = [passage for _, passage in indices_by_passage], [
            indices[0] for indices in indices_by_passage.values()
        ]
        occurrence_counts = np.fromiter(map(len, indices_by_passage.values()), np.int64)
        rows, window_counts, first_runs = (
            rows[first_indices],
            window_counts[first_indices],
            first_runs[first_indices],
        )
        yield {
            "parent": texts["key"].take(rows),
            "places": to_list_array(
                starts[list(chain(*indices_by_passage.values()))],
                lengths_to_offsets(occurrence_counts),
            ),
            # The same text can be a passage at several routing levels and needs a distinct key at each.
            "key": [
                hashlib.sha256(b"%d:%b" % (gram, passage)).digest()[:16]
                for passage in passages
            ],
            "text": passages,
            "windows": window_counts,
            "shard": shard_ids[first_runs],
            "crowded": is_skewed[first_runs],
            **{name: texts[name].take(rows) for name in ("first_id", "last_id")},
            "copies": texts["copies"].to_numpy()[rows] * occurrence_counts,
        }
