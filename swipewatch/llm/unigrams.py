"""A smoothed word unigram model with exact corpus counts, used as the baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import to_list_array
from swipewatch.llm.batches import map_batches, map_text_column
from swipewatch.llm.text import WordBatch, document_key, batch_texts
from swipewatch.operators.grouping import aggregate
from swipewatch.session import materialize_as_table

_SMOOTHING = 0.5
# The end-of-text token is the empty word, which cannot collide with a real word.
_END_TOKEN = b""
_BATCH_BYTES = 6 << 20
_ROW_BYTES = 16


def count_words(documents: DataFrame) -> DataFrame:
    """Return the corpus ``count`` of each ``word`` (binary, ASCII-lowercased) and of the empty end-of-text token."""
    partial_counts = map_batches(
        documents.select("text"), _count_batch_words, "word binary, count long"
    )
    return materialize_as_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )


def score_unigrams(
    documents: DataFrame, counts: DataFrame, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Score each text's tokens (its words and the end-of-text token) as ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``.

    ``c`` is a token's count in ``counts``, ``N`` the total count and ``V`` the vocabulary size. The most frequent
    words, up to ``broadcast_bytes``, are broadcast for a map-side lookup, so the join on the rest has no hot keys.

    Returns one row per ``key`` (see ``document_key``), shared by duplicate rows: ``n_tokens``, ``n_known`` (tokens in
    ``counts``), ``train_tokens`` (N) and the summed ``base_score``. A null text has only the end-of-text token.
    """
    agg_exprs = ("count(*)", "sum(count)", f"sum(length(word) + {_ROW_BYTES}L)")
    log2_buckets = sorted(
        aggregate(counts, ["length(bin(count))"], *agg_exprs).collect(), reverse=True
    )
    bit_lengths, vocab_sizes, token_counts, bucket_bytes = (
        np.array(log2_buckets, np.int64).reshape(-1, 4).T
    )
    is_frequent = F.length(F.bin("count")) > int(
        bit_lengths[np.cumsum(bucket_bytes) > broadcast_bytes].max(initial=0)
    )
    frequent = documents.sparkSession.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow().combine_chunks()
    )

    schema = "n_tokens long, n_known long, gain double, rare array<binary>"
    lookup_column = map_text_column(
        documents,
        partial(_look_up_words, frequent),
        schema,
        "text",
        lot_bytes=_BATCH_BYTES,
    )
    lookups = documents.select(
        document_key().alias("key"), lookup_column.alias("found")
    ).select("key", "found.*")
    lookups = materialize_as_table(lookups.dropDuplicates(["key"]), "lookups")
    rare_words = lookups.selectExpr("key", "explode(rare) AS word").join(
        counts.filter(~is_frequent), "word"
    )
    # Every token starts at the out-of-vocabulary score, and known tokens add their gain to it.
    oov_score = math.log10(
        _SMOOTHING / (token_counts.sum() + _SMOOTHING * (vocab_sizes.sum() + 1))
    )
    partial_scores = lookups.drop("rare").union(
        rare_words.selectExpr("key", "0L", "1L", f"log10(count / {_SMOOTHING}D + 1)")
    )
    return partial_scores.groupBy("key").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (F.sum("gain") + F.sum("n_tokens") * oov_score).alias("base_score"),
    )


def _count_batch_words(batch: pa.RecordBatch) -> Iterator[dict]:
    for chunk in batch_texts(batch["text"], _BATCH_BYTES):
        yield dict(
            zip(
                ("word", "count"),
                WordBatch(pc.ascii_lower(batch["text"][chunk]))
                .strings()
                .value_counts()
                .flatten(),
            )
        )
    yield {"word": [_END_TOKEN], "count": [len(batch)]}


def _look_up_words(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    data, byte_offsets = words.packed()
    # Duplicate the offset after each text's last word to insert the empty end-of-text token.
    byte_offsets = np.insert(
        byte_offsets, words.offsets[1:], byte_offsets[words.offsets[1:]]
    )
    offsets = words.offsets + np.arange(len(texts) + 1)
    tokens = pa.Array.from_buffers(
        pa.binary(),
        offsets[-1],
        [None, *map(pa.py_buffer, (byte_offsets.astype("i4"), data))],
    )
    vocab_indices = pc.index_in(tokens, frequent.value["word"]).fill_null(-1).to_numpy()
    gains = np.append(np.log10(frequent.value["count"].to_numpy() / _SMOOTHING + 1), 0)[
        vocab_indices
    ]
    rare_indices = np.flatnonzero(vocab_indices < 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - rare_offsets),
        "gain": np.add.reduceat(gains, offsets[:-1]),
        "rare": to_list_array(tokens.take(rare_indices), rare_offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
