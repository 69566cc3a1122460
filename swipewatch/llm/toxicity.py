"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, so that rare words are learned quickly, and keeps
a weight at exactly zero until its accumulated gradient exceeds the L1 penalty. Only the nonzero weights are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import mark_group_starts, offsets_to_segment_ids, mix_bits
from swipewatch.llm.batches import map_partitions, map_text_column, unique_column_name
from swipewatch.llm.text import WordBatch, batch_texts, sanitize_text

THRESHOLD = 0.3

# ASCII punctuation is a word delimiter, so "word," is tokenized as "word".
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_BATCH_BYTES = 1 << 18
_MAX_HASH_BITS = 22


@dataclass(frozen=True)
class FtrlSettings:
    """Feature extraction and training hyperparameters.

    Words and word pairs with up to ``max_skip`` words between them are each hashed into ``2 ** hash_bits`` features,
    which bounds the model size. Each word also emits its stem (its first ``stem_bytes`` bytes), so that inflections
    share a feature. Word features have the value 1 and pair features ``pair_value``, so a pair needs more evidence.
    The per-feature learning rate is ``alpha / (beta + gradient norm)``. ``l1`` and ``l2`` are the regularization
    penalties per epoch.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of the id. The sample is truncated
    once its features reach ``max_feature_bytes``.
    """

    hash_bits: int = 21
    max_skip: int = 2
    stem_bytes: int = 5
    pair_value: float = 0.25
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 3
    max_examples: int = 20_000
    max_feature_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= _MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be from 1 to {_MAX_HASH_BITS}.")


class ToxicityModel(NamedTuple):
    """A sparse linear model: ``features`` in ascending order, their nonzero ``weights`` and the ``bias``."""

    settings: FtrlSettings
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        feature_mask = np.zeros(2 << self.settings.hash_bits, bool)
        feature_mask[self.features] = True
        row_ids, feature_ids = _extract_features(texts, self.settings, feature_mask)
        margins = self.bias + np.bincount(
            row_ids,
            self.weights[np.searchsorted(self.features, feature_ids)],
            len(texts),
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train on the full text of the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Examples are deduplicated by id: an id is toxic if any of its labels is 1,
    and its lexicographically smallest text is used. The model is independent of row order and partitioning. Without
    toxic examples it scores every text 0.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").try_cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = F.broadcast(
        matched_labels.orderBy(*sort_keys).limit(settings.max_examples)
    )
    examples = documents.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(
        F.min(sanitize_text()).alias("text")
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions(*sort_keys)
    schema = "features array<int>, weights array<double>, bias double"
    model_rows = map_partitions(
        sorted_examples, partial(_fit_ftrl, settings), schema
    ).collect()
    features, weights, bias = model_rows[0] if model_rows else ([], [], -math.inf)
    return ToxicityModel(
        settings, np.array(features, np.int32), np.array(weights, np.float64), bias
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "toxicity"
) -> DataFrame:
    """Add the probability that the full text is toxic. It depends only on the text, so duplicates score the same.

    A null or empty text is scored from the bias alone. An empty input produces an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score = map_text_column(
        documents,
        lambda texts: broadcast_model.value.probabilities(texts),
        "double",
        sanitize_text(),
    )
    return documents.withColumn(name, score)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``."""
    score_column = unique_column_name(documents, "toxicity")
    return (
        score_toxicity(documents, model, score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )


def _extract_features(
    texts: pa.Array, settings: FtrlSettings, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted, distinct (row id, feature id) pairs as two arrays, optionally filtered by ``feature_mask``."""
    words = WordBatch(pc.utf8_lower(texts), _IS_WORD_BYTE)
    hashes = words.hashes()
    row_ids = offsets_to_segment_ids(words.offsets)
    bits = settings.hash_bits
    gaps = range(1, settings.max_skip + 2)
    pairs = (
        (gap, mix_bits(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:]))
        for gap in gaps
    )
    entry_chunks = []
    for gap, ngram_hashes in chain(
        [(0, hashes), (0, words.hashes(settings.stem_bytes))], pairs
    ):
        feature_ids = (ngram_hashes >> np.uint64(64 - bits)).view(np.int64) | bool(
            gap
        ) << bits
        is_valid = row_ids[gap:] == row_ids[: len(feature_ids)]
        if feature_mask is not None:
            is_valid &= feature_mask[feature_ids]
        entry_chunks.append(row_ids[gap:][is_valid] << 32 | feature_ids[is_valid])
    entries = np.sort(np.concatenate(entry_chunks))
    entries = entries[mark_group_starts(entries)]
    return entries >> 32, entries.astype(np.int32)


def _iter_examples(
    batches: Iterator[pa.RecordBatch], settings: FtrlSettings
) -> Iterator[tuple[np.ndarray, int]]:
    remaining_bytes = settings.max_feature_bytes
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in batch_texts(batch["text"], _BATCH_BYTES)
        if remaining_bytes > 0
    ):
        row_ids, feature_ids = _extract_features(chunk["text"], settings)
        for example in zip(
            np.split(feature_ids, np.searchsorted(row_ids, range(1, len(chunk)))),
            chunk["toxic"].to_pylist(),
        ):
            if remaining_bytes > 0:
                remaining_bytes -= example[0].nbytes
                yield example


def _fit_ftrl(
    settings: FtrlSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    examples = list(_iter_examples(batches, settings))
    num_buckets = 1 << settings.hash_bits
    # Per-feature FTRL state: z (the gradient sum minus the proximal term for past weights) and the gradient norm.
    state = np.zeros((2 * num_buckets, 2), np.float32)
    num_toxic = sum(label for _, label in examples)
    bias = (
        math.log((num_toxic + 0.5) / (len(examples) - num_toxic + 0.5))
        if num_toxic
        else -math.inf
    )
    bias_norm = 0.0

    def compute_weights(z: np.ndarray, norm: np.ndarray, epochs: int) -> np.ndarray:
        l1 = epochs * settings.l1
        l2 = epochs * settings.l2
        return (z.clip(-l1, l1) - z) / ((settings.beta + norm) / settings.alpha + l2)

    def get_feature_values(features: np.ndarray) -> np.ndarray:
        return np.where(
            features < num_buckets, np.float32(1), np.float32(settings.pair_value)
        )

    for epoch in range(1, settings.epochs + 1):
        for features, label in examples:
            z, norm = state.take(features, axis=0).T
            weights = compute_weights(z, norm, epoch)
            values = get_feature_values(features)
            error = 0.5 + 0.5 * math.tanh((bias + float(weights @ values)) / 2) - label
            gradients = error * values
            state[features, 1] = new_norm = np.sqrt(norm * norm + gradients * gradients)
            state[features, 0] = (
                z + gradients - (new_norm - norm) / settings.alpha * weights
            )
            bias_norm = math.hypot(bias_norm, error)
            bias -= settings.alpha * error / (settings.beta + bias_norm)
    nonzero_features = np.flatnonzero(
        np.abs(state[:, 0]) > settings.epochs * settings.l1
    )
    weights = compute_weights(
        *state[nonzero_features].T, settings.epochs
    ) * get_feature_values(nonzero_features)
    yield {"features": [nonzero_features], "weights": [weights], "bias": [bias]}
