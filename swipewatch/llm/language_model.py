"""Train a small attention language model on a full corpus and use it to score documents.

Training is data-parallel. Documents are hash-partitioned into bounded-size shards (``lane``), which are processed in a
few rounds (``waves``). Each shard in a round starts from the same weights and runs its own Adam steps, then the weights
are averaged by tree aggregation. Each document is used once, and the model is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.attention import AttentionNetwork, AttentionConfig, ContextWindows
from swipewatch.llm.batches import map_batches, map_partitions, map_text_column
from swipewatch.llm.text import batch_texts, utf8, sanitize_text
from swipewatch.llm.tokenizing import BATCH_BYTES, broadcast_tokenizer, load_tokenizer

_TOKEN_ID_DTYPE = np.dtype("<u2")
_MAX_VOCABULARY_SIZE = 1 << 16
_WEIGHTS_SCHEMA = "lane int, windows long, weights binary"
_FAN_IN = 16
_SCORING_BATCH_WINDOWS = 768
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-6


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Each shard has about ``lane_tokens`` tokens and runs ``lane_steps`` optimizer steps.
    The first of the ``waves`` rounds trains one shard to warm-start the rest. The learning rate decays each round.
    """

    shape: AttentionConfig = AttentionConfig()
    waves: int = 4
    lane_tokens: int = 3_000_000
    lane_steps: int = 250
    learning_rate: float = 0.02
    seed: int = 0


class LanguageModel(NamedTuple):
    """A network and its weights. ``token_of`` maps subword IDs to network tokens, with end-of-sequence (EOS) last.

    IDs that are ``unseen`` in training share one out-of-vocabulary token, whose probability is split evenly among them.
    """

    network: AttentionNetwork
    weights: np.ndarray
    token_of: np.ndarray
    unseen: np.ndarray

    def windows(self, subwords: pa.Array) -> ContextWindows:
        """Build context windows from packed subword IDs."""
        ids, offsets = _unpack_subwords(subwords)
        tokens = np.insert(self.token_of.take(ids), offsets[1:], self.token_of[-1])
        return ContextWindows(
            tokens, offsets + np.arange(len(offsets)), self.network.shape
        )

    def log10_probabilities(self, subwords: pa.Array) -> pa.Array:
        """Return the log10 probability of each text's subwords, including EOS."""
        (ids, offsets), windows = _unpack_subwords(subwords), self.windows(subwords)
        batches = (
            slice(start, start + _SCORING_BATCH_WINDOWS)
            for start in range(0, len(windows), _SCORING_BATCH_WINDOWS)
        )
        log_probs = np.concatenate(
            [
                self.network.log_probabilities(self.weights, windows, batch)
                for batch in batches
            ]
        )
        oov_counts = np.diff(
            np.searchsorted(np.flatnonzero(self.unseen.take(ids)), offsets)
        )
        oov_penalties = -oov_counts * math.log(np.count_nonzero(self.unseen) or 1)
        return pa.array(
            (np.bincount(windows.text, log_probs) + oov_penalties) / math.log(10)
        )


def with_subwords(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``subwords``, the token IDs of the full text packed as two bytes each. Null text produces no tokens."""
    if load_tokenizer(tokenizer_path).size > _MAX_VOCABULARY_SIZE:
        raise ValueError(f"The vocabulary may have at most {_MAX_VOCABULARY_SIZE} ids.")
    tokenizer = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def encode_and_pack(texts: pa.Array) -> pa.Array:
        ids = tokenizer.value.encode(texts)
        buffers = (
            ids.offsets.to_numpy() * _TOKEN_ID_DTYPE.itemsize,
            ids.values.to_numpy().astype(_TOKEN_ID_DTYPE),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )

    return documents_df.withColumn(
        "subwords",
        map_text_column(
            documents_df,
            encode_and_pack,
            "binary",
            sanitize_text(),
            lot_bytes=BATCH_BYTES,
        ),
    )


def fit_language_model(
    tokenized_df: DataFrame, vocabulary_size: int, config: Training = Training()
) -> LanguageModel:
    """Train on the ``subwords`` of all documents. ``tokenized_df`` is scanned once per round, so materialize it first.

    Training rows are deduplicated on ``doc_id`` (which may be null) and ``subwords``. Empty input returns the initial
    model. The size of the model and its broadcasts is bounded by the vocabulary size.
    """
    counts = np.zeros(vocabulary_size + 1)
    partial_counts_df = map_batches(
        tokenized_df.select("subwords"), _count_ids, "id int, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    model = _init_model(counts, config)

    num_shards = max(math.ceil(counts.sum() / config.lane_tokens), config.waves)
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "subwords")
    sharded_df = tokenized_df.select(
        F.pmod(doc_hash, F.lit(num_shards)).cast("int").alias("lane"),
        doc_hash.alias("draw"),
        "subwords",
    )
    bounds = [0, *np.linspace(num_shards, 1, config.waves).astype(int)[::-1].tolist()]
    for round_index, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        round_df = sharded_df.filter(F.col("lane").between(start, stop - 1)).withColumn(
            "lane", F.col("lane") - start
        )
        broadcast_model = tokenized_df.sparkSession.sparkContext.broadcast(model)
        train = partial(
            _train_partition,
            broadcast_model,
            config.lane_steps,
            config.learning_rate * (1 - round_index / config.waves),
        )
        weights_df = map_partitions(
            round_df.distinct().repartitionById(stop - start, "lane"),
            train,
            _WEIGHTS_SCHEMA,
        )
        if (weights := _average_weights(weights_df, stop - start)) is not None:
            model = model._replace(weights=weights)
        broadcast_model.destroy()
    return model


def score_texts(tokenized_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of ``subwords`` plus EOS, and ``n_subwords``, the token count including EOS.

    Empty or null text is scored on EOS alone. Long texts are scored in full using sliding windows. Rows are scored
    independently, so duplicate rows get the same score up to rounding. Empty input returns an empty DataFrame.
    """
    broadcast_model = tokenized_df.sparkSession.sparkContext.broadcast(model)
    score = map_text_column(
        tokenized_df,
        lambda subwords: broadcast_model.value.log10_probabilities(subwords),
        "double",
        "subwords",
    )
    return tokenized_df.withColumns(
        {
            "score": score,
            "n_subwords": F.expr(
                f"length(subwords) div {_TOKEN_ID_DTYPE.itemsize} + 1"
            ),
        }
    )


def _unpack_subwords(subwords: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(subwords)
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def _count_ids(batch: pa.RecordBatch) -> Iterator[dict]:
    """Count the occurrences of each subword ID, using -1 for EOS."""
    subwords = batch["subwords"]
    counts = sum(
        np.bincount(
            _unpack_subwords(subwords[chunk])[0], minlength=_MAX_VOCABULARY_SIZE
        )
        for chunk in batch_texts(subwords, BATCH_BYTES)
    )
    yield {
        "id": np.append(np.flatnonzero(counts), -1),
        "count": np.append(counts[counts > 0], len(batch)),
    }


def _init_model(counts: np.ndarray, config: Training) -> LanguageModel:
    seen = np.append(counts[:-1] > 0, True)
    # The out-of-vocabulary token gets a count of 1, as does EOS if the corpus is empty.
    token_counts = np.maximum(np.append(counts[seen], [] if seen.all() else [1]), 1)
    frequency_order = np.argsort(-token_counts, kind="stable")
    subword_to_token = np.argsort(frequency_order)[
        np.where(seen, np.cumsum(seen) - 1, -1)
    ]
    network = AttentionNetwork(token_counts[frequency_order], config.shape)
    return LanguageModel(
        network,
        network.initial_weights(config.seed),
        subword_to_token.astype(np.int32),
        ~seen,
    )


def _train_partition(
    shared: Broadcast, steps: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Train with Adam on the partition's single shard, shuffling its windows with a seed derived from its documents."""
    if not (batches := list(batches)):
        return
    shard = pa.concat_batches(batches).sort_by("draw")
    model = shared.value
    windows = model.windows(shard["subwords"])
    weights = model.weights.copy()
    order = np.random.default_rng(abs(shard["draw"][0].as_py())).permutation(
        len(windows)
    )
    first_moment, second_moment = np.zeros((2, len(weights)), np.float32)
    for step, batch_indices in enumerate(
        np.array_split(order, min(steps, len(order))), 1
    ):
        gradient = np.zeros_like(weights)
        model.network.log_probabilities(weights, windows, batch_indices, gradient)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
        weights -= (
            rate
            * math.sqrt(1 - _SMOOTHING**step)
            / (1 - _MOMENTUM**step)
            * first_moment
            / (np.sqrt(second_moment) + _EPSILON)
        )
        model.network.confine(weights)
    yield {
        "lane": shard["lane"][:1],
        "windows": [len(windows)],
        "weights": [weights.tobytes()],
    }


def _average_weights(weights_df: DataFrame, num_shards: int) -> np.ndarray | None:
    def average_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("lane")
        window_counts = group["windows"].to_numpy()
        weights = (
            np.frombuffer(blob.as_buffer(), np.float32) for blob in group["weights"]
        )
        averaged = sum(
            fraction * vector
            for fraction, vector in zip(window_counts / window_counts.sum(), weights)
        ).astype(np.float32)
        return pa.table(
            {
                "lane": group["parent"][:1],
                "windows": [window_counts.sum()],
                "weights": [averaged.tobytes()],
            }
        )

    while num_shards > 1:
        parents_df = weights_df.withColumn("parent", F.expr(f"int(lane div {_FAN_IN})"))
        weights_df = parents_df.groupBy("parent").applyInArrow(
            average_group, _WEIGHTS_SCHEMA
        )
        num_shards = math.ceil(num_shards / _FAN_IN)
    rows = weights_df.collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else None
