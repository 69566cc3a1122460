import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from swipewatch.llm import queries
from swipewatch.llm.arrays import lengths_to_offsets
from swipewatch.llm.attention import AttentionNetwork, AttentionConfig, ContextWindows
from swipewatch.llm.language_model import (
    Training,
    fit_language_model,
    score_texts,
    with_subwords,
)
from swipewatch.llm.text import document_key
from swipewatch.llm.tokenizing import default_tokenizer_path, load_tokenizer
from swipewatch.llm.unigrams import count_words, score_unigrams
from swipewatch.session import materialize_as_table
from tests.llm import corpora
from tests.support import assert_same_rows

SHAPE = AttentionConfig(width=4, context=6, overlap=2)
NETWORK = AttentionNetwork(np.array([40.0, 30, 9, 8, 7, 3, 2, 1, 1]), SHAPE)
WEIGHTS = np.random.default_rng(0).normal(0, 0.7, len(NETWORK.initial_weights(0)))


def log_probability(tokens, weights=WEIGHTS, gradient=None):
    """Return the log probability of a sequence, conditioned on a preceding token 0."""
    windows = ContextWindows(np.array([*tokens, 0]), np.array([0, len(tokens)]), SHAPE)
    return NETWORK.log_probabilities(weights, windows, slice(None), gradient).sum()


def reference_baseline_scores(rows, train_rows):
    def tokenize(text):
        return [*corpora.split_words(corpora.lowercase_ascii(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def make_tokenized_df(spark, rows):
    df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    return materialize_as_table(with_subwords(df, default_tokenizer_path()), "subwords")


def fit_model(df, **training_options):
    return fit_language_model(
        df, load_tokenizer(default_tokenizer_path()).size, Training(**training_options)
    )


def test_overlapping_windows_predict_each_token_once_from_preceding_tokens():
    offsets = lengths_to_offsets(np.arange(1, 25))
    inputs, positions, targets = ContextWindows(
        np.arange(offsets[-1]), offsets, SHAPE
    ).batch(slice(None))
    assert targets.tolist() == list(range(offsets[-1]))
    text_starts = offsets[np.searchsorted(offsets, targets, "right") - 1]
    for position, target, start in zip(positions, targets, text_starts):
        window, step = divmod(position, SHAPE.context - SHAPE.overlap)
        expected_context = (
            np.arange(target - SHAPE.overlap - step - 1, target).clip(start - 1)
            % offsets[-1]
        )
        assert (
            inputs[window, : len(expected_context)].tolist()
            == expected_context.tolist()
        )


@pytest.mark.parametrize("length", [1, 4, 5, 6, 11])
def test_continuation_probabilities_sum_to_prefix_probability(length):
    prefix = random.Random(length).choices(range(9), k=length)
    log_probs = [
        log_probability([*prefix, first, second])
        for first in range(9)
        for second in range(9)
    ]
    assert np.logaddexp.reduce(log_probs) == pytest.approx(log_probability(prefix))


def test_gradient_matches_finite_differences():
    tokens = random.Random(0).choices(range(9), k=40)
    gradient = np.zeros_like(WEIGHTS)
    log_probability(tokens, gradient=gradient)
    steps = 1e-6 * np.eye(len(WEIGHTS))
    lower, upper = (
        np.array([log_probability(tokens, WEIGHTS + sign * step) for step in steps])
        for sign in (-1, 1)
    )
    numerical_gradient = (lower - upper) / 2e-6
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_attention_learns_from_context_regardless_of_partitioning(spark):
    def generate_colour_pairs(seed, matching=True):
        rng = random.Random(seed)
        colours = ["red", "green", "blue", "black"]
        return " ".join(
            f"{c} is so {c if matching else rng.choice(colours)} ."
            for c in rng.choices(colours, k=60)
        )

    train_df = make_tokenized_df(
        spark, [(doc_id, generate_colour_pairs(doc_id)) for doc_id in range(200)]
    )
    model, repartitioned_model = (
        fit_model(df, waves=3, lane_tokens=12_000)
        for df in (train_df, train_df.repartition(7))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    held_out_df = make_tokenized_df(
        spark,
        [
            (0, generate_colour_pairs("new")),
            (1, generate_colour_pairs("new", matching=False)),
        ],
    )
    matching_score, random_score = (
        row.score for row in score_texts(held_out_df, model).orderBy("doc_id").collect()
    )
    # Without attending to earlier tokens, both colours in a sentence would cost log10(4) each.
    assert random_score < -120 * math.log10(4) and matching_score > -90 * math.log10(4)


def test_edge_case_rows_and_conflicting_columns(spark):
    df = make_tokenized_df(spark, corpora.make_edge_case_rows())
    model = fit_model(
        df.filter("doc_id IS NULL OR doc_id < 10"),
        waves=2,
        lane_tokens=200,
        lane_steps=3,
    )
    result_df = score_texts(df, model)
    rows = result_df.collect()
    assert len(rows) == len(corpora.make_edge_case_rows()) and all(
        -math.inf < row.score < 0 for row in rows
    )
    blank_rows = [row for row in rows if not corpora.split_words(row.text)]
    assert [(row.n_subwords, row.score) for row in blank_rows] == [
        (1, pytest.approx(blank_rows[0].score))
    ] * 4
    corpora.assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 24])
def test_baseline_scores_are_independent_of_broadcast_threshold(spark, broadcast_bytes):
    rows = corpora.make_edge_case_rows()
    df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    scores_df = score_unigrams(
        df, count_words(corpora.make_documents_df(spark, rows[:12])), broadcast_bytes
    )
    result_df = (
        df.select("doc_id", document_key().alias("key"))
        .join(scores_df, "key")
        .drop("key")
    )
    assert_same_rows(result_df, list(reference_baseline_scores(rows, rows[:12])))


def test_empty_input(spark):
    empty_df = make_tokenized_df(spark, [])
    single_row_df = make_tokenized_df(spark, [(1, "new")])
    model = fit_model(empty_df, waves=1)
    assert (
        score_texts(empty_df, model).collect()
        == score_unigrams(empty_df, count_words(empty_df)).collect()
        == []
    )
    assert score_texts(single_row_df, model).first().score == pytest.approx(
        math.log10(0.5 / 49_408 * 0.5)
    )
    assert score_unigrams(single_row_df, count_words(empty_df)).drop(
        "key"
    ).collect() == [(2, 0, 0, pytest.approx(0))]


def test_query_matches_reference_baseline_and_generalizes(spark, data_dir):
    rows = corpora.read_table_rows(data_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    result_df = materialize_as_table(
        queries.language_model_scores(spark, data_dir), "scores"
    )
    baseline_df = result_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(baseline_df, list(reference_baseline_scores(rows, train_rows)))
    frequency_model = fit_model(
        make_tokenized_df(spark, train_rows), waves=1, lane_steps=1, learning_rate=0
    )
    held_out_df = make_tokenized_df(spark, sorted(set(rows) - set(train_rows)))
    trained_score, frequency_score = (
        scored_df.selectExpr("sum(score)").first()[0]
        for scored_df in (
            result_df.filter("held_out"),
            score_texts(held_out_df, frequency_model),
        )
    )
    assert trained_score > 0.9 * frequency_score
