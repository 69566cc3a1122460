"""Predefined queries that run the corpus operators on a directory's ``documents``, ``labels`` and ``embeddings`` tables.

Large outputs, such as texts and token ids, are reported as SHA-256 digests, so results are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import (
    language_model,
    mixing,
    neighbours,
    quality,
    repeats,
    simhash,
    substrings,
    tokenizing,
    toxicity,
)
from swipewatch.llm.text import document_key, word_count, split_words
from swipewatch.llm.unigrams import count_words, score_unigrams
from swipewatch.session import repartition_if_small, materialize_as_table
from swipewatch.sources.tables import get_table_path

_REMOVED_LENGTH_SQL = (
    "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the 25% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))


def default_sampling_rates(documents: DataFrame) -> DataFrame:
    """Compute rates with round-robin source weights 3, 1 and 2, a budget of 150% of all words and at most 2x upsampling."""
    return mixing.compute_sampling_rates(
        documents, mixing.round_robin_weights([3, 1, 2]), total_share=1.5, max_rate=2
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once in the corpus."""
    return repeats.remove_repeated_substrings(
        _read_texts(spark, data_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {_REMOVED_LENGTH_SQL} AS n_bytes",
        f"{_REMOVED_LENGTH_SQL} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a classifier trained without the held-out labels."""
    documents = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(documents, model, "score")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the word unigram and attention models, with a 20% holdout."""
    documents = _read_texts(spark, data_dir)
    held_out = _in_fold(1, of=5)
    tokenizer_path = tokenizing.default_tokenizer_path()
    baseline = materialize_as_table(
        score_unigrams(documents, count_words(documents.filter(~held_out))), "baseline"
    )
    tokenized = language_model.with_subwords(
        documents.withColumn("key", document_key()), tokenizer_path
    )
    encoded = materialize_as_table(tokenized.drop("text"), "subwords")
    model = language_model.fit_language_model(
        encoded.filter(~held_out), tokenizing.load_tokenizer(tokenizer_path).size
    )
    scored = (
        language_model.score_texts(encoded, model)
        .drop("subwords")
        .join(baseline, "key")
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "n_subwords",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting the token count and digests of the subword ids and decoded text."""
    encoded = tokenizing.encode(
        _read_texts(spark, data_dir),
        tokenizing.default_tokenizer_path(),
        with_decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    grouped = simhash.group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4, keep_text=False
    )
    return grouped.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def seen_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word sequences that occur in an earlier document."""
    deduplicated = substrings.remove_seen_passages(
        _read_texts(spark, data_dir), min_words=50
    )
    return deduplicated.withColumn("kept_words", split_words("kept_text")).selectExpr(
        "doc_id",
        f"size(kept_words) + {_REMOVED_LENGTH_SQL} AS n_words",
        f"{_REMOVED_LENGTH_SQL} AS n_removed",
        "sha2(concat_ws(' ', kept_words), 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document under ``default_sampling_rates``."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    sampling_plan = mixing.with_copy_counts(
        documents, default_sampling_rates(documents)
    ).withColumn("size", word_count("text"))
    return sampling_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(_read_texts(spark, data_dir), report=metrics)
    base_failed = (
        f"{quality.TOO_SHORT.broken} OR {quality.REPETITIVE.broken}".format_map(
            dict(zip(metrics, metrics))
        )
    )
    return evaluated.selectExpr(
        "doc_id", *metrics, f"{base_failed} AS base_failed", "kept"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
