"""Corpus preprocessing pipeline: toxicity filtering, document and substring deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and consumes the full output
of the previous stage. All stages except the last preserve their input columns. See each stage's operator for how it
handles nulls, empty and long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import mixing, simhash, substrings, tokenizing, toxicity
from swipewatch.llm.queries import (
    read_corpus_table,
    default_sampling_rates,
    read_training_labels,
)
from swipewatch.session import scratch_scope, new_workspace_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the documents in ``labels``, then drop all documents classified as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents connected by a SimHash Hamming distance of at most 4, and keep the lowest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_seen_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and recompute ``n_chars`` for modified documents.

    A document whose words are all removed is retained with empty text.
    """
    deduped_df = substrings.remove_seen_passages(
        docs.select("doc_id", "text", F.struct("*").alias("given")), min_words=50
    )
    updated_row = F.col("given").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("removed_spans") > 0, updated_row).otherwise(F.col("given"))
    return deduped_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximately its target. Upsampled copies keep the original id."""
    return mixing.mix(docs, default_sampling_rates(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count ``n_tokens`` and the round-trip ``decoded`` text."""
    encoded_df = tokenizing.encode(
        docs, tokenizing.default_tokenizer_path(), with_decoded=True
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_seen_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_path = new_workspace_path(spark, "tokens")
    with scratch_scope(spark):
        stage_paths = [
            *(new_workspace_path(spark, name) for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, stage), path in zip(STAGES, stage_paths):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
