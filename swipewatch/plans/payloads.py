"""Queries on stored messages and captured requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs import datasets, predictions
from swipewatch.models.catalog import Catalog
from swipewatch.operators import messages, requests
from swipewatch.plans.inputs import read_captured_requests, read_stored_messages
from swipewatch.schema import FEATURES, TXN_ID
from swipewatch.session import new_workspace_path
from swipewatch.sources.channels import MessageFolder
from swipewatch.sources.tables import read_table, get_table_path


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every transaction as a message, and return the messages with their decoded features."""
    channel = MessageFolder(new_workspace_path(spark, "messages"))
    datasets.publish_transactions(
        spark, get_table_path(data_dir, "transactions"), channel
    )
    return messages.decode(channel.read(spark)).selectExpr(
        f"message_id AS {TXN_ID}", "payload", *FEATURES
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages that match the stream schema into typed rows."""
    return messages.decode(read_stored_messages(spark, data_dir)).drop("payload")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that fail stream schema validation to a dead-letter channel and read them back."""
    channel = MessageFolder(new_workspace_path(spark, "dead-letters"))
    channel.write(
        messages.encode_dead_letters(
            messages.get_undecodable_messages(read_stored_messages(spark, data_dir))
        )
    )
    dead_letters_df = messages.decode_dead_letters(channel.read(spark))
    return dead_letters_df.selectExpr(
        "message_id", "source_payload", "reason", "payload AS letter_json"
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive and score dead letters that failed only because a number was sent as a string or boolean."""
    output_dir = new_workspace_path(spark, "redrive")
    table = predictions.PredictionTable(spark, f"{output_dir}/predictions")
    dead_letters_df = messages.encode_dead_letters(
        messages.get_undecodable_messages(read_stored_messages(spark, data_dir))
    )
    table.redrive(
        dead_letters_df,
        Catalog.read(spark, data_dir).newest_linear(),
        f"{output_dir}/unrecoverable",
    )
    return table.read().select(
        "message_id",
        "coerced_features",
        "amount",
        "fraud_probability",
        "predicted_class",
        "model_version",
    )


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch score stored messages, write the same prediction messages as the streaming job, and read them back."""
    channel = MessageFolder(new_workspace_path(spark, "predictions"))
    scored_df = (
        Catalog.read(spark, data_dir)
        .newest_linear()
        .score(messages.get_scorable_messages(read_stored_messages(spark, data_dir)))
    )
    channel.write(messages.encode_predictions(scored_df, processed_at="produced_at"))
    return messages.decode_predictions(channel.read(spark)).drop("produced_at")


def display_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored messages and format them for display to operators, using ``produced_at`` as the processing time."""
    bundle = Catalog.read(spark, data_dir).newest_linear()
    return messages.format_for_display(
        bundle.score(
            messages.get_scorable_messages(read_stored_messages(spark, data_dir))
        ),
        "produced_at",
    )


def validator_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the stream and API request validators on the same messages."""
    return requests.compare_validators(read_stored_messages(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its 30 features or its rejection reason."""
    return requests.validate_payloads(
        read_captured_requests(spark, data_dir).select("request_no", "payload")
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all captured requests with the latest linear model, if available, and log the responses."""
    bundle = next(iter(Catalog.read(spark, data_dir).linear(1)), None)
    log_df = predictions.process_requests(
        read_captured_requests(spark, data_dir),
        bundle,
        new_workspace_path(spark, "request-log"),
    )
    return log_df.select(
        "request_no",
        "request_id",
        "status",
        "http_status",
        "fraud_probability",
        "predicted_class",
        "threshold",
        "model_name",
        "model_type",
        "model_version",
    )


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the API log as JSON audit events and read them back."""
    events_df = predictions.write_audit_events(
        read_table(spark, data_dir, "api_log"), new_workspace_path(spark, "audit")
    )
    return requests.describe_events(events_df)
