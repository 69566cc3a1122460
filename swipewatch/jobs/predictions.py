"""Batch scoring jobs that process stored messages and requests and persist the results."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.models.bundle import Bundle
from swipewatch.operators.messages import decode_dead_letters, get_scorable_messages
from swipewatch.operators.monitoring import deduplicate_requests
from swipewatch.operators.requests import (
    AUDITED_FIELDS,
    NUMBERS_AS_FEATURES,
    build_responses,
    to_audit_events,
    with_payload_assessment,
    to_log_entries,
)
from swipewatch.session import cached, concurrently
from swipewatch.sources.stored import KeyedTable, StoredTable


class PredictionTable:
    """The current prediction for each message, with its ``origin``: ``scoring``, ``backfill`` or ``redrive``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["message_id"])

    def read(self) -> DataFrame:
        """Return all predictions."""
        return self._table.read()

    def score(self, messages: DataFrame, bundle: Bundle) -> None:
        """Insert predictions for scorable messages that have not been scored yet."""
        self._table.upsert(
            self._unseen(
                _build_predictions(get_scorable_messages(messages), bundle, "scoring")
            )
        )

    def backfill(
        self, messages: DataFrame, bundle: Bundle, since: datetime | None = None
    ) -> None:
        """Rescore messages produced at or after ``since`` with a new model, and upsert their predictions.

        ``since`` defaults to midnight UTC on the model's training date. The class of an overwritten prediction is
        stored as ``previous_class``. Messages already backfilled by this model are skipped.
        """
        since = since or bundle.trained_at.astimezone(UTC).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        in_range = F.col("produced_at") >= F.lit(since)
        rescored_df = _build_predictions(
            get_scorable_messages(messages.filter(in_range)), bundle, "backfill"
        )
        if self._table.exists():
            is_backfilled = (
                (F.col("origin") == "backfill")
                & (F.col("model_version") == bundle.model_version)
            ).alias("done")
            existing_df = (
                self.read()
                .filter(in_range)
                .select(
                    "message_id",
                    F.expr("predicted_class AS previous_class"),
                    is_backfilled,
                )
            )
            joined_df = rescored_df.drop("previous_class").join(
                existing_df, "message_id", "left"
            )
            rescored_df = joined_df.filter("done IS NOT TRUE").select(
                *rescored_df.columns
            )
        self._table.upsert(rescored_df)

    def redrive(
        self, dead_letters: DataFrame, bundle: Bundle, unrecoverable_path: str
    ) -> None:
        """Score dead-letter records that pass the more lenient request rules, and store the rest with their reason.

        Expects records in the format written by the scoring stream, and deduplicates redeliveries. A payload that is
        not a dead-letter envelope is treated as the original rejected message.
        """
        spark = dead_letters.sparkSession
        unrecoverable_table = StoredTable(spark, unrecoverable_path)
        decoded_df = decode_dead_letters(
            dead_letters.select("message_id", "produced_at", "payload")
        )
        original_payload = "if(reason IS NULL OR processed_at IS NULL, payload, source_payload) AS payload"
        rejected_df = decoded_df.selectExpr(
            "message_id", "produced_at", original_payload
        ).dropDuplicates(["message_id"])
        with cached(with_payload_assessment(rejected_df)) as validated_df:
            accepted_df = validated_df.filter("reason IS NULL").selectExpr(
                "*", *NUMBERS_AS_FEATURES
            )
            recovered_df = _build_predictions(
                accepted_df, bundle, "redrive", "coerced_features"
            )
            unrecoverable_df = validated_df.filter("reason IS NOT NULL").select(
                "message_id", "produced_at", "payload", "reason"
            )
            concurrently(
                spark,
                partial(self._table.upsert, self._unseen(recovered_df)),
                partial(
                    unrecoverable_table.append,
                    unrecoverable_table.unseen(unrecoverable_df, ["message_id"]),
                ),
            )

    def _unseen(self, predictions: DataFrame) -> DataFrame:
        return self._table.unseen(predictions, self._table.key)


def _build_predictions(
    transactions: DataFrame, bundle: Bundle, origin: str, coerced_features: str = "0"
) -> DataFrame:
    return bundle.score(transactions).selectExpr(
        "message_id",
        "produced_at",
        "amount",
        "fraud_probability",
        "predicted_class",
        "model_version",
        f"'{origin}' AS origin",
        f"{coerced_features} AS coerced_features",
        "int(NULL) AS previous_class",
    )


def process_requests(
    requests: DataFrame, bundle: Bundle | None, log_path: str
) -> DataFrame:
    """Process captured requests and append the responses, without features, to the log. Returns the new log rows."""
    responses = build_responses(requests, bundle, id_namespace=uuid.uuid4().hex)
    return StoredTable(requests.sparkSession, log_path).append(
        to_log_entries(responses)
    )


def write_audit_events(log_df: DataFrame, path: str) -> DataFrame:
    """Write a request log's audit events as JSON Lines, overwriting previous output, and read them back."""
    events = to_audit_events(deduplicate_requests(log_df, *AUDITED_FIELDS))
    return StoredTable(log_df.sparkSession, path, "text").replace(events)
