"""Encoding, decoding and routing of transaction messages ``(message_id, produced_at, payload)``.

These transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from swipewatch.functions import faults
from swipewatch.functions.clock import HOUR, floor_timestamp, format_utc_timestamp
from swipewatch.functions.payloads import (
    to_json_object,
    serialize_transaction,
    parse_unquoted_features,
)
from swipewatch.functions.sql import double, is_finite, text
from swipewatch.operators.grouping import aggregate
from swipewatch.operators.requests import NUMBERS_AS_FEATURES, with_payload_assessment
from swipewatch.schema import FEATURE_NAMES, FEATURES, TXN_ID

_NOW = "current_timestamp()"
_PREDICTION_FIELDS = {
    "fraud_probability": "double",
    "predicted_class": "int",
    "model_version": "string",
}


def encode_transactions(transactions_df: DataFrame) -> DataFrame:
    """Encode each row as a message without validating it. The payload contains only features, never the label."""
    return transactions_df.selectExpr(
        f"{TXN_ID} AS message_id",
        f"{_NOW} AS produced_at",
        f"{serialize_transaction()} AS payload",
    )


def _parse_payloads(messages_df: DataFrame) -> DataFrame:
    # Explode a single-element array so the optimizer cannot inline the parser into every downstream filter.
    return messages_df.selectExpr(
        "*", f"explode(array({parse_unquoted_features('payload')})) AS numbers"
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Decode messages that match the stream schema into feature columns, keeping non-finite values."""
    return (
        _parse_payloads(messages_df)
        .filter("numbers IS NOT NULL")
        .selectExpr("*", *NUMBERS_AS_FEATURES)
        .drop("numbers")
    )


def get_undecodable_messages(messages_df: DataFrame) -> DataFrame:
    """Return messages that do not match the stream schema, with a schema failure ``reason``."""
    invalid_df = _parse_payloads(messages_df).filter("numbers IS NULL").drop("numbers")
    return invalid_df.selectExpr("*", f"{text(faults.SCHEMA_FAILED)} AS reason")


def route_messages(
    messages_df: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split messages into scorable rows with feature columns and dead letters with a ``reason``.

    A message is scorable if it matches the schema and all its features are finite. With ``strict``, request validation
    applies instead: it coerces numeric strings and booleans, rejects negative amounts, and reports the invalid feature.
    """
    if strict:
        validated_df = with_payload_assessment(messages_df)
    else:
        reason = f"""CASE
            WHEN numbers IS NULL THEN {text(faults.SCHEMA_FAILED)}
            WHEN NOT ({is_finite("array_min(numbers)")} AND {is_finite("array_max(numbers)")})
                THEN {text(faults.NON_FINITE_MESSAGE)}
        END"""
        validated_df = _parse_payloads(messages_df).selectExpr(
            "*", f"{reason} AS reason"
        )
    return (
        validated_df.filter("reason IS NULL")
        .selectExpr(*messages_df.columns, *NUMBERS_AS_FEATURES)
        .drop("payload"),
        validated_df.filter("reason IS NOT NULL").select(
            *messages_df.columns, "reason"
        ),
    )


def get_scorable_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that the stream would score, with their features as columns."""
    return route_messages(messages_df)[0]


def encode_predictions(scored_df: DataFrame, processed_at: str = _NOW) -> DataFrame:
    """Encode scored rows as messages containing all features, the prediction and the processing time."""
    feature_exprs = (
        f"{column} AS {name}" for column, name in zip(FEATURES, FEATURE_NAMES)
    )
    return _encode_messages(
        scored_df, [*feature_exprs, *_PREDICTION_FIELDS], processed_at
    )


def encode_dead_letters(rejected_df: DataFrame, processed_at: str = _NOW) -> DataFrame:
    """Encode rejected messages as dead letters, preserving the original payload for replay."""
    return _encode_messages(
        rejected_df, ["payload AS source_payload", "reason"], processed_at
    )


def _encode_messages(
    df: DataFrame, field_exprs: list[str], processed_at: str
) -> DataFrame:
    payload = to_json_object([*field_exprs, f"{processed_at} AS processed_at"])
    return df.selectExpr("message_id", "produced_at", f"{payload} AS payload")


def decode_predictions(messages_df: DataFrame) -> DataFrame:
    """Decode messages produced by ``encode_predictions`` into columns."""
    field_types = dict.fromkeys(FEATURE_NAMES, "double") | _PREDICTION_FIELDS
    feature_exprs = (
        f"fields.{name} AS {column}" for column, name in zip(FEATURES, FEATURE_NAMES)
    )
    prediction_exprs = (
        f"fields.{name}" for name in (*_PREDICTION_FIELDS, "processed_at")
    )
    return _with_payload_fields(messages_df, field_types).selectExpr(
        "message_id", "produced_at", *feature_exprs, *prediction_exprs
    )


def decode_dead_letters(messages_df: DataFrame) -> DataFrame:
    """Add ``source_payload``, ``reason`` and ``processed_at`` to messages produced by ``encode_dead_letters``."""
    parsed_df = _with_payload_fields(
        messages_df, {"source_payload": "string", "reason": "string"}
    )
    return parsed_df.select(*messages_df.columns, "fields.*")


def union_routed_outputs(
    predictions_df: DataFrame, dead_letters_df: DataFrame
) -> DataFrame:
    """Decode and union both outputs of the scoring stream. ``route`` identifies each message's output."""
    scored_df = decode_predictions(predictions_df).selectExpr(
        "*", "'prediction' AS route"
    )
    rejected_df = (
        decode_dead_letters(dead_letters_df)
        .drop("payload")
        .selectExpr("*", "'dead_letter' AS route")
    )
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)


def _with_payload_fields(
    messages_df: DataFrame, field_types: dict[str, str]
) -> DataFrame:
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    return messages_df.selectExpr(
        "*", f"from_json(payload, '{schema}, processed_at timestamp') AS fields"
    )


def format_for_display(scored_df: DataFrame, processed_at: str = _NOW) -> DataFrame:
    """Format predictions for compact display, rounding numbers and truncating the model version."""
    return scored_df.selectExpr(
        "message_id",
        f"if(time_s < {double(2.0**63)}, try_cast(time_s AS bigint), NULL) AS time_s",
        "round(amount, 2) AS amount",
        "round(fraud_probability, 6) AS fraud_probability",
        "predicted_class",
        "left(model_version, 16) AS model_version",
        f"{format_utc_timestamp(processed_at)} AS processed_at",
    )


def compute_hourly_reconciliation(predictions_df: DataFrame) -> DataFrame:
    """Aggregate prediction and alert counts, mean probability and total alert amount by ``produced_at`` hour."""
    return aggregate(
        predictions_df,
        [f"{floor_timestamp('produced_at', HOUR)} AS hour_start"],
        "count(*) AS n_predictions",
        "count_if(predicted_class = 1) AS n_alerts",
        "avg(fraud_probability) AS mean_probability",
        "sum(if(predicted_class = 1, amount, 0D)) AS alert_amount",
    )
