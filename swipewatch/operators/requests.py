"""Payload validation, response building and audit logging for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.payloads import to_json_object, validate_request_payload
from swipewatch.functions.sql import lookup_by_key, text
from swipewatch.models.bundle import Bundle
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.schema import FEATURES

NUMBERS_AS_FEATURES = tuple(
    f"numbers[{index}] AS {column}" for index, column in enumerate(FEATURES)
)

ENDPOINT = "/predict"
HTTP_STATUS = {"success": 200, "validation_error": 422, "model_missing": 503}

# Maps each status to its audit event name and the log fields included in that event.
_AUDIT_EVENTS = {
    "success": (
        "prediction_completed",
        (
            "request_id",
            "status",
            "latency_seconds",
            "predicted_class",
            "fraud_probability",
            "model_version",
        ),
    ),
    "validation_error": ("prediction_rejected", ("request_id", "reason")),
    "error": ("prediction_error", ("request_id", "error_type")),
}
AUDITED_FIELDS = sorted(
    {field for _, fields in _AUDIT_EVENTS.values() for field in fields} - {"request_id"}
)

_ANSWER_TYPES = {
    "fraud_probability": "double",
    "predicted_class": "int",
    "threshold": "double",
    "model_name": "string",
    "model_type": "string",
    "model_version": "string",
}


def with_payload_assessment(df: DataFrame) -> DataFrame:
    """Apply ``validate_request_payload`` to the ``payload`` column and add the result fields as columns."""
    # Inlining a single-element array stops the optimizer from duplicating the parser in every downstream filter.
    return df.selectExpr("*", f"inline(array({validate_request_payload('payload')}))")


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with an ``accepted`` flag, the rejection ``reason`` and the features of accepted requests."""
    passthrough_columns = (column for column in requests.columns if column != "payload")
    return with_payload_assessment(requests).selectExpr(
        *passthrough_columns,
        "reason IS NULL AS accepted",
        "reason",
        *NUMBERS_AS_FEATURES,
    )


def get_accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation, with their features as columns."""
    return validate_payloads(requests).filter("accepted").drop("accepted", "reason")


def compare_validators(messages: DataFrame) -> DataFrame:
    """Count messages for each combination of stream and request validation results."""
    return aggregate(
        with_payload_assessment(messages),
        [
            "if(decodable, 'pass', 'dead_letter') AS stream_verdict",
            "verdict AS request_verdict",
        ],
        "count(*) AS n_messages",
        "min(message_id) AS first_message_id",
    )


def _request_id_sql(namespace: str) -> str:
    """Return SQL for a name-based UUID which, unlike a random one, is stable across task and micro-batch retries."""
    digest = f"md5(concat({text(namespace)}, ':', request_no))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-8$4-$5')"


def build_responses(
    requests: DataFrame, bundle: Bundle | None, id_namespace: str
) -> DataFrame:
    """Build a response for each request, with its ID, status and either a prediction or a rejection reason.

    Without a bundle, all requests are rejected as ``model_missing`` and no payload is read. Request IDs are scoped to
    ``id_namespace``. Feature columns are kept until ``to_log_entries`` drops them. Rejected requests get zero-filled
    features so they can be scored along with the rest, which avoids parsing each payload twice.
    """
    if bundle is None:
        zero_features = dict.fromkeys(FEATURES, "0D")
        null_fields = {
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in _ANSWER_TYPES.items()
        }
        responses = with_sql_columns(
            requests.drop("payload"),
            reason="string(NULL)",
            **zero_features,
            status="'model_missing'",
            **null_fields,
        )
    else:
        validated = with_sql_columns(
            with_payload_assessment(requests),
            numbers=f"coalesce(numbers, array_repeat(0D, {len(FEATURES)}))",
        )
        model_input = validated.selectExpr(
            *requests.columns, "reason", *NUMBERS_AS_FEATURES
        ).drop("payload")
        model_metadata = {
            name: F.lit(getattr(bundle, name))
            for name in ("threshold", "model_name", "model_type")
        }
        responses = with_sql_columns(
            bundle.score(model_input).withColumns(model_metadata),
            status="if(reason IS NULL, 'success', 'validation_error')",
            **{name: f"if(reason IS NULL, {name}, NULL)" for name in _ANSWER_TYPES},
        )
    return with_sql_columns(
        responses,
        request_id=_request_id_sql(id_namespace),
        http_status=lookup_by_key("status", HTTP_STATUS),
    )


def to_log_entries(responses: DataFrame) -> DataFrame:
    """Convert responses to service log rows without features. Batch scoring has no per-request latency, so it is null."""
    return responses.selectExpr(
        "request_no",
        "request_id",
        "received_at AS logged_at",
        "replica_name",
        f"{text(ENDPOINT)} AS endpoint",
        "status",
        "http_status",
        "double(NULL) AS latency_seconds",
        *_ANSWER_TYPES,
        "reason",
        "string(NULL) AS error_type",
    )


def to_audit_events(log_entries: DataFrame) -> DataFrame:
    """Serialize each completed, rejected or failed request to ``event_json``, a JSON line with sorted keys."""
    json_by_status = {}
    for status, (event, fields) in _AUDIT_EVENTS.items():
        field_exprs = [
            f"'{event}' AS event" if key == "event" else key
            for key in sorted(("event", *fields))
        ]
        numeric_fields = [
            key for key in fields if key in ("latency_seconds", "fraud_probability")
        ]
        json_by_status[status] = to_json_object(field_exprs, numeric_fields)
    audited_entries = log_entries.filter(F.col("status").isin(*_AUDIT_EVENTS))
    return audited_entries.selectExpr(
        f"{lookup_by_key('status', json_by_status)} AS event_json"
    )


def describe_events(events: DataFrame) -> DataFrame:
    """Extract each audit event's request ID, event name and field names, keeping the raw JSON."""
    return events.selectExpr(
        "*", "from_json(event_json, 'map<string, string>') AS fields"
    ).selectExpr(
        "fields['request_id'] AS request_id",
        "fields['event'] AS event",
        "array_join(map_keys(fields), ',') AS field_names",
        "event_json",
    )
