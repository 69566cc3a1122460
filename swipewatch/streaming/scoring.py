"""Stateless scoring of the transaction stream. Messages are processed independently, so it scales with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.clock import to_utc_date
from swipewatch.models.bundle import load_bundle
from swipewatch.operators.grouping import with_sql_columns
from swipewatch.operators.messages import (
    format_for_display,
    encode_dead_letters,
    encode_predictions,
    route_messages,
    get_scorable_messages,
)
from swipewatch.schema import FEATURES
from swipewatch.sources.channels import Channel
from swipewatch.streaming.running import run

_AUDIT_SCHEMA = f"""message_id bigint, produced_at timestamp, {", ".join(f"{column} double" for column in FEATURES)},
    fraud_probability double, predicted_class int, model_version string, processed_at timestamp, produced_on date"""


def score_stream(
    spark: SparkSession,
    source: Channel,
    prediction_sink: Channel,
    dead_letter_sink: Channel,
    model_path: str,
    checkpoint: str,
    *,
    model_version: str | None = None,
    strict: bool = False,
    console: bool = False,
    until_idle: bool = False,
) -> None:
    """Route each ``source`` message to exactly one sink: ``prediction_sink`` if scored, else ``dead_letter_sink``.

    The model bundle (``model_version``, or the latest) is loaded at each startup; a missing bundle raises before any
    data is read. ``strict`` applies the request service's validation rules; ``console`` also prints predictions.
    """
    bundle = load_bundle(spark, model_path, model_version)
    valid_df, rejected_df = route_messages(source.read_stream(spark), strict)
    scored_df = bundle.score(valid_df)
    writers = {
        "predictions": prediction_sink.stream_writer(encode_predictions(scored_df)),
        "dead_letters": dead_letter_sink.stream_writer(
            encode_dead_letters(rejected_df)
        ),
    }
    if console:
        writers["console"] = (
            format_for_display(scored_df)
            .writeStream.format("console")
            .option("truncate", False)
        )
    run(writers, checkpoint, until_idle)


def audit_predictions(
    spark: SparkSession,
    source: Channel,
    path: str,
    model_path: str,
    checkpoint: str,
    *,
    until_idle: bool = False,
) -> None:
    """Write each prediction and its features exactly once, partitioned by the UTC date the message was produced."""
    scored_df = load_bundle(spark, model_path).score(
        get_scorable_messages(source.read_stream(spark))
    )
    audit_df = with_sql_columns(
        scored_df,
        processed_at="current_timestamp()",
        produced_on=to_utc_date("produced_at"),
    )
    writer = (
        audit_df.writeStream.format("parquet")
        .partitionBy("produced_on")
        .option("path", path)
    )
    run({"audit": writer}, checkpoint, until_idle)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions committed by ``audit_predictions``."""
    return spark.read.schema(_AUDIT_SCHEMA).parquet(path)
