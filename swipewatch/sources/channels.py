"""Message channels backed by a Kafka topic or a Parquet directory.

Both use the schema ``(message_id, produced_at, payload)``, where the payload is UTF-8 JSON. The ID is stored separately
from the payload so that every output can be traced to its input.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from swipewatch.sources.tables import SCHEMAS, stream_parquet

MESSAGE_SCHEMA = SCHEMAS["txn_messages"]
_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class MessageFolder:
    """A channel backed by a directory of Parquet files. Streaming writes are exactly-once."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages written so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a streaming DataFrame."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def write(self, messages_df: DataFrame) -> None:
        """Append a batch of messages."""
        messages_df.write.parquet(self.path, mode="append")

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends messages to the directory."""
        return messages_df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A channel backed by a Kafka topic, using Spark's Kafka connector.

    Delivery is at-least-once; consumers can deduplicate on the record key.
    ``max_offsets_per_trigger`` limits the micro-batch size so that a backlog is processed incrementally.
    """

    servers: str
    topic: str
    starting_offsets: str = "latest"
    max_offsets_per_trigger: int | None = None

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **extra_options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self._options(subscribe=self.topic))
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a streaming DataFrame."""
        options = self._options(
            subscribe=self.topic, startingOffsets=self.starting_offsets
        )
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def write(self, messages_df: DataFrame) -> None:
        """Produce a batch of messages."""
        to_kafka_records(messages_df).write.save(
            format="kafka", mode="append", **self._options(topic=self.topic)
        )

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that produces messages to the topic."""
        return (
            to_kafka_records(messages_df)
            .writeStream.format("kafka")
            .options(**self._options(topic=self.topic))
        )


Channel = MessageFolder | KafkaTopic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    A record without a numeric key gets a negative ID derived from its partition and offset.
    """
    return records_df.selectExpr(
        "coalesce(try_cast(string(key) AS bigint), ~(shiftleft(bigint(`partition`), 48) + `offset`)) AS message_id",
        "`timestamp` AS produced_at",
        "string(value) AS payload",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka key/value records."""
    return messages_df.selectExpr("string(message_id) AS key", "payload AS value")


def open_channel(address: str) -> Channel:
    """Parse ``address`` into a channel.

    ``kafka://host:port[,host:port]/topic`` specifies a Kafka topic and may be followed by
    ``?startingOffsets=...&maxOffsetsPerTrigger=...``. Any other address is treated as a directory path.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return MessageFolder(address)
    location, _, query = address.removeprefix(_KAFKA_SCHEME).partition("?")
    (servers, _, topic), options = location.partition("/"), dict(parse_qsl(query))
    starting_offsets = options.pop("startingOffsets", "latest")
    max_offsets = int(options.pop("maxOffsetsPerTrigger", 0))
    if not servers or not topic or options:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, not {address}")
    return KafkaTopic(servers, topic, starting_offsets, max_offsets or None)
